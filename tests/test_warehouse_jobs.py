"""Column profiles, the sales mart and CSV exports on made-up rows."""

import csv
import datetime as dt
import glob
import random

import pytest

from runlens.operators.csv_export import read_csv, write_csv
from runlens.operators.profile import profile_columns
from runlens.plans.warehouse_jobs import exported_statements, sales_by_month


def test_profile_counts_values_as_grouping_does(spark):
    rows = [(0.0, "a", None), (-0.0, "A", None), (float("nan"), "", None), (float("nan"), "a ", None), (None, "a", None)]
    df = spark.createDataFrame(rows, "`x.y` double, text string, `none` int")
    got = {r[0]: tuple(r)[1:] for r in profile_columns(df).collect()}
    assert got == {"x.y": (5, 1, 2), "text": (5, 0, 4), "none": (5, 5, 0)}
    twice = {r[0]: tuple(r)[1:] for r in profile_columns(df.unionAll(df)).collect()}
    assert twice == {k: (2 * n, 2 * nulls, values) for k, (n, nulls, values) in got.items()}
    assert {tuple(r)[1:] for r in profile_columns(df.limit(0)).collect()} == {(0, 0, 0)}


def test_sales_keep_lines_with_missing_keys(spark):
    day = dt.datetime(2024, 5, 17, 8)
    lines = [(1, 10.0, 0.5), (1, 10.0, 0.5), (1, None, 0.1), (2, 4.0, None), (3, 8.0, 0.0), (None, 2.0, 0.0), (9, 1.0, 0.0)]
    mart = sales_by_month(
        spark.createDataFrame(lines, "l_orderkey long, l_extendedprice double, l_discount double"),
        spark.createDataFrame([(1, 1, day), (2, 2, day), (3, None, None)], "o_orderkey long, o_custkey long, o_orderdate timestamp_ntz"),
        spark.createDataFrame([(1, 1, "new"), (2, 7, None)], "c_custkey long, c_nationkey int, c_mktsegment string"),
        spark.createDataFrame([(1, 1)], "n_nationkey int, n_regionkey int"),
        spark.createDataFrame([(1, "north")], "r_regionkey int, r_name string"),
    )
    may = dt.date(2024, 5, 1)
    assert {tuple(r) for r in mart.collect()} == {
        (may, "north", "new", 3, 1, 10.0), (may, None, None, 1, 1, None), (None, None, None, 3, 2, 11.0),
    }


def test_exported_texts_survive_in_every_character(spark, tmp_path):
    draw = random.Random(5)
    bits = ["a", ",", '"', "\n", "\r", "\r\n", "\\", " ", "\t", "#", "é", '""', "null", "'", " "]
    text = lambda: None if draw.random() < 0.1 else "".join(draw.choices(bits, k=draw.randint(0, 5)))
    moment = dt.datetime(2024, 2, 29, 1, 2, 3, 4)
    rows = [(i, text(), draw.choice([None, "", " "]), draw.choice([None, moment]), text()) for i in range(3000)]
    df = spark.createDataFrame(rows, "i int, `a b` string, c string, at timestamp_ntz, d string")
    path = str(tmp_path / "out")
    write_csv(df.limit(5), path)
    write_csv(df.repartition(3), path, rows_per_file=700)  # a rerun replaces the files
    assert sorted(map(tuple, read_csv(spark, path, df.schema).collect())) == rows

    plain = {}
    for name in glob.glob(f"{path}/*.csv"):
        with open(name, newline="", encoding="utf-8") as file:
            header, *lines = csv.reader(file)
            assert header == df.columns and len(lines) <= 700
            plain |= {int(x[0]): x[1:] for x in lines}
    when = {None: "", moment: "2024-02-29 01:02:03.000004"}
    assert plain == {i: [a or "", c or "", when[at], d or ""] for i, a, c, at, d in rows}


@pytest.mark.parametrize("rows,why", [([("a\0", 1)], "NUL character"), ([("x",), (None,)], "readers skip")])
def test_what_csv_cannot_carry_fails_the_export(spark, tmp_path, rows, why):
    df = spark.createDataFrame(rows, "a string, b int" if len(rows[0]) > 1 else "a string")
    with pytest.raises(Exception, match=why):
        write_csv(df, str(tmp_path / "out"))


def test_a_lone_column_of_texts(spark, tmp_path):
    df = spark.createDataFrame([("x",), ("",), (" ",)], "only string")
    write_csv(df.coalesce(1), str(tmp_path / "out"))
    assert [r[0] for r in read_csv(spark, str(tmp_path / "out"), df.schema).collect()] == ["x", "", " "]


def test_export_into_a_named_folder_can_be_repeated(spark, sf0001, tmp_path):
    first = exported_statements(spark, sf0001, str(tmp_path / "out")).count()
    assert exported_statements(spark, sf0001, str(tmp_path / "out")).count() == first > 0
