"""The submitter's job runners, sinks and samplers."""

import datetime as dt
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from runlens.operators.sampling import limit_rows, preview
from runlens.operators.slices import time_slice
from runlens.operators.sql import FAILED, SUCCESS, literal_query, run_job, run_script, run_sql, submit
from runlens.operators.wordcount import word_count
from runlens.operators.writes import write_table
from runlens.plans import durations, run_reports, submission_jobs
from tests import plain_logs as ref


def test_sql_text_reaches_spark_unchanged(spark):
    sql = 'SELECT "a\\\\b" AS s,\n  \'it\'\'s\' AS q, :v AS v -- comment "x"\n'
    row = run_sql(spark, sql, {"v": 'quote " and \\ back'}).first()
    assert (row.s, row.q, row.v) == ("a\\b", "it's", 'quote " and \\ back')


def test_literal_query(spark):
    assert [tuple(r) for r in literal_query(spark).collect()] == [("Hello, Spark SQL!",)]
    assert literal_query(spark).columns == ["greeting"]


def test_unknown_table_fails_the_job(spark):
    with pytest.raises(AnalysisException):
        run_sql(spark, "SELECT * FROM no_such_table_anywhere")
    outcome = submit(lambda: run_sql(spark, "SELECT * FROM no_such_table_anywhere"))
    assert outcome.status == FAILED and "no_such_table_anywhere" in outcome.error


def test_script_stops_at_first_error(spark):
    spark.sql("DROP VIEW IF EXISTS step_one")
    spark.sql("DROP VIEW IF EXISTS step_three")
    with pytest.raises(Exception):
        run_script(spark, [
            "CREATE OR REPLACE TEMPORARY VIEW step_one AS SELECT 1 AS x",
            "SELECT * FROM missing_table_for_script",
            "CREATE OR REPLACE TEMPORARY VIEW step_three AS SELECT 3 AS x",
        ])
    assert spark.table("step_one").first().x == 1
    assert not spark.catalog.tableExists("step_three")


def test_run_job_passes_tables_and_parameters(spark):
    spark.createDataFrame([(1, "a"), (2, "b")], "id int, k string").createOrReplaceTempView("job_input")
    out = run_job(spark, lambda src, k: src.where(F.col("k") == k), {"src": "job_input"}, k="b")
    assert [r.id for r in out.collect()] == [2]
    outcome = submit(lambda: run_job(spark, lambda src: src, {"src": "job_input"}))
    assert outcome.status == SUCCESS and "| id|" in outcome.printed


def test_preview_cells(spark):
    rows = [(1, "x" * 20), (2, "y" * 21), (3, None), (4, "a\nb\tc"), (5, "😀" * 11)]
    df = spark.createDataFrame(rows, "id int, s string")
    got = [(r.row_number, r.s) for r in preview(df, order_by=["id"], columns=["s"]).collect()]
    assert got == [
        (1, "x" * 20),
        (2, "y" * 17 + "..."),
        (3, "NULL"),
        (4, "a\\nb\\tc"),
        (5, "😀" * 8 + "?..."),
    ]


def test_preview_job_runs(spark, sf001):
    runs = sorted(
        ref.job_runs(sf001).values() and pq.read_table(f"{sf001}/job_runs.parquet").to_pylist(),
        key=lambda r: (r["submitted_at"], r["job_run_id"]),
    )[:20]
    got = submission_jobs.preview_job_runs(spark, sf001).collect()
    assert [r.row_number for r in got] == list(range(1, 21))
    assert [r.job_run_id for r in got] == [r["job_run_id"][:17] + "..." if len(r["job_run_id"]) > 20 else r["job_run_id"] for r in runs]
    assert all(len(r.job_name) <= 20 and len(r.sql_text) <= 20 for r in got)


def test_limit_rows(spark):
    df = spark.range(5)
    assert limit_rows(df, 0).count() == 0
    assert limit_rows(df, 50).count() == 5
    assert [r.id for r in limit_rows(df, 2, order_by=[F.col("id").desc()]).collect()] == [4, 3]


def test_sample_rows_task_membership(spark, sf001):
    got = submission_jobs.sample_rows_task(spark, sf001).collect()
    table = pq.read_table(f"{sf001}/job_runs.parquet").to_pylist()
    assert len(got) == 10
    rows = [tuple(r.values()) for r in table]
    for r in got:
        assert tuple(r) in rows


def test_write_modes_match_columns_by_name_and_keep_partitions(spark):
    path = tempfile.mkdtemp(prefix="runlens-write-") + "/t"
    a = spark.createDataFrame([(1, "x", "p"), (2, "y", "q")], "id int, v string, part string")
    write_table(a, path, "create", partition_by=["part"])
    with pytest.raises(AnalysisException):
        write_table(a, path, "create", partition_by=["part"])
    write_table(spark.createDataFrame([("r", "z", 3)], "part string, v string, id int"), path, "append", partition_by=["part"])
    write_table(spark.createDataFrame([("w", 9, "p")], "v string, id int, part string"), path, "overwrite_partitions", partition_by=["part"])
    write_table(spark.createDataFrame([("w", 9, "p")], "v string, id int, part string"), path, "overwrite_partitions", partition_by=["part"])
    got = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    assert got == [(2, "y", "q"), (3, "z", "r"), (9, "w", "p")]


def test_time_slice_bounds_and_pushdown(spark):
    t = dt.datetime(2024, 1, 15)
    rows = [(1, t - dt.timedelta(hours=24)), (2, t), (3, None), (4, t - dt.timedelta(microseconds=1))]
    df = spark.createDataFrame(rows, "id int, ts timestamp_ntz")
    assert sorted(r.id for r in time_slice(df, "ts", t, 24).collect()) == [1, 4]
    assert time_slice(df, "ts", t, 0).count() == 0
    with pytest.raises(ValueError):
        time_slice(df, "ts", t, -1)
    path = tempfile.mkdtemp(prefix="runlens-slice-") + "/e"
    df.write.parquet(path)
    plan = time_slice(spark.read.parquet(path), "ts", t, 24)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(ts" in plan and "LessThan(ts" in plan


def test_adjacent_slices_partition_rows(spark, sf001):
    events = spark.read.parquet(f"{sf001}/events.parquet")
    t0 = dt.datetime(2024, 1, 10)
    parts = [time_slice(events, "ts", t0 + dt.timedelta(hours=6 * k), 6).count() for k in range(1, 5)]
    whole = time_slice(events, "ts", t0 + dt.timedelta(hours=24), 24).count()
    assert sum(parts) == whole


def test_word_count(spark):
    df = spark.createDataFrame([("a  b\nA a",), ("",), (None,), ("x\x0by\r\nz\f",)], "t string")
    got = {r.word: r.n for r in word_count(df, "t").collect()}
    assert got == {"a": 2, "b": 1, "A": 1, "x\x0by": 1, "z": 1}


def test_failed_run_sample_is_reproducible_subset(spark, sf001):
    a = {r.job_run_id for r in run_reports.failed_run_sample(spark, sf001, seed=11).collect()}
    b = {r.job_run_id for r in run_reports.failed_run_sample(spark, sf001, seed=11).collect()}
    population = {r.job_run_id for r in run_reports.failed_run_sample(spark, sf001, fraction=1.0).collect()}
    assert a == b and a <= population
    n = len(population)
    assert abs(len(a) - 0.1 * n) <= 4 * (n * 0.1 * 0.9) ** 0.5


def test_approx_distinct_runs_within_bounds(spark, sf001):
    got = {(r.application_id, r.day): r.runs_estimate for r in run_reports.approx_distinct_runs_per_app_day(spark, sf001).collect()}
    exact = spark.read.parquet(f"{sf001}/run_polls.parquet").groupBy(
        "application_id", F.to_date("observed_at").alias("day")
    ).agg(F.count_distinct("job_run_id").alias("n"))
    exp = {(r.application_id, r.day): r.n for r in exact.collect()}
    assert got.keys() == exp.keys()
    assert all(abs(got[k] - exp[k]) <= 0.05 * exp[k] for k in exp)


def test_approx_duration_quantiles_ranks(spark, sf001):
    import math

    timed = durations.run_durations(spark, sf001).where(F.col("duration_s").isNotNull())
    per_app = {}
    for r in timed.collect():
        per_app.setdefault(r.application_id, []).append(r.duration_s)
    for r in durations.approx_duration_quantiles(spark, sf001).collect():
        values = sorted(per_app[r.application_id])
        assert r.runs == len(values)
        for q, v in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            exact_rank = math.ceil(q * len(values))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * len(values))


def printer(value):
    """The printer's cell in plain Python: NULL, escapes, then a 20-unit cut."""
    if value is None:
        return "NULL"
    for ch, letter in (("\n", "n"), ("\t", "t"), ("\r", "r"), ("\f", "f"), ("\b", "b"), ("\x0b", "v"), ("\x07", "a")):
        value = value.replace(ch, "\\" + letter)
    units = value.encode("utf-16-be")
    if len(units) // 2 <= 20:
        return value
    return units[:34].decode("utf-16-be", errors="replace") + "..."


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_preview_matches_printer_rules(spark, dataset):
    from tests.conftest import DATA_ROOT

    data_dir = f"{DATA_ROOT}/{dataset}"
    rows = sorted(
        pq.read_table(f"{data_dir}/job_runs.parquet").to_pylist(), key=lambda r: (r["submitted_at"], r["job_run_id"])
    )[:20]
    got = [tuple(r) for r in submission_jobs.preview_job_runs(spark, data_dir).collect()]
    exp = [(i + 1, printer(r["job_run_id"]), printer(r["job_name"]), printer(r["sql_text"])) for i, r in enumerate(rows)]
    assert got == exp
