"""Helpers to compare a Spark result with an expected row set."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
from pyspark.sql import DataFrame, Row

HISTORY = (
    "applications", "workflow_tasks", "job_runs", "run_polls", "executor_events", "store_objects",
    "events", "orders", "customer", "nation", "region", "lineitem", "documents",
)


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(int(v)))
    if isinstance(v, float):
        return (2, round(v, 6))
    if isinstance(v, int):
        return (2, v)
    if isinstance(v, tuple):
        return (3, tuple(_key(x) for x in v))
    if isinstance(v, (dt.datetime, dt.date)):
        return (4, v.isoformat())
    return (5, str(v))


def same(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def sorted_rows(rows):
    rows = [norm(r) for r in rows]
    return sorted(rows, key=lambda r: tuple(_key(x) for x in r))


def duck_rows(sql: str, data_dir: str, tables=HISTORY):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW \"{t}\" AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def assert_rows_equal(df: DataFrame, cols, expected, rel=1e-9) -> None:
    assert df.columns == list(cols), f"columns {df.columns} != {list(cols)}"
    got = sorted_rows(df.collect())
    exp = sorted_rows(expected)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    for g, e in zip(got, exp):
        assert same(g, e, rel), f"row {g} != expected {e}"
