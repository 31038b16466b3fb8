"""Exact order statistics in bounded memory against sorting in Python."""

import random

import pytest
from pyspark.sql import functions as F

from runlens.operators.quantiles import exact_median, lower_median, values_at_ranks


@pytest.fixture(scope="module")
def values(spark):
    rng = random.Random(3)
    rows = [("big", float(rng.randrange(20000))) for _ in range(60000)]
    rows += [("small", float(x)) for x in (5, 1, 3, 3)] + [("one", 7.0), ("nulls", None), ("nulls", 2.0)]
    rows += [("ties", 1.0)] * 500 + [("ties", 2.0)] * 501
    return rows, spark.createDataFrame(rows, "g string, v double")


def expected(rows):
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    return {g: sorted(vs) for g, vs in groups.items()}


def test_exact_and_lower_median(values):
    rows, df = values
    exp = expected(rows)
    med = {r.g: (r.n, r.median) for r in exact_median(df, ["g"], "v").collect()}
    low = {r.g: r.median for r in lower_median(df, ["g"], "v").collect()}
    for g, vs in exp.items():
        n = len(vs)
        m = vs[n // 2] if n % 2 else (vs[n // 2 - 1] + vs[n // 2]) / 2
        assert med[g] == (n, m)
        assert low[g] == vs[(n + 1) // 2 - 1]


def test_missed_bracket_is_redone_exactly(values):
    rows, df = values
    exp = expected(rows)
    # A far-off rank (the 10th value) with a bracket around the median forces the exact redo.
    got = {r.g: r.tenth for r in values_at_ranks(df, ["g"], "v", 0.5, {"tenth": lambda n: F.least(n, F.lit(10))}).collect()}
    for g, vs in exp.items():
        assert got[g] == vs[min(len(vs), 10) - 1]
