"""Duration summaries, levels and finishing curves.  Series and runs are made up where not read."""

import collections
import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from runlens.plans.duration_history import (
    SUMMARY_SCHEMA, best_stretches, duration_quantiles, duration_shift_points, duration_sketch_history, finish_curves,
    store_duration_summaries,
)
from runlens.sources.tables import read_table
from tests.plain_status import outcomes


@pytest.fixture(scope="module")
def runs(spark, sf001):
    """(application, job, day, seconds) of each finished run."""
    ended = outcomes(spark, sf001)
    records = {r["job_run_id"]: r for r in read_table(spark, sf001, "job_runs").collect()}
    return [
        (r["application_id"], r["job_name"], r["submitted_at"].date(), (ended[i][1] - r["submitted_at"]).total_seconds())
        for i, r in records.items() if i in ended
    ]


def test_quantiles_of_28_days(spark, sf001, runs):
    by_day = collections.defaultdict(list)
    for application, _, day, seconds in runs:
        by_day[application, day].append(seconds)
    first, expected = dt.date(2025, 3, 1), {}
    for application in {a for a, _ in by_day}:
        for day in (first + dt.timedelta(i) for i in range(92)):
            values = sorted(v for i in range(28) for v in by_day.get((application, day - dt.timedelta(i)), ()))
            if values:
                expected[application, day] = (len(values), *[values[math.ceil(q * len(values)) - 1] for q in (0.5, 0.95)])
    assert {tuple(r)[:2]: tuple(r)[2:] for r in duration_sketch_history(spark, sf001).collect()} == expected


def test_many_durations_and_a_day_stored_again(spark, tmp_path):
    day = dt.date(2025, 3, 1)
    path, calendar = str(tmp_path / "summaries"), spark.createDataFrame([(day,)], "day date")
    runs = lambda n: spark.range(n).select(F.lit("a").alias("application_id"), F.lit(day).alias("day"), F.col("id").cast("double").alias("duration_s"))
    for n in (10, 200_000):
        store_duration_summaries(runs(n), path, ["2025-03-01"])
        row = duration_quantiles(spark.read.schema(SUMMARY_SCHEMA).parquet(path), calendar, 28).first()
        assert row["runs"] == n and abs(row["p50_s"] - n / 2) <= max(1, 0.01 * n) and abs(row["p95_s"] - 0.95 * n) <= max(1, 0.01 * n)


def cut_by_trying_all(values, shortest=5):
    n, price = len(values), 2 * np.log(len(values)) * np.var(values)
    options = []
    for count in range(n // shortest + 1):
        for cuts in itertools.combinations(range(1, n), count):
            edges = [0, *cuts, n]
            if count == 0 or min(np.diff(edges)) >= shortest:
                parts = [values[a:b] for a, b in itertools.pairwise(edges)]
                options.append((round(sum(len(p) * np.var(p) + price for p in parts), 6), count, edges[:-1]))
    return min(options)[2]


@pytest.mark.parametrize("seed", range(12))
def test_stretches_equal_trying_all_cuts(seed):
    draw = random.Random(seed)
    values = np.array([draw.gauss(100 * (i // 7 % 2) * (seed % 3), 10) for i in range(draw.choice([3, 9, 10, 16, 21]))])
    assert best_stretches(values) == cut_by_trying_all(values)


def test_even_and_repeating_series_are_cut_early_or_not_at_all():
    assert best_stretches(np.ones(30)) == [0]
    assert best_stretches(np.array([5.0])) == [0]
    assert best_stretches(np.repeat([0.0, 100.0], 20)) == [0, 20]


def test_shift_points_cover_each_day_of_a_job_once(spark, sf001, runs):
    days = collections.defaultdict(lambda: collections.defaultdict(list))
    for _, job, day, seconds in runs:
        days[job][day].append(seconds)
    found = duration_shift_points(spark, sf001).orderBy("job_name", "from_day").collect()
    for job, own in days.items():
        dates = sorted(own)
        level = np.array([np.mean(own[d]) for d in dates])
        cuts = [*best_stretches(level), len(dates)]
        expected = [(dates[a], dates[b - 1], b - a, pytest.approx(level[a:b].mean())) for a, b in itertools.pairwise(cuts)]
        assert [tuple(r)[1:] for r in found if r["job_name"] == job] == expected


def test_curve_with_ties_and_open_runs(spark):
    runs = [("a", 3, True), ("a", 3, True), ("a", 3, False), ("a", 5, False), ("a", 8, True), ("a", 9, True), ("b", 1, False)]
    curve = finish_curves(spark.createDataFrame(runs, "job string, s long, done boolean"), "job", "s", "done").orderBy("s")
    assert [tuple(r) for r in curve.collect()] == [
        ("a", 3, 6, 2, pytest.approx(4 / 6)), ("a", 8, 2, 1, pytest.approx(2 / 6)), ("a", 9, 1, 1, 0.0),
    ]
