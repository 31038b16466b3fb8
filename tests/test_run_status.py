"""Run status resolution: first terminal poll wins, exact state text, order-free."""

import datetime as dt
import random

from pyspark.sql import functions as F

from runlens.operators.run_status import run_status, submitted_run_status

POLL_SCHEMA = (
    "poll_id bigint, application_id string, job_run_id string, observed_at timestamp_ntz, "
    "state string, state_details string, ingested_at timestamp_ntz"
)
T0 = dt.datetime(2025, 3, 1, 12, 0, 0)


def polls(spark, rows):
    """rows: (run, seconds after T0, poll_id, state)."""
    data = [
        (pid, "app", run, T0 + dt.timedelta(seconds=s), state, None, T0 + dt.timedelta(seconds=s + 1))
        for run, s, pid, state in rows
    ]
    return spark.createDataFrame(data, POLL_SCHEMA)


def statuses(df):
    return {r.job_run_id: (r.status, r.is_terminal, r.success) for r in run_status(df).collect()}


def test_first_terminal_state_wins(spark):
    df = polls(spark, [
        ("a", 0, 1, "PENDING"), ("a", 10, 2, "CANCELLING"), ("a", 20, 3, "CANCELLED"),
        ("b", 0, 4, "SUCCESS"), ("b", 0, 5, "FAILED"),
        ("c", 0, 6, "PENDING"), ("c", 5, 7, "RUNNING"),
        ("d", 0, 8, None),
        ("e", 0, 9, "success"), ("e", 5, 10, "RUNNING "),
        ("f", 0, 11, "RUNNING"), ("f", 5, 12, None),
    ])
    assert statuses(df) == {
        "a": ("CANCELLING", True, False),
        "b": ("SUCCESS", True, True),
        "c": ("RUNNING", False, False),
        "d": ("PENDING", False, False),
        "e": ("RUNNING ", False, False),
        "f": ("PENDING", False, False),
    }


def test_tie_on_time_breaks_by_poll_id(spark):
    df = polls(spark, [("a", 0, 9, "FAILED"), ("a", 0, 3, "SUCCESS")])
    assert statuses(df) == {"a": ("SUCCESS", True, True)}


def test_independent_of_order_copies_and_partitioning(spark):
    rng = random.Random(7)
    states = ["PENDING", "RUNNING", "SUCCESS", "FAILED", "CANCELLING", None, "running"]
    rows = [(f"r{rng.randrange(30)}", rng.randrange(100), i, rng.choice(states)) for i in range(600)]
    base = statuses(polls(spark, rows))
    shuffled = rows + rows[:50]
    rng.shuffle(shuffled)
    again = statuses(polls(spark, shuffled).repartition(7))
    assert base == again


def test_submitted_runs_without_polls_are_pending(spark):
    runs = spark.createDataFrame(
        [("a", "app"), ("z", "app"), ("z", "app")], "job_run_id string, application_id string"
    )
    df = polls(spark, [("a", 0, 1, "FAILED")])
    out = {r.job_run_id: (r.status, r.is_terminal) for r in submitted_run_status(runs, df, "application_id").collect()}
    assert out == {"a": ("FAILED", True), "z": ("PENDING", False)}


def test_status_plan_has_no_python_and_one_shuffle(spark, sf001):
    df = run_status(spark.read.parquet(f"{sf001}/run_polls.parquet"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("Exchange") == 1
