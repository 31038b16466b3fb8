"""Resolve each run's status from its state polls.

The submitter waits until it sees a terminal state and stops there, so a
run's status is its *first* terminal poll by ``(observed_at, poll_id)``, not
its latest one: ``CANCELLING`` then ``CANCELLED`` resolves to ``CANCELLING``.
A run that never reached a terminal state reports its latest state, or
``PENDING`` when that is null or when it has no polls at all.

The plan is one aggregate with ``min_by``/``max_by``.  Both are
insensitive to repeated deliveries (copies share every column), so no
de-duplication shuffle is needed, and the map-side partial aggregate folds
even a run that holds a large share of all polls into one row per task
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.functions.states import INITIAL_STATE, SUCCESS, is_terminal, poll_order

RUN_KEYS = ("application_id", "job_run_id")


def terminal_summary(polls: DataFrame, keys: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Per run: the first terminal poll (as a struct) and the last poll's state.

    Columns: ``keys``, ``first_terminal`` struct<state, observed_at> (null when
    the run has no terminal poll), ``last_state``, ``first_observed_at``.
    """
    terminal_order = F.when(is_terminal(F.col("state")), poll_order())
    return polls.groupBy(*keys).agg(
        F.min_by(F.struct("state", "observed_at"), terminal_order).alias("first_terminal"),
        F.max_by(F.col("state"), poll_order()).alias("last_state"),
        F.min("observed_at").alias("first_observed_at"),
    )


def status_columns(summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Turn a terminal summary into ``keys, status, is_terminal, success``."""
    status = F.coalesce(
        F.col("first_terminal.state"), F.col("last_state"), F.lit(INITIAL_STATE)
    )
    return summary.select(
        *keys,
        status.alias("status"),
        F.col("first_terminal").isNotNull().alias("is_terminal"),
        (status == F.lit(SUCCESS)).alias("success"),
        F.col("first_terminal.observed_at").alias("terminal_at"),
        "first_observed_at",
    )


def run_status(polls: DataFrame, keys: Sequence[str] = RUN_KEYS) -> DataFrame:
    """One row per run key present in ``polls`` with its resolved status.

    Columns: ``keys``, ``status``, ``is_terminal``, ``success``, ``terminal_at``
    (observed_at of the first terminal poll) and ``first_observed_at``.
    """
    cols = list(dict.fromkeys([*keys, "observed_at", "poll_id", "state"]))
    return status_columns(terminal_summary(polls.select(*cols), keys), keys)


def distinct_runs(job_runs: DataFrame, *columns: str) -> DataFrame:
    """One submission record per ``job_run_id``; repeated records are copies."""
    cols = list(dict.fromkeys(["job_run_id", *columns]))
    return job_runs.select(*cols).dropDuplicates(["job_run_id"])


def submitted_run_status(job_runs: DataFrame, polls: DataFrame, *columns: str) -> DataFrame:
    """Submitted runs with the status resolved from their polls.

    One row per distinct ``job_run_id`` of ``job_runs`` carrying ``columns``
    from its record plus ``status``, ``is_terminal``, ``success`` and
    ``terminal_at``.  A run without polls is
    ``PENDING`` and not terminal.  Both sides are grouped by ``job_run_id``,
    so the join reuses that partitioning instead of shuffling again.
    """
    runs = distinct_runs(job_runs, *columns)
    status = run_status(polls, keys=("job_run_id",))
    joined = runs.join(status, "job_run_id", "left")
    return joined.select(
        *runs.columns,
        F.coalesce(F.col("status"), F.lit(INITIAL_STATE)).alias("status"),
        F.coalesce(F.col("is_terminal"), F.lit(False)).alias("is_terminal"),
        F.coalesce(F.col("success"), F.lit(False)).alias("success"),
        "terminal_at",
    )
