"""Reports over the state-poll log: cadence, sessions, transitions, lateness.

Per-run sequences use :mod:`runlens.operators.sequences`, which splits each
run by hour so the long-running streaming run (a large share of all polls)
is processed by many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.states import VALID_STATES
from runlens.functions.timecols import seconds_between
from runlens.operators.intervals import peak_overlap_per_day
from runlens.operators.sequences import running_agg, with_previous
from runlens.operators.writes import split_by
from runlens.session import new_job_dir
from runlens.sources.tables import read_table

RUN = ["application_id", "job_run_id"]


def poll_interval_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps between consecutive distinct polls of each run (runs with 2+ polls)."""
    polls = read_table(spark, data_dir, "run_polls").select(*RUN, "observed_at", "poll_id")
    seq = with_previous(polls, RUN, "observed_at", "poll_id", unit="hour")
    gaps = seq.where(F.col("prev_poll_id").isNotNull()).select(
        *RUN, seconds_between("prev_observed_at", "observed_at").alias("gap")
    )
    return gaps.groupBy(*RUN).agg(
        F.count(F.lit(1)).alias("gaps"),
        F.min("gap").alias("min_gap_s"),
        F.max("gap").alias("max_gap_s"),
        F.avg("gap").alias("avg_gap_s"),
    )


def poll_sessions(spark: SparkSession, data_dir: str, silence_s: float = 300.0) -> DataFrame:
    """Split each run's polls into sessions separated by silences over ``silence_s``."""
    polls = read_table(spark, data_dir, "run_polls").select(*RUN, "observed_at", "poll_id")
    seq = with_previous(polls, RUN, "observed_at", "poll_id", unit="hour")
    starts = seq.withColumn(
        "_start",
        F.when(
            F.col("prev_poll_id").isNull()
            | (seconds_between("prev_observed_at", "observed_at") > F.lit(silence_s)),
            1,
        ).otherwise(0),
    )
    numbered = running_agg(starts, RUN, "observed_at", "poll_id", "_start", "session_no")
    return numbered.groupBy(*RUN, F.col("session_no").cast("int").alias("session_no")).agg(
        F.min("observed_at").alias("session_start"),
        F.max("observed_at").alias("session_end"),
        F.count(F.lit(1)).alias("polls"),
    )


def _state_changes(polls: DataFrame) -> DataFrame:
    """Distinct polls with a state, keeping only those whose state differs
    from the previous such poll of the run (the first poll always stays)."""
    stated = polls.where(F.col("state").isNotNull()).select(*RUN, "observed_at", "poll_id", "state")
    seq = with_previous(stated, RUN, "observed_at", "poll_id", carry=["state"], unit="hour")
    return seq.where(F.col("prev_poll_id").isNull() | (F.col("prev_state") != F.col("state")))


def state_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each observed state change (exact text), and of runs showing it."""
    changes = _state_changes(read_table(spark, data_dir, "run_polls")).where(
        F.col("prev_poll_id").isNotNull()
    )
    return changes.groupBy(
        F.col("prev_state").alias("from_state"), F.col("state").alias("to_state")
    ).agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct(*RUN).alias("runs"),
    )


def run_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the ordered stretches of equal states with the time each began."""
    changes = _state_changes(read_table(spark, data_dir, "run_polls"))
    return changes.groupBy(*RUN).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("observed_at", "poll_id", "state"))),
            lambda s: F.struct(s["state"].alias("state"), s["observed_at"].alias("since")),
        ).alias("history")
    )


def late_poll_report(spark: SparkSession, data_dir: str, late_s: float = 3600.0) -> DataFrame:
    """Arrival lateness of distinct polls per application and observation day."""
    polls = read_table(spark, data_dir, "run_polls").select(
        "poll_id", "application_id", "observed_at", "ingested_at"
    ).dropDuplicates(["poll_id"])
    lag = seconds_between("observed_at", "ingested_at")
    return polls.groupBy("application_id", F.to_date("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.count(F.when(lag > F.lit(late_s), 1)).alias("late"),
        F.max(lag).alias("max_lag_s"),
    )


def poll_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the poll log without repeated deliveries (one row per poll_id); return it."""
    path = out_dir or new_job_dir(spark, "polls_clean")
    read_table(spark, data_dir, "run_polls").dropDuplicates(["poll_id"]).write.mode(
        "overwrite"
    ).parquet(path)
    return spark.read.parquet(path)


def classify_states(polls: DataFrame) -> DataFrame:
    """Add ``reason``: null for a valid state, else ``null``, ``case_or_space``
    (valid once trimmed and upper-cased) or ``unknown``."""
    st = F.col("state")
    fixed = F.upper(F.regexp_replace(st, "^\\s+|\\s+$", ""))
    reason = (
        F.when(st.isNull(), F.lit("null"))
        .when(st.isin(*VALID_STATES), F.lit(None).cast("string"))
        .when(fixed.isin(*VALID_STATES), F.lit("case_or_space"))
        .otherwise(F.lit("unknown"))
    )
    return polls.withColumn("reason", reason)


def invalid_state_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split distinct polls into clean and quarantined ones, with reasons.

    Returns the quarantine rows: poll_id, job_run_id, state, reason.
    """
    root = out_dir or new_job_dir(spark, "poll_states")
    polls = classify_states(read_table(spark, data_dir, "run_polls").dropDuplicates(["poll_id"]))
    stored = split_by(polls, F.col("reason").isNull(), "clean", root)
    return stored.where(~F.col("clean")).select("poll_id", "job_run_id", "state", "reason")


def limit_rows_ordered(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The latest ``n`` polls by (observed_at, poll_id) descending: a repeatable limit."""
    polls = read_table(spark, data_dir, "run_polls")
    return polls.orderBy(F.col("observed_at").desc(), F.col("poll_id").desc()).limit(n)


def concurrent_runs_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak number of runs in progress at once, per application and day.

    A run is in progress over ``[first poll, last poll]``.
    """
    polls = read_table(spark, data_dir, "run_polls")
    spans = polls.groupBy(*RUN).agg(
        F.min("observed_at").alias("start"), F.max("observed_at").alias("end")
    )
    return peak_overlap_per_day(spans, ["application_id"], "job_run_id")
