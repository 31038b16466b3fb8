"""Reports over resolved run status: daily counts, rankings, failure rates.

Every job here resolves runs with :mod:`runlens.operators.run_status` (one
partial aggregate over the poll log) and then groups the result, which is
one row per run: orders of magnitude smaller than the poll log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.functions.states import CANCELLED_STATES, FAILED, TERMINAL_STATES
from runlens.operators.run_status import run_status, submitted_run_status
from runlens.session import new_job_dir
from runlens.sources.tables import read_table


def _runs(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return submitted_run_status(
        read_table(spark, data_dir, "job_runs"), read_table(spark, data_dir, "run_polls"), *columns
    )


def resolve_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every run key present in the poll log.

    Columns: application_id, job_run_id, status, is_terminal, success.
    """
    polls = read_table(spark, data_dir, "run_polls")
    return run_status(polls).select("application_id", "job_run_id", "status", "is_terminal", "success")


def run_status_table_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Resolve every run's status and (over)write the runs table; return it.

    The runs table is what the monitoring and reporting jobs read.  A rerun
    replaces its whole content.
    """
    path = out_dir or new_job_dir(spark, "runs")
    resolve_runs(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs per application, submission day and resolved status."""
    runs = _runs(spark, data_dir, "application_id", "submitted_at")
    return (
        runs.groupBy("application_id", F.to_date("submitted_at").alias("day"), "status")
        .agg(F.count(F.lit(1)).alias("runs"))
    )


def status_rollup_by_app_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run counts with subtotals per application-day, per application and overall.

    ``level`` 3 is (application, day, status), 2 is (application, day), 1 is
    the application and 0 the grand total; coarser columns are null.
    """
    runs = _runs(spark, data_dir, "application_id", "submitted_at").withColumn(
        "day", F.to_date("submitted_at")
    )
    level = F.lit(3) - (
        F.grouping("application_id") + F.grouping("day") + F.grouping("status")
    ).cast("int")
    return runs.rollup("application_id", "day", "status").agg(
        level.alias("level"), F.count(F.lit(1)).alias("runs")
    ).select("application_id", "day", "status", "level", "runs")


def failure_rate_by_job_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exact job name: finished runs, failures, cancellations and failure rate."""
    runs = _runs(spark, data_dir, "job_name").where(F.col("is_terminal"))
    failed = F.count(F.when(F.col("status") == FAILED, 1))
    return (
        runs.groupBy("job_name")
        .agg(
            F.count(F.lit(1)).alias("finished"),
            failed.alias("failed"),
            F.count(F.when(F.col("status").isin(*CANCELLED_STATES), 1)).alias("cancelled"),
        )
        .withColumn("failure_rate", F.col("failed").cast("double") / F.col("finished"))
    )


def application_run_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications ranked per day by finished runs, with the gap to the busiest."""
    runs = _runs(spark, data_dir, "application_id", "submitted_at")
    per_day = runs.groupBy(F.to_date("submitted_at").alias("day"), "application_id").agg(
        F.count(F.when(F.col("is_terminal"), 1)).alias("finished")
    )
    w_rank = Window.partitionBy("day").orderBy(F.col("finished").desc())
    w_day = Window.partitionBy("day")
    return per_day.select(
        "day",
        "application_id",
        "finished",
        F.dense_rank().over(w_rank).cast("int").alias("rank"),
        (F.max("finished").over(w_day) - F.col("finished")).alias("behind"),
    )


def failed_run_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """A reproducible Bernoulli sample of failed runs for manual review.

    Each run is kept when a seeded hash of its id falls below ``fraction``,
    so the sample depends only on the seed and the run, never on how the
    data is partitioned.
    """
    runs = _runs(spark, data_dir, "application_id", "job_name").where(F.col("status") == FAILED)
    scale = 1 << 30
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("job_run_id")), F.lit(scale))
    return runs.where(u < F.lit(int(fraction * scale))).select("job_run_id", "application_id", "job_name")


def runs_without_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted runs the state collector never observed."""
    runs = read_table(spark, data_dir, "job_runs").select(
        "job_run_id", "application_id", "job_name", "submitted_at"
    ).dropDuplicates(["job_run_id"])
    # One row per observed run before the join: the partial aggregate folds a
    # run with very many polls into one row per task.
    observed = read_table(spark, data_dir, "run_polls").select("job_run_id").distinct()
    return runs.join(observed, "job_run_id", "left_anti")


def polls_without_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed runs that the submission log does not know (orphan polls)."""
    runs = read_table(spark, data_dir, "job_runs").select("job_run_id")
    polls = read_table(spark, data_dir, "run_polls").select(
        "job_run_id", "poll_id", "observed_at", "application_id"
    )
    # Summarise per run first (partial aggregates), then keep unknown runs.
    per_run = polls.groupBy("job_run_id").agg(
        F.count_distinct("poll_id").alias("polls"),
        F.min("observed_at").alias("first_observed_at"),
        F.max("observed_at").alias("last_observed_at"),
        F.array_sort(F.collect_set("application_id")).alias("application_ids"),
    )
    return per_run.join(runs.distinct(), "job_run_id", "left_anti")


def stuck_runs(
    spark: SparkSession,
    data_dir: str,
    as_of: str = "2025-06-01 00:00:00",
    silence_hours: int = 6,
) -> DataFrame:
    """Runs with no terminal poll, silent for ``silence_hours`` before ``as_of``."""
    polls = read_table(spark, data_dir, "run_polls")
    order = F.struct("observed_at", "poll_id")
    per_run = polls.groupBy("application_id", "job_run_id").agg(
        F.max("observed_at").alias("last_observed_at"),
        F.max_by("state", order).alias("last_state"),
        F.count_distinct("poll_id").alias("polls"),
        F.max(F.col("state").isin(*TERMINAL_STATES)).alias("_any_terminal"),
    )
    cutoff = F.to_timestamp_ntz(F.lit(as_of)) - F.make_dt_interval(F.lit(0), F.lit(silence_hours))
    return per_run.where(
        ~F.coalesce(F.col("_any_terminal"), F.lit(False)) & (F.col("last_observed_at") < cutoff)
    ).select("application_id", "job_run_id", "last_observed_at", "last_state", "polls")


def terminal_state_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs reported in more than one terminal state, states in order of first sight."""
    polls = read_table(spark, data_dir, "run_polls").where(F.col("state").isin(*TERMINAL_STATES))
    firsts = polls.groupBy("application_id", "job_run_id", "state").agg(
        F.min(F.struct("observed_at", "poll_id")).alias("first")
    )
    return (
        firsts.groupBy("application_id", "job_run_id")
        .agg(F.array_sort(F.collect_list(F.struct("first", "state"))).alias("_seen"))
        .where(F.size("_seen") >= 2)
        .select(
            "application_id",
            "job_run_id",
            F.transform("_seen", lambda s: s["state"]).alias("terminal_states"),
        )
    )


def state_at_time(spark: SparkSession, data_dir: str, at: str = "2025-04-15 12:00:00") -> DataFrame:
    """As-of lookup: each run's last known state at instant ``at``."""
    polls = read_table(spark, data_dir, "run_polls").where(
        F.col("observed_at") <= F.to_timestamp_ntz(F.lit(at))
    )
    last = polls.groupBy("application_id", "job_run_id").agg(
        F.max_by(F.struct("observed_at", "state"), F.struct("observed_at", "poll_id")).alias("_l")
    )
    return last.select(
        "application_id",
        "job_run_id",
        F.col("_l.observed_at").alias("observed_at"),
        F.col("_l.state").alias("state_at"),
    )


def approx_distinct_runs_per_app_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct runs observed per application and day."""
    polls = read_table(spark, data_dir, "run_polls")
    return polls.groupBy("application_id", F.to_date("observed_at").alias("day")).agg(
        F.approx_count_distinct("job_run_id", rsd=0.01).alias("runs_estimate")
    )
