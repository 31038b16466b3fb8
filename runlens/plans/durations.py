"""Run timing reports: durations, usage, top-k, quantiles, trends, anomalies.

A run's duration is the time from submission to its first terminal poll.
All jobs start from :func:`run_durations`, which is one aggregate over the
poll log joined to the distinct submission records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.functions.conf import CONF, memory_mib, settings
from runlens.functions.timecols import seconds_between
from runlens.operators.quantiles import exact_median, lower_median
from runlens.operators.run_status import distinct_runs, run_status, submitted_run_status
from runlens.operators.sequences import distinct_in_order, running_agg
from runlens.session import ensure_checkpoint_dir
from runlens.sources.tables import read_table

# Origin of the day axis of the duration trend fit.
TREND_ORIGIN = "2025-03-01"


def _timed_runs(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    runs = submitted_run_status(
        read_table(spark, data_dir, "job_runs"),
        read_table(spark, data_dir, "run_polls"),
        "submitted_at",
        *columns,
    )
    return runs.withColumn("duration_s", seconds_between("submitted_at", "terminal_at"))


def run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per submitted run: submission, first observation, first terminal poll, duration."""
    job_runs = read_table(spark, data_dir, "job_runs")
    polls = read_table(spark, data_dir, "run_polls")
    runs = distinct_runs(job_runs, "application_id", "submitted_at")
    status = run_status(polls, keys=("job_run_id",))
    joined = runs.join(status, "job_run_id", "left")
    return joined.select(
        "job_run_id",
        "application_id",
        "submitted_at",
        "first_observed_at",
        "terminal_at",
        F.when(F.col("is_terminal"), F.col("status")).alias("status"),
        seconds_between("submitted_at", "terminal_at").alias("duration_s"),
    )


def application_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs started, runs finished and run-hours per application and submission day."""
    runs = _timed_runs(spark, data_dir, "application_id")
    return runs.groupBy("application_id", F.to_date("submitted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count("duration_s").alias("finished"),
        (F.coalesce(F.sum("duration_s"), F.lit(0.0)) / F.lit(3600.0)).alias("run_hours"),
    )


def longest_runs_top_k(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` longest finished runs per application (ties by run id).

    ``row_number() <= k`` lets Spark insert a partial per-task top-k before
    the shuffle, so the busiest application never ships all its runs.
    """
    runs = _timed_runs(spark, data_dir, "application_id", "job_name").where(
        F.col("duration_s").isNotNull()
    )
    w = Window.partitionBy("application_id").orderBy(F.col("duration_s").desc(), F.col("job_run_id"))
    return (
        runs.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("application_id", F.col("rank").cast("int"), "job_run_id", "job_name", "duration_s")
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 of run duration per application (one pass, bounded memory)."""
    runs = _timed_runs(spark, data_dir, "application_id").where(F.col("duration_s").isNotNull())
    q = F.percentile_approx("duration_s", [0.5, 0.9, 0.99], 10000)
    return runs.groupBy("application_id").agg(F.count(F.lit(1)).alias("runs"), q.alias("_q")).select(
        "application_id",
        "runs",
        F.col("_q")[0].alias("p50_s"),
        F.col("_q")[1].alias("p90_s"),
        F.col("_q")[2].alias("p99_s"),
    )


def duration_anomaly_flags(
    spark: SparkSession, data_dir: str, min_runs: int = 10, spread: float = 5.0
) -> DataFrame:
    """Runs slower than their job's median plus ``spread`` median absolute deviations.

    Only job names with at least ``min_runs`` durations are judged, and a job
    whose deviation is 0 flags nothing.  Medians are exact but gathered in
    bounded memory (:mod:`runlens.operators.quantiles`).
    """
    ensure_checkpoint_dir(spark)
    # One row per finished run, reused by both median passes: materialise it
    # once instead of resolving run status from the poll log again per branch.
    runs = (
        _timed_runs(spark, data_dir, "job_name")
        .where(F.col("duration_s").isNotNull())
        .select("job_name", "job_run_id", "duration_s")
        .checkpoint()
    )
    med = exact_median(runs, ["job_name"], "duration_s", "median_s").where(F.col("n") >= min_runs)
    with_med = runs.join(med.select("job_name", "median_s"), "job_name").withColumn(
        "_dev", F.abs(F.col("duration_s") - F.col("median_s"))
    )
    mad = exact_median(with_med, ["job_name"], "_dev", "mad_s").select("job_name", "mad_s")
    return (
        with_med.join(mad, "job_name")
        .where(
            (F.col("mad_s") > 0)
            & (F.col("duration_s") > F.col("median_s") + F.lit(spread) * F.col("mad_s"))
        )
        .select("job_name", "job_run_id", "duration_s", "median_s", "mad_s")
    )


def duration_trend_fit(spark: SparkSession, data_dir: str, min_days: int = 3) -> DataFrame:
    """Least-squares line of daily mean duration against days since the origin, per job."""
    runs = _timed_runs(spark, data_dir, "job_name").where(F.col("duration_s").isNotNull())
    daily = runs.groupBy("job_name", F.to_date("submitted_at").alias("day")).agg(
        F.avg("duration_s").alias("y")
    ).withColumn("x", F.datediff(F.col("day"), F.to_date(F.lit(TREND_ORIGIN))).cast("double"))
    return (
        daily.groupBy("job_name")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.regr_slope("y", "x").alias("slope_s_per_day"),
            F.regr_intercept("y", "x").alias("intercept_s"),
        )
        .where(F.col("days") >= min_days)
    )


def queue_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wait from submission to the first RUNNING poll, summarised per application.

    The median is the lower middle value for an even count.
    """
    job_runs = read_table(spark, data_dir, "job_runs")
    polls = read_table(spark, data_dir, "run_polls").where(F.col("state") == "RUNNING")
    started = polls.groupBy("job_run_id").agg(F.min("observed_at").alias("started_at"))
    runs = distinct_runs(job_runs, "application_id", "submitted_at").join(started, "job_run_id")
    ensure_checkpoint_dir(spark)
    delays = runs.select(
        "application_id", seconds_between("submitted_at", "started_at").alias("d")
    ).checkpoint()
    stats = delays.groupBy("application_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("d").alias("min_delay_s"),
        F.max("d").alias("max_delay_s"),
        F.avg("d").alias("avg_delay_s"),
    )
    median = lower_median(delays, ["application_id"], "d", "median_delay_s").drop("n")
    return stats.join(median, "application_id").select(
        "application_id", "runs", "min_delay_s", "max_delay_s", "avg_delay_s", "median_delay_s"
    )


def consecutive_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive unsuccessful finished runs per job name.

    Finished runs are ordered by ``(submitted_at, job_run_id)``; the number
    of successes so far (a bucketed running sum) labels each streak, so the
    streaks are plain groups and no job name is processed in one task.
    """
    ensure_checkpoint_dir(spark)
    runs = _timed_runs(spark, data_dir, "job_name").where(F.col("is_terminal"))
    rows = runs.select(
        "job_name", "job_run_id", "submitted_at", F.col("success").cast("int").alias("_ok")
    ).checkpoint()
    ordered = distinct_in_order(rows, ["job_name"], "submitted_at", "job_run_id", copies=False)
    labelled = running_agg(ordered, ["job_name"], "submitted_at", "job_run_id", "_ok", "_oks")
    streaks = (
        labelled.where(F.col("_ok") == 0)
        .groupBy("job_name", "_oks")
        .agg(F.count(F.lit(1)).alias("len"), F.min("submitted_at").alias("start"))
    )
    best = streaks.groupBy("job_name").agg(
        F.min_by(F.struct("len", "start"), F.struct(-F.col("len"), F.col("start"))).alias("_b")
    )
    names = rows.select("job_name").distinct()
    return names.join(best, "job_name", "left").select(
        "job_name",
        F.coalesce(F.col("_b.len"), F.lit(0)).cast("long").alias("longest_streak"),
        F.col("_b.start").alias("streak_start"),
    )


def run_cost_by_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charge-back per workflow and submission day: runs, finished runs,
    run-hours, and run-hours weighted by the executor cores and memory (GiB)
    each run requested (the last ``--conf`` value of each setting; runs
    without it add nothing to that weighted sum).
    """
    runs = _timed_runs(spark, data_dir, "workflow_id", "spark_conf").where(F.col("workflow_id").isNotNull())
    confs = F.filter(settings(F.col("spark_conf")), lambda x: x["kind"] == F.lit(CONF))

    def last_value(key: str):
        vals = F.filter(confs, lambda x: x["conf_key"] == F.lit(key))
        return F.try_element_at(F.transform(vals, lambda x: x["conf_value"]), F.lit(-1))

    hours_run = F.col("duration_s") / F.lit(3600.0)
    sized = runs.select(
        "workflow_id",
        F.to_date("submitted_at").alias("day"),
        hours_run.alias("_h"),
        last_value("spark.executor.cores").alias("_cores_text"),
        (memory_mib(last_value("spark.executor.memory")) / F.lit(1024.0)).alias("_gib"),
    ).withColumn("_cores", F.expr("try_cast(_cores_text AS INT)"))
    return sized.groupBy("workflow_id", "day").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count("_h").alias("finished"),
        F.coalesce(F.sum("_h"), F.lit(0.0)).alias("run_hours"),
        F.coalesce(F.sum(F.col("_h") * F.col("_cores")), F.lit(0.0)).alias("executor_core_hours"),
        F.coalesce(F.sum(F.col("_h") * F.col("_gib")), F.lit(0.0)).alias("executor_gib_hours"),
    )
