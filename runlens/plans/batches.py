"""Scheduled workflow batches: verdicts, success rates, skipped tasks, coverage gaps.

A batch is one scheduled execution of a workflow; its tasks run in
``task_seq`` order and a failure stops the later ones.  The verdict rule
follows the two-task workflow sample: a batch succeeds only when every task
of its workflow succeeded, and cancelled tasks count as failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.states import CANCELLED_STATES, FAILED, SUCCESS
from runlens.functions.timecols import hours, seconds_between
from runlens.operators.intervals import gaps_between, merge_intervals
from runlens.operators.run_status import submitted_run_status
from runlens.session import ensure_checkpoint_dir
from runlens.sources.tables import read_table

FAILED_TASK_STATES = (FAILED, *CANCELLED_STATES)


def _batch_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled runs with status, materialised once: the verdict reads them
    three times (names, per-task flags, expected tasks)."""
    ensure_checkpoint_dir(spark)
    runs = submitted_run_status(
        read_table(spark, data_dir, "job_runs"),
        read_table(spark, data_dir, "run_polls"),
        "batch_id",
        "workflow_id",
        "task_seq",
        "task_name",
        "schedule_time",
        "submitted_at",
    )
    return runs.where(F.col("batch_id").isNotNull()).checkpoint()


def batch_verdicts(batch_runs: DataFrame, workflow_tasks: DataFrame) -> DataFrame:
    """Verdict per batch from its runs (with status) and the workflows' tasks.

    Columns: batch_id, workflow_id, schedule_time, complete, success,
    failed_tasks.  ``complete``: every task of the workflow has a run with a
    terminal status; ``success``: every task has a successful run;
    ``failed_tasks``: names of failed or cancelled runs in task order.
    """
    failed = F.when(
        F.col("status").isin(*FAILED_TASK_STATES), F.struct("task_seq", "task_name")
    )
    batches = batch_runs.groupBy("batch_id").agg(
        F.min("workflow_id").alias("workflow_id"),
        F.min("schedule_time").alias("schedule_time"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(failed)), lambda t: t["task_name"]), ", "
        ).alias("failed_tasks"),
    )
    per_task = batch_runs.groupBy("batch_id", "task_seq").agg(
        F.max("is_terminal").alias("_done"), F.max("success").alias("_ok")
    )
    expected = batches.select("batch_id", "workflow_id").join(
        workflow_tasks.select("workflow_id", "task_seq").distinct(), "workflow_id"
    )
    checks = (
        expected.join(per_task, ["batch_id", "task_seq"], "left")
        .groupBy("batch_id")
        .agg(
            F.bool_and(F.coalesce(F.col("_done"), F.lit(False))).alias("complete"),
            F.bool_and(F.coalesce(F.col("_ok"), F.lit(False))).alias("success"),
        )
    )
    return batches.join(checks, "batch_id", "left").select(
        "batch_id",
        "workflow_id",
        "schedule_time",
        F.coalesce(F.col("complete"), F.lit(True)).alias("complete"),
        F.coalesce(F.col("success"), F.lit(True)).alias("success"),
        "failed_tasks",
    )


def workflow_batch_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One verdict per scheduled batch with its failed task names."""
    verdicts = batch_verdicts(
        _batch_runs(spark, data_dir), read_table(spark, data_dir, "workflow_tasks")
    )
    return verdicts.select("batch_id", "workflow_id", "complete", "success", "failed_tasks")


def workflow_daily_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of batches that succeeded per workflow and schedule day."""
    verdicts = batch_verdicts(
        _batch_runs(spark, data_dir), read_table(spark, data_dir, "workflow_tasks")
    ).where(F.col("workflow_id").isNotNull() & F.col("schedule_time").isNotNull())
    return (
        verdicts.groupBy("workflow_id", F.to_date("schedule_time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("batches"),
            F.count(F.when(F.col("success"), 1)).alias("succeeded"),
        )
        .withColumn("success_rate", F.col("succeeded").cast("double") / F.col("batches"))
    )


def batch_missing_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches whose later tasks were never submitted, with the skipped names."""
    job_runs = read_table(spark, data_dir, "job_runs").where(F.col("batch_id").isNotNull())
    tasks = read_table(spark, data_dir, "workflow_tasks").select(
        "workflow_id", "task_seq", "task_name"
    ).distinct()
    batches = job_runs.groupBy("batch_id").agg(F.min("workflow_id").alias("workflow_id"))
    present = job_runs.select("batch_id", "task_seq").distinct()
    missing = batches.join(tasks, "workflow_id").join(present, ["batch_id", "task_seq"], "left_anti")
    return missing.groupBy("batch_id", "workflow_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("task_seq", "task_name"))), lambda t: t["task_name"]
        ).alias("missing"),
        F.min("task_seq").cast("int").alias("first_missing_seq"),
    )


def slice_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods no successful scheduled run covered, per workflow.

    A successful run covers ``[schedule_time - offset_hour hours,
    schedule_time)``; each workflow's covered intervals are merged (touching
    ones join) and the holes between them are reported.  A run with an
    offset of zero or less covers nothing and is left out.
    """
    runs = submitted_run_status(
        read_table(spark, data_dir, "job_runs"),
        read_table(spark, data_dir, "run_polls"),
        "workflow_id",
        "schedule_time",
        "offset_hour",
    ).where(
        F.col("schedule_time").isNotNull()
        & F.col("offset_hour").isNotNull()
        & (F.col("status") == SUCCESS)
    )
    ensure_checkpoint_dir(spark)
    covered = (
        runs.select(
            "workflow_id",
            (F.col("schedule_time") - hours("offset_hour")).alias("start"),
            F.col("schedule_time").alias("end"),
        )
        .where(F.col("start") < F.col("end"))
        .checkpoint()
    )
    gaps = gaps_between(merge_intervals(covered, ["workflow_id"]), ["workflow_id"])
    return gaps.withColumn("hours", seconds_between("gap_start", "gap_end") / F.lit(3600.0))


def run_retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled slots re-run in several batches, and which try succeeded.

    A slot is a workflow and schedule time; its batches are ordered by their
    first submission (then batch id).  One row per slot with a schedule
    time: ``batches`` in that order, ``tries`` (their number),
    ``succeeded`` (some batch succeeded) and ``first_success_try`` (1-based
    position of the first successful batch, null if none).
    """
    runs = _batch_runs(spark, data_dir)
    verdicts = batch_verdicts(runs, read_table(spark, data_dir, "workflow_tasks"))
    started = runs.groupBy("batch_id").agg(F.min("submitted_at").alias("first_submitted_at"))
    slots = (
        verdicts.where(F.col("workflow_id").isNotNull() & F.col("schedule_time").isNotNull())
        .join(started, "batch_id")
        .groupBy("workflow_id", "schedule_time")
        .agg(F.array_sort(F.collect_list(F.struct("first_submitted_at", "batch_id", "success"))).alias("_b"))
    )
    position = F.array_position(F.transform("_b", lambda b: b["success"]), True)
    return slots.select(
        "workflow_id",
        "schedule_time",
        F.transform("_b", lambda b: b["batch_id"]).alias("batches"),
        F.size("_b").cast("long").alias("tries"),
        F.exists("_b", lambda b: b["success"]).alias("succeeded"),
        F.when(position > 0, position.cast("int")).alias("first_success_try"),
    )


def schedule_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late scheduled batches start: per workflow, the delay from each
    batch's schedule time to its first submission, summarised.

    Columns: workflow_id, batches, avg_delay_s, max_delay_s, late_batches
    (batches first submitted more than a minute after their schedule time).
    """
    runs = read_table(spark, data_dir, "job_runs").where(
        F.col("batch_id").isNotNull() & F.col("schedule_time").isNotNull()
    )
    per_batch = runs.groupBy("batch_id").agg(
        F.min("workflow_id").alias("workflow_id"),
        F.min("schedule_time").alias("schedule_time"),
        F.min("submitted_at").alias("first_submitted_at"),
    ).where(F.col("workflow_id").isNotNull())
    delay = seconds_between("schedule_time", "first_submitted_at")
    return per_batch.groupBy("workflow_id").agg(
        F.count(F.lit(1)).alias("batches"),
        F.avg(delay).alias("avg_delay_s"),
        F.max(delay).alias("max_delay_s"),
        F.count(F.when(delay > F.lit(60.0), 1)).alias("late_batches"),
    )
