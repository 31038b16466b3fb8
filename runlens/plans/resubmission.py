"""Scheduled task executions that still have to succeed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.cron import schedule_times
from runlens.operators.run_status import submitted_run_status
from runlens.sources.tables import read_table


def task_resubmission_list(
    spark: SparkSession, data_dir: str, start: str = "2025-03-01 00:00:00", end: str = "2025-06-01 00:00:00"
) -> DataFrame:
    """Each scheduled execution of a workflow task from ``start`` to before ``end``
    that never succeeded: it failed, was skipped or never started.

    ``runs`` counts its runs and ``unfinished`` those that may still be going on.
    """
    slot = ["workflow_id", "task_seq", "schedule_time"]
    tasks = read_table(spark, data_dir, "workflow_tasks").select("workflow_id", "task_seq", "task_name", "application_id", "cron")
    scheduled = read_table(spark, data_dir, "job_runs").where(F.col("schedule_time").isNotNull())
    runs = submitted_run_status(scheduled, read_table(spark, data_dir, "run_polls"), *slot)
    outcomes = runs.groupBy(*slot).agg(
        F.count("*").alias("runs"), F.count_if(~F.col("is_terminal")).alias("unfinished"), F.bool_or("success").alias("_done")
    )
    return (
        schedule_times(tasks, "cron", start, end).join(outcomes, slot, "left")
        .where(~F.coalesce("_done", F.lit(False)))
        .select(*slot, "task_name", "application_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("runs", "unfinished")])
    )
