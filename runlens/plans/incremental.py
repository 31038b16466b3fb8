"""Incremental jobs over the history tables: runs table upsert, log ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.session import new_job_dir
from runlens.sources.tables import read_table
from runlens.streaming.log_events import add_new_events, read_events
from runlens.streaming.log_ingest import ingest_driver_logs_incrementally
from runlens.streaming.option_history import merge_submissions, read_history
from runlens.streaming.run_table import upsert_increments


def runs_table_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, increment_hours: int = 24
) -> DataFrame:
    """Merge the poll log into the runs table one day of arrivals at a time."""
    root = out_dir or new_job_dir(spark, "runs_upsert")
    polls = read_table(spark, data_dir, "run_polls")
    return upsert_increments(spark, polls, root, increment_hours)


def driver_log_incremental_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, every_hours: int = 24 * 7
) -> DataFrame:
    """Ingest driver logs run by run (a week of object changes each)."""
    root = out_dir or new_job_dir(spark, "log_ingest")
    objects = read_table(spark, data_dir, "store_objects")
    return ingest_driver_logs_incrementally(spark, objects, root, every_hours)


def job_option_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The periods in which each job's Spark settings stayed the same, merged
    from the submission log one month at a time."""
    root = out_dir or new_job_dir(spark, "option_history")
    records = read_table(spark, data_dir, "job_runs").select("job_name", "submitted_at", "job_run_id", "spark_conf")
    month = F.date_trunc("month", "submitted_at")
    months = [r[0] for r in records.select(month).distinct().sort(month).collect()]
    for number, start in enumerate(months or [None]):
        merge_submissions(spark, records.where(month.eqNullSafe(F.lit(start).cast("timestamp_ntz"))), root, number)
    return read_history(spark, root)


def log_event_records(spark: SparkSession, data_dir: str, out_dir: str | None = None, every_hours: int = 24 * 30) -> DataFrame:
    """Events of all driver logs, tracebacks included, as the view ``log_events``
    that any SQL statement of the session can search."""
    root = out_dir or new_job_dir(spark, "log_events")
    ingest_driver_logs_incrementally(spark, read_table(spark, data_dir, "store_objects"), root, every_hours)
    add_new_events(spark, root)
    read_events(spark, root).createOrReplaceTempView("log_events")
    return spark.table("log_events")
