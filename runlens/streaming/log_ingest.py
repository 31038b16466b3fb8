"""Incremental driver-log ingest: each run takes the objects modified after the
previous run's high-water mark and adds them, decoded, to the logs table.

An increment writes its own objects only.  Readers take the version with the
latest ``(last_modified, version_id)`` per ``(bucket, object_key)``, so a newer
unreadable version replaces an older readable one.  Unreadable objects stay in
the table with the reason, apart from the logs: that is the quarantine list.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.timecols import ntz
from runlens.sources.objects import decoded, latest_versions, with_driver_log_key
from runlens.streaming.tables import read_increments, read_mark, write_increment, write_mark

OBJECT_SCHEMA = (
    "bucket string, object_key string, version_id string, last_modified timestamp_ntz, size_bytes bigint, "
    "application_id string, job_run_id string, log_type string, reason string, content string"
)
OBJECT_COLUMNS = [field.split()[0] for field in OBJECT_SCHEMA.split(", ")]


def ingest_new_driver_logs(spark: SparkSession, objects: DataFrame, root: str) -> int:
    """One ingest run over the object inventory ``objects``; returns the
    number of new object versions taken."""
    number, mark = read_mark(spark, f"{root}/marks")
    logs = with_driver_log_key(objects)
    if mark is not None:
        logs = logs.where(F.col("last_modified") > ntz(mark))
    top = logs.agg(F.count(F.lit(1)).alias("n"), F.max("last_modified").alias("hi")).first()
    if not top["n"]:
        return 0
    # What arrives from here on belongs to the next run.
    logs = logs.where(F.col("last_modified") <= ntz(top["hi"]))
    write_increment(decoded(latest_versions(logs)).select(*OBJECT_COLUMNS), f"{root}/logs", number + 1)
    write_mark(spark, f"{root}/marks", number + 1, top["hi"].strftime("%Y-%m-%d %H:%M:%S.%f"))
    return int(top["n"])


def ingest_driver_logs_incrementally(
    spark: SparkSession, objects: DataFrame, root: str, every_hours: int = 24 * 7
) -> DataFrame:
    """Catch up on the inventory in increments of ``every_hours`` of
    ``last_modified``, one ingest run each, resuming after the last mark.

    Returns the logs table.
    """
    _, mark = read_mark(spark, f"{root}/marks")
    pending = with_driver_log_key(objects)
    if mark is not None:
        pending = pending.where(F.col("last_modified") > ntz(mark))
    span = pending.agg(F.min("last_modified").alias("lo"), F.max("last_modified").alias("hi")).first()
    if span["lo"] is not None:
        step = dt.timedelta(hours=every_hours)
        cutoff = dt.datetime.combine(span["lo"].date(), dt.time()) + step
        while True:
            ingest_new_driver_logs(spark, objects.where(F.col("last_modified") < ntz(cutoff)), root)
            if cutoff > span["hi"]:
                break
            cutoff += step
    return read_logs(spark, root)


def read_logs(spark: SparkSession, root: str) -> DataFrame:
    """The logs table: readable latest versions with their decoded text."""
    stored = latest_versions(read_increments(spark, f"{root}/logs", OBJECT_SCHEMA))
    return stored.where(F.col("content").isNotNull()).select(
        "bucket", "object_key", "application_id", "job_run_id", "log_type", "content"
    )


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every object version an ingest run could not read, with the reason."""
    stored = read_increments(spark, f"{root}/logs", OBJECT_SCHEMA)
    return stored.where(F.col("reason").isNotNull()).select(
        "bucket", "object_key", "version_id", "last_modified", "reason", "increment"
    )
