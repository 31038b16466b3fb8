"""A table of all driver-log events that is kept current as logs arrive.

Each run takes the log versions that the ingest added since the last one, cuts them
into events and appends these as an increment.  Readers see the events of the latest
version of each log only.  An increment that runs again replaces just its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.log_events import EVENT_FIELDS, log_events
from runlens.streaming.log_ingest import OBJECT_SCHEMA
from runlens.streaming.tables import read_increments, read_mark, write_increment, write_mark

VERSION = ("bucket", "object_key", "version_id")
EVENT_SCHEMA = (
    "bucket string, object_key string, version_id string, application_id string, job_run_id string, log_type string, "
    "event_no int, event_time timestamp_ntz, level string, source string, message string"
)


def add_new_events(spark: SparkSession, root: str) -> None:
    """Cut the logs ingested under ``root`` since the last call into events."""
    done, _ = read_mark(spark, f"{root}/event_marks")
    latest, _ = read_mark(spark, f"{root}/marks")
    if latest > done:
        logs = read_increments(spark, f"{root}/logs", OBJECT_SCHEMA, done).where((F.col("increment") <= latest) & F.col("reason").isNull())
        events = logs.select(*VERSION, "application_id", "job_run_id", "log_type", F.inline(log_events(F.col("content"))))
        write_increment(events, f"{root}/events", latest)
        write_mark(spark, f"{root}/event_marks", latest)


def read_events(spark: SparkSession, root: str) -> DataFrame:
    """One row per event of the latest version of each log."""
    versions = read_increments(spark, f"{root}/logs", OBJECT_SCHEMA).groupBy("bucket", "object_key").agg(
        F.max(F.struct("last_modified", "version_id"))["version_id"].alias("version_id")
    )
    events = read_increments(spark, f"{root}/events", EVENT_SCHEMA).join(versions, list(VERSION), "left_semi")
    return events.select("bucket", "object_key", "event_no", "application_id", "job_run_id", "log_type", *EVENT_FIELDS[1:])
