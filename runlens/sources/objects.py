"""The object-store inventory (``store_objects``): versions, log keys, bodies.

Bodies are the heavy column.  Every helper here narrows by key and picks
versions on the light columns first, so a scan never drags bodies through a
shuffle it does not need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.gzip_text import gunzip_utf8
from runlens.session import new_job_dir

OBJECT_KEYS = ("bucket", "object_key", "version_id")

# Driver logs: <prefix>/applications/<application_id>/jobs/<job_run_id>/SPARK_DRIVER/<log_type>.gz
DRIVER_LOG_KEY = "/applications/([^/]+)/jobs/([^/]+)/SPARK_DRIVER/(stderr|stdout)\\.gz$"
# Any run log object: .../applications/<application_id>/jobs/<job_run_id>/SPARK_DRIVER/ or SPARK_EXECUTOR/
RUN_LOG_KEY = "/applications/([^/]+)/jobs/([^/]+)/(SPARK_DRIVER|SPARK_EXECUTOR)/"
EXECUTOR_PART = "/SPARK_EXECUTOR/([^/]+)/"

LOG_TYPES = ("stderr", "stdout")


def object_uri(bucket: Column | str = "bucket", key: Column | str = "object_key") -> Column:
    """``s3://<bucket>/<object_key>``: the address runs use for an object."""
    b = F.col(bucket) if isinstance(bucket, str) else bucket
    k = F.col(key) if isinstance(key, str) else key
    return F.concat(F.lit("s3://"), b, F.lit("/"), k)


def latest_versions(objects: DataFrame) -> DataFrame:
    """Keep, per ``(bucket, object_key)``, the version with the latest
    ``last_modified`` (ties: the greatest ``version_id``).

    Objects without a full version key are left out.  The choice is made on
    the light columns only.  The superseded versions, mostly few, are stored
    first: Spark then knows their size, and where they are small enough to
    broadcast, bodies are filtered in place.
    """
    versions = objects.select("bucket", "object_key", "version_id", "last_modified")
    newest = versions.groupBy("bucket", "object_key").agg(
        F.max(F.struct("last_modified", "version_id"))["version_id"].alias("_newest"),
        F.min("version_id").alias("_least"),
        F.max("version_id").alias("_greatest"),
    )
    several = newest.where(~F.col("_least").eqNullSafe(F.col("_greatest")) | F.col("_newest").isNull())
    superseded = (
        versions.join(several, ["bucket", "object_key"])
        .where(~F.col("version_id").eqNullSafe(F.col("_newest")))
        .select(*OBJECT_KEYS)
        .distinct()
    )
    path = new_job_dir(objects.sparkSession, "superseded_versions")
    superseded.write.parquet(path)
    stored = objects.sparkSession.read.schema(superseded.schema).parquet(path)
    return objects.dropna(subset=list(OBJECT_KEYS)).join(stored, list(OBJECT_KEYS), "left_anti")


def with_driver_log_key(objects: DataFrame) -> DataFrame:
    """Keep driver stderr/stdout objects and add ``application_id``,
    ``job_run_id`` and ``log_type`` parsed from the key."""
    k = F.col("object_key")
    return (
        objects.where(k.rlike(DRIVER_LOG_KEY))
        .withColumn("application_id", F.regexp_extract(k, DRIVER_LOG_KEY, 1))
        .withColumn("job_run_id", F.regexp_extract(k, DRIVER_LOG_KEY, 2))
        .withColumn("log_type", F.regexp_extract(k, DRIVER_LOG_KEY, 3))
    )


def latest_driver_logs(objects: DataFrame) -> DataFrame:
    """Latest version of every driver stderr/stdout object, with its run keys."""
    return latest_versions(with_driver_log_key(objects))


def decoded(objects: DataFrame, body: str = "body") -> DataFrame:
    """Add ``reason`` (null when readable) and ``content`` from the gzip body.

    ``content`` is the decoded text, ``''`` for invalid UTF-8, and null when
    the body is not a complete gzip stream.  The body column is dropped.
    """
    d = gunzip_utf8(body)
    return objects.withColumn("_d", d).select(
        *[c for c in objects.columns if c != body],
        F.col("_d.reason").alias("reason"),
        F.col("_d.text").alias("content"),
    )


def readable_driver_logs(objects: DataFrame, log_types: Sequence[str] = LOG_TYPES) -> DataFrame:
    """Decoded text of the latest driver logs whose gzip and UTF-8 both decode.

    Only logs of ``log_types`` are decoded.

    Columns: ``bucket, object_key, application_id, job_run_id, log_type,
    content``.
    """
    logs = with_driver_log_key(objects.select("bucket", "object_key", "version_id", "last_modified", "body"))
    logs = latest_versions(logs.where(F.col("log_type").isin(*log_types)))
    return (
        decoded(logs)
        .where(F.col("reason").isNull())
        .select("bucket", "object_key", "application_id", "job_run_id", "log_type", "content")
    )
