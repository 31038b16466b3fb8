"""Driver-log addresses and lookups, as the submitter prints logs of a failed run.

The submitter builds ``<log_uri>applications/<app>/jobs/<run>/SPARK_DRIVER/
<log_type>.gz``, splits it into bucket and key on ``/``, fetches it and
prints stderr then stdout, with ``''`` for anything it cannot read.  Here the
same addresses are computed for a table of runs and matched against the
object inventory with joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.sources.objects import DRIVER_LOG_KEY, decoded, latest_versions, object_uri

# Log types in the order the submitter prints them.
LOG_ORDER = (("stderr", 0), ("stdout", 1))


def with_final_slash(uri: Column) -> Column:
    return F.when(uri.endswith("/"), uri).otherwise(F.concat(uri, F.lit("/")))


def driver_log_uri(log_uri: Column, application_id: Column, job_run_id: Column, log_type: Column) -> Column:
    """``<log_uri>/applications/<app>/jobs/<run>/SPARK_DRIVER/<log_type>.gz``."""
    return F.concat(
        with_final_slash(log_uri),
        F.lit("applications/"),
        application_id,
        F.lit("/jobs/"),
        job_run_id,
        F.lit("/SPARK_DRIVER/"),
        log_type,
        F.lit(".gz"),
    )


def split_uri(uri: Column) -> tuple[Column, Column]:
    """(bucket, object_key): the third ``/`` field and everything after it."""
    parts = F.split(uri, "/", 4)
    return F.try_element_at(parts, F.lit(3)), F.try_element_at(parts, F.lit(4))


def log_locations(runs: DataFrame, log_types=LOG_ORDER) -> DataFrame:
    """Two rows per run (stderr, stdout) with the address split into bucket and key.

    ``runs`` needs ``application_id``, ``job_run_id`` and ``log_uri``; other
    columns are kept.  Nothing is fetched.
    """
    kinds = F.array(
        *[F.struct(F.lit(t).alias("log_type"), F.lit(i).alias("log_order")) for t, i in log_types]
    )
    exploded = runs.withColumn("_k", F.explode(kinds))
    uri = driver_log_uri(
        F.col("log_uri"), F.col("application_id"), F.col("job_run_id"), F.col("_k.log_type")
    )
    with_uri = exploded.withColumn("uri", uri)
    bucket, key = split_uri(F.col("uri"))
    return with_uri.select(
        *[c for c in runs.columns],
        F.col("_k.log_order").cast("int").alias("log_order"),
        F.col("_k.log_type").alias("log_type"),
        "uri",
        bucket.alias("bucket"),
        key.alias("object_key"),
    )


def fetch_logs(
    locations: DataFrame, objects: DataFrame, reduce: Callable[[Column], Column] = lambda text: text
) -> DataFrame:
    """Attach the decoded latest object at each location's ``uri``.

    Adds ``reason`` (``missing`` when no object exists at the address,
    otherwise the decoder's reason or null) and ``content`` (``''`` whenever
    the text cannot be read).  Only driver-log objects at wanted addresses
    are decoded, and bodies are joined in after the version choice.
    ``reduce`` is applied to a text before it is joined to its location.
    """
    wanted = locations.select("uri").distinct()
    light = objects.select("bucket", "object_key", "version_id", "last_modified").where(
        F.col("object_key").rlike(f"(?:^|/){DRIVER_LOG_KEY[1:]}")  # a log root may be the bucket itself
    )
    newest = latest_versions(light).withColumn("uri", object_uri()).join(wanted, "uri")
    bodies = objects.select("bucket", "object_key", "version_id", "body").join(
        newest.select("bucket", "object_key", "version_id", "uri"),
        ["bucket", "object_key", "version_id"],
    )
    texts = decoded(bodies).select("uri", F.col("reason").alias("_reason"), reduce(F.col("content")).alias("_content"))
    joined = locations.join(texts, "uri", "left")
    found = F.col("_content").isNotNull() | F.col("_reason").isNotNull()
    return joined.withColumn(
        "reason", F.when(~found, F.lit("missing")).otherwise(F.col("_reason"))
    ).withColumn(
        "content", F.when(F.col("_reason").isNull() & found, F.col("_content")).otherwise(reduce(F.lit("")))
    ).drop("_reason", "_content")
