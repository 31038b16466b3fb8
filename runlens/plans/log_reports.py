"""Driver-log jobs: ingest, quarantine, failure reports, log text analytics.

Bodies are decoded once per object by an Arrow-batched UDF; everything
after that (lines, levels, signatures, tokens) is built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.states import FAILED
from runlens.functions.text import lines, tail_lines, words
from runlens.operators.logs import fetch_logs, log_locations
from runlens.operators.run_status import distinct_runs, run_status, submitted_run_status
from runlens.session import ensure_checkpoint_dir, new_job_dir
from runlens.sources.objects import (
    RUN_LOG_KEY,
    EXECUTOR_PART,
    decoded,
    latest_driver_logs,
    latest_versions,
    readable_driver_logs,
)
from runlens.sources.tables import read_table

LOG_COLUMNS = ["bucket", "object_key", "application_id", "job_run_id", "log_type", "content"]

# A log line: 'yy/MM/dd HH:mm:ss LEVEL ...'; only '\n' ends a line.
LEVEL_LINE = "(?md)^\\d\\d/\\d\\d/\\d\\d \\d\\d:\\d\\d:\\d\\d (INFO|WARN|ERROR|DEBUG|TRACE) "
# The last line of a traceback: '<qualified.Name>: message' or just the name.
EXCEPTION_LINE = "(?md)^(?:[A-Za-z_][A-Za-z0-9_.]*)?(?:Exception|Error)(?:: .*)?$"
EXCEPTION_NAME = "^((?:[A-Za-z_][A-Za-z0-9_.]*)?(?:Exception|Error))"
EXCEPTION_CODE = "^(?:[A-Za-z_][A-Za-z0-9_.]*)?(?:Exception|Error): (\\[[^\\]]+\\])"
# An error line for the heavy-hitter report.
ERROR_LINE = " ERROR |[A-Za-z_][A-Za-z0-9_.]*(?:Exception|Error): "


def _objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "store_objects")


def driver_log_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode the latest version of every driver log into a logs table.

    Objects that are not complete gzip go to a quarantine table with their
    reason; invalid UTF-8 becomes ``''`` in the logs table and is also
    quarantined.  Returns the logs table.
    """
    root = out_dir or new_job_dir(spark, "driver_logs")
    logs = decoded(latest_driver_logs(_objects(spark, data_dir))).select(
        *LOG_COLUMNS, "version_id", "size_bytes", "reason"
    )
    # The text is written once; each reason is a partition of its own.
    logs.write.mode("overwrite").partitionBy("reason").parquet(f"{root}/logs")
    stored = spark.read.schema(logs.schema).parquet(f"{root}/logs")
    stored.where(F.col("reason").isNotNull()).select(
        "bucket", "object_key", "version_id", "size_bytes", "reason"
    ).write.mode("overwrite").parquet(f"{root}/quarantine")
    return stored.where(F.col("reason").isNull() | (F.col("reason") == "not_utf8")).select(*LOG_COLUMNS)


def corrupt_log_objects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every ``.gz`` object version that cannot be read as gzip UTF-8, with the reason.

    Writes the quarantine list as a table and returns it.
    """
    path = out_dir or new_job_dir(spark, "corrupt_logs")
    objs = _objects(spark, data_dir).where(F.col("object_key").endswith(".gz"))
    bad = decoded(objs).where(F.col("reason").isNotNull()).select(
        "bucket", "object_key", "version_id", "size_bytes", "reason"
    )
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def log_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver log lines per run, log type and level."""
    logs = readable_driver_logs(_objects(spark, data_dir))
    levels = logs.select(
        "job_run_id", "log_type", F.explode(F.regexp_extract_all("content", F.lit(LEVEL_LINE), 1)).alias("level")
    )
    return levels.groupBy("job_run_id", "log_type", "level").agg(F.count(F.lit(1)).alias("lines"))


def exception_signature(content) -> "F.Column":
    """Signature of the last exception line: its name plus ``[CODE]`` if given."""
    found = F.regexp_extract_all(content, F.lit(EXCEPTION_LINE), 0)
    last = F.try_element_at(found, F.lit(-1))
    name = F.regexp_extract(last, EXCEPTION_NAME, 1)
    code = F.regexp_extract(last, EXCEPTION_CODE, 1)
    sig = F.when(code != "", F.concat_ws(" ", name, code)).otherwise(name)
    return F.when(F.size(found) > 0, sig).otherwise(F.lit("unknown"))


def log_error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed runs per exception signature of their driver stderr."""
    failed = run_status(read_table(spark, data_dir, "run_polls")).where(F.col("status") == FAILED)
    logs = readable_driver_logs(_objects(spark, data_dir), ["stderr"]).select(
        "application_id", "job_run_id", exception_signature(F.col("content")).alias("signature")
    )
    runs = logs.join(failed.select("application_id", "job_run_id"), ["application_id", "job_run_id"])
    return runs.groupBy("signature").agg(F.count_distinct("application_id", "job_run_id").alias("runs"))


def log_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies over every readable driver log."""
    logs = readable_driver_logs(_objects(spark, data_dir))
    return (
        logs.select(F.explode(words(F.col("content"))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_items(items: DataFrame, column: str, k: int, counters: int = 1000) -> DataFrame:
    """``item, count_estimate`` of the ``k`` most frequent values, in one pass.

    Each task keeps a sketch of at most ``counters`` values, and only the
    sketches are merged.  An estimate is never below the true count, and
    exceeds it by less than 1% of all values with 1000 counters.
    """
    top = items.agg(F.expr(f"approx_top_k(`{column}`, {k}, {counters})").alias("top"))
    return top.select(F.explode("top").alias("t")).select("t.item", F.col("t.count").alias("count_estimate"))


def approx_top_error_signatures(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent error lines of driver stderr logs, in one pass."""
    logs = readable_driver_logs(_objects(spark, data_dir), ["stderr"])
    err = logs.select(F.explode(lines(F.col("content"))).alias("line")).where(
        F.col("line").rlike(ERROR_LINE)
    )
    return top_items(err, "line", k).withColumnRenamed("item", "line")


def executor_log_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver and executor log objects and bytes per run (all versions)."""
    objs = _objects(spark, data_dir).select("object_key", "size_bytes").where(
        F.col("object_key").rlike(RUN_LOG_KEY)
    )
    k = F.col("object_key")
    parsed = objs.select(
        F.regexp_extract(k, RUN_LOG_KEY, 1).alias("application_id"),
        F.regexp_extract(k, RUN_LOG_KEY, 2).alias("job_run_id"),
        (F.regexp_extract(k, RUN_LOG_KEY, 3) == "SPARK_DRIVER").alias("_driver"),
        F.when(k.rlike(EXECUTOR_PART), F.regexp_extract(k, EXECUTOR_PART, 1)).alias("_executor"),
        "size_bytes",
    )
    drv, exe = F.col("_driver"), ~F.col("_driver")
    return parsed.groupBy("application_id", "job_run_id").agg(
        F.count(F.when(drv, 1)).alias("driver_objects"),
        F.coalesce(F.sum(F.when(drv, F.col("size_bytes"))), F.lit(0)).cast("long").alias("driver_bytes"),
        F.count(F.when(exe, 1)).alias("executor_objects"),
        F.coalesce(F.sum(F.when(exe, F.col("size_bytes"))), F.lit(0)).cast("long").alias("executor_bytes"),
        F.count_distinct(F.when(exe, F.col("_executor"))).alias("executors"),
    )


def log_location_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's stderr and stdout addresses, split into bucket and key."""
    runs = distinct_runs(read_table(spark, data_dir, "job_runs"), "application_id", "log_uri")
    return log_locations(runs).select(
        "application_id", "job_run_id", "log_order", "log_type", "uri", "bucket", "object_key"
    )


def _failed_runs(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Failed submitted runs, materialised once: their log addresses are used
    both to pick objects and to attach the decoded text."""
    ensure_checkpoint_dir(spark)
    runs = submitted_run_status(
        read_table(spark, data_dir, "job_runs"),
        read_table(spark, data_dir, "run_polls"),
        "application_id",
        "log_uri",
        *columns,
    )
    return runs.where(F.col("status") == FAILED).checkpoint()


def failed_run_log_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stderr then stdout of every failed run; ``''`` when missing or unreadable."""
    failed = _failed_runs(spark, data_dir).select("application_id", "job_run_id", "log_uri")
    logs = fetch_logs(log_locations(failed), _objects(spark, data_dir))
    return logs.select("application_id", "job_run_id", "log_order", "log_type", "content")


def failed_runs_without_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed runs whose driver stderr is missing, corrupt or not UTF-8."""
    failed = _failed_runs(spark, data_dir).select("application_id", "job_run_id", "log_uri")
    stderr = log_locations(failed, log_types=(("stderr", 0),))
    logs = fetch_logs(stderr, _objects(spark, data_dir))
    reason = (
        F.when(F.col("reason") == "missing", "missing")
        .when(F.col("reason") == "not_utf8", "not_utf8")
        .when(F.col("reason").isNotNull(), "corrupt")
    )
    return logs.select("job_run_id", "application_id", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def failed_batch_log_report(spark: SparkSession, data_dir: str, tail: int = 5) -> DataFrame:
    """Last lines of driver stderr for every failed task of a scheduled batch."""
    failed = _failed_runs(spark, data_dir, "batch_id", "task_seq", "task_name").where(
        F.col("batch_id").isNotNull()
    )
    stderr = log_locations(failed, log_types=(("stderr", 0),))
    logs = fetch_logs(stderr, _objects(spark, data_dir), lambda text: tail_lines(text, tail))
    return logs.select("batch_id", "task_seq", "task_name", "job_run_id", F.col("content").alias("tail"))


def failed_runs_set_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed runs against runs with driver logs: both, failed only, logged only."""
    failed = _failed_runs(spark, data_dir).select("job_run_id").withColumn("in_failed", F.lit(True))
    logged = (
        _objects(spark, data_dir)
        .select(F.regexp_extract("object_key", "/jobs/([^/]+)/SPARK_DRIVER/", 1).alias("job_run_id"))
        .where(F.col("job_run_id") != "")
        .distinct()
        .withColumn("in_logged", F.lit(True))
    )
    both = failed.join(logged, "job_run_id", "full_outer")
    f = F.coalesce(F.col("in_failed"), F.lit(False))
    g = F.coalesce(F.col("in_logged"), F.lit(False))
    category = F.when(f & g, "both").when(f, "failed_only").otherwise("logged_only")
    return both.select("job_run_id", f.alias("in_failed"), g.alias("in_logged"), category.alias("category"))


# Executor stderr: .../applications/<application_id>/jobs/<job_run_id>/SPARK_EXECUTOR/<n>/stderr.gz
EXECUTOR_STDERR_KEY = "/applications/([^/]+)/jobs/([^/]+)/SPARK_EXECUTOR/([^/]+)/stderr\\.gz$"


def executor_log_error_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: its executor stderr logs (latest versions), how many carry an
    error line, the share, and the run's status from the poll log.

    Unreadable logs are counted apart and left out of the share.
    """
    objects = _objects(spark, data_dir).select(
        "bucket", "object_key", "version_id", "last_modified", "body"
    ).where(F.col("object_key").rlike(EXECUTOR_STDERR_KEY))
    k = F.col("object_key")
    logs = decoded(latest_versions(objects)).select(
        F.regexp_extract(k, EXECUTOR_STDERR_KEY, 1).alias("application_id"),
        F.regexp_extract(k, EXECUTOR_STDERR_KEY, 2).alias("job_run_id"),
        "reason",
        "content",
    )
    readable = F.col("reason").isNull()
    per_run = logs.groupBy("application_id", "job_run_id").agg(
        F.count(F.when(readable, 1)).alias("executor_logs"),
        F.count(F.when(~readable, 1)).alias("unreadable_logs"),
        F.count(F.when(readable & F.col("content").rlike(ERROR_LINE), 1)).alias("logs_with_errors"),
    )
    status = run_status(read_table(spark, data_dir, "run_polls")).select(
        "application_id", "job_run_id", "status"
    )
    return per_run.join(status, ["application_id", "job_run_id"], "left").select(
        "application_id",
        "job_run_id",
        "executor_logs",
        "unreadable_logs",
        "logs_with_errors",
        F.when(
            F.col("executor_logs") > 0, F.col("logs_with_errors") / F.col("executor_logs")
        ).alias("error_share"),
        F.coalesce(F.col("status"), F.lit("PENDING")).alias("status"),
    )


# Log lines that report lost capacity: a lost executor or a preempted container.
LOST_CAPACITY = "(?i)executor \\S+ lost|ExecutorLostFailure|container preempted"


def executor_lost_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose driver or executor logs (latest versions, readable) report
    lost executors or preempted containers, with how often, beside the
    run's status: capacity trouble rather than code failures."""
    objects = _objects(spark, data_dir).select(
        "bucket", "object_key", "version_id", "last_modified", "body"
    ).where(F.col("object_key").rlike(RUN_LOG_KEY) & F.col("object_key").endswith(".gz"))
    k = F.col("object_key")
    logs = decoded(latest_versions(objects)).where(F.col("reason").isNull()).select(
        F.regexp_extract(k, RUN_LOG_KEY, 1).alias("application_id"),
        F.regexp_extract(k, RUN_LOG_KEY, 2).alias("job_run_id"),
        F.size(
            F.filter(lines(F.col("content")), lambda line: line.rlike(LOST_CAPACITY))
        ).alias("_events"),
    )
    per_run = logs.groupBy("application_id", "job_run_id").agg(
        F.sum("_events").cast("long").alias("lost_events"),
        F.count(F.when(F.col("_events") > 0, 1)).alias("logs_reporting"),
    ).where(F.col("lost_events") > 0)
    status = run_status(read_table(spark, data_dir, "run_polls")).select(
        "application_id", "job_run_id", "status"
    )
    return per_run.join(status, ["application_id", "job_run_id"], "left").select(
        "application_id",
        "job_run_id",
        "lost_events",
        "logs_reporting",
        F.coalesce(F.col("status"), F.lit("PENDING")).alias("status"),
    )


def log_retention_candidates(
    spark: SparkSession, data_dir: str, as_of: str = "2025-06-01 00:00:00", retention_days: int = 30
) -> DataFrame:
    """Log object versions a cleanup job may delete: those of finished runs
    (terminal status in the poll log) last modified more than
    ``retention_days`` before ``as_of``.  Only the light columns are read.
    """
    k = F.col("object_key")
    cutoff = F.to_timestamp_ntz(F.lit(as_of)) - F.make_dt_interval(F.lit(retention_days))
    objects = (
        _objects(spark, data_dir)
        .select("bucket", "object_key", "version_id", "size_bytes", "last_modified")
        .where(k.rlike(RUN_LOG_KEY) & (F.col("last_modified") < cutoff))
        .withColumn("application_id", F.regexp_extract(k, RUN_LOG_KEY, 1))
        .withColumn("job_run_id", F.regexp_extract(k, RUN_LOG_KEY, 2))
    )
    finished = run_status(read_table(spark, data_dir, "run_polls")).where(F.col("is_terminal")).select(
        "application_id", "job_run_id", "status"
    )
    return objects.join(finished, ["application_id", "job_run_id"]).select(
        "bucket", "object_key", "version_id", "size_bytes", "last_modified", "job_run_id", "status"
    )
