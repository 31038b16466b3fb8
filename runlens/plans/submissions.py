"""Reports over submission records: Spark options, SQL texts, staged scripts, validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.conf import CONF, last_conf, memory_mib, settings
from runlens.functions.python_literal import pasted
from runlens.operators.run_status import distinct_runs, submitted_run_status
from runlens.operators.sequences import with_previous
from runlens.operators.writes import split_by
from runlens.session import new_job_dir
from runlens.sources.objects import latest_versions, object_uri
from runlens.sources.tables import read_table

SPARK_APP_TYPE = "Spark"

# Staged SQL scripts: tmp/sql_template_<yyyyMMddHHmmss>.py
STAGED_SCRIPT = "(^|/)sql_template_[^/]*\\.py$"


def _runs(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return distinct_runs(read_table(spark, data_dir, "job_runs"), *columns)


def conf_settings_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per setting of each run's option string, in order of appearance."""
    runs = _runs(spark, data_dir, "spark_conf")
    return runs.select(
        "job_run_id", F.posexplode(settings(F.col("spark_conf"))).alias("position", "s")
    ).select(
        "job_run_id",
        F.col("position").cast("int"),
        F.col("s.conf_key").alias("conf_key"),
        F.col("s.conf_value").alias("conf_value"),
    )


def _conf_pairs(runs: DataFrame) -> DataFrame:
    pairs = runs.select(*[c for c in runs.columns if c != "spark_conf"], F.explode(settings(F.col("spark_conf"))).alias("s"))
    return pairs.where(F.col("s.kind") == CONF).select(
        *[c for c in runs.columns if c != "spark_conf"],
        F.col("s.conf_key").alias("conf_key"),
        F.col("s.conf_value").alias("conf_value"),
    )


def conf_key_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ``--conf`` key: runs setting it and distinct values it takes."""
    pairs = _conf_pairs(_runs(spark, data_dir, "spark_conf"))
    return pairs.groupBy("conf_key").agg(
        F.count_distinct("job_run_id").alias("runs"),
        F.count_distinct("conf_value").alias("values"),
    )


def executor_resource_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest executor cores and memory requested per application.

    For a key given twice the last value wins; memory is converted to MiB.
    """
    runs = _runs(spark, data_dir, "application_id", "spark_conf")
    s = settings(F.col("spark_conf"))
    confs = F.filter(s, lambda x: x["kind"] == F.lit(CONF))

    per_run = runs.select(
        "application_id",
        last_conf(F.col("spark_conf"), "spark.executor.cores").alias("_cores"),
        last_conf(F.col("spark_conf"), "spark.executor.memory").alias("_mem"),
        (F.size(F.filter(confs, lambda x: x["conf_key"] == F.lit("spark.executor.cores"))) > 0).alias("_has_cores"),
        (F.size(F.filter(confs, lambda x: x["conf_key"] == F.lit("spark.executor.memory"))) > 0).alias("_has_mem"),
    )
    return per_run.groupBy("application_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.max(F.expr("try_cast(_cores AS INT)")).alias("max_executor_cores"),
        F.max(memory_mib(F.col("_mem"))).alias("max_executor_memory_mib"),
        F.count(F.when(~(F.col("_has_cores") & F.col("_has_mem")), 1)).alias("runs_without_executor_size"),
    )


def conf_drift_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose option string differs from the previous submission of the same job."""
    runs = _runs(spark, data_dir, "job_name", "submitted_at", "spark_conf")
    seq = with_previous(runs, ["job_name"], "submitted_at", "job_run_id", carry=["spark_conf"], copies=False)
    return seq.where(
        F.col("prev_job_run_id").isNotNull() & ~F.col("prev_spark_conf").eqNullSafe(F.col("spark_conf"))
    ).select(
        "job_name", "job_run_id", "submitted_at", F.col("prev_spark_conf").alias("previous_conf"), "spark_conf"
    )


def sql_fingerprint(sql_text):
    """Lower-cased SQL with every run of white space collapsed to one space, trimmed."""
    return F.trim(F.regexp_replace(F.lower(sql_text), "\\s+", " "))


def sql_fingerprint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted SQL grouped by normalised text: runs and first submission."""
    runs = _runs(spark, data_dir, "sql_text", "submitted_at").where(F.col("sql_text").isNotNull())
    return runs.groupBy(sql_fingerprint(F.col("sql_text")).alias("fingerprint")).agg(
        F.count(F.lit(1)).alias("runs"), F.min("submitted_at").alias("first_submitted_at")
    )


def staged_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged-script names shared by several SQL runs submitted in the same second."""
    runs = read_table(spark, data_dir, "job_runs").where(F.col("job_kind") == "SQL")
    runs = distinct_runs(runs, "entry_point", "sql_text", "submitted_at")
    return (
        runs.groupBy("entry_point")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_distinct("sql_text").alias("texts"),
            F.min("submitted_at").alias("first_submitted_at"),
            F.max("submitted_at").alias("last_submitted_at"),
        )
        .where(F.col("runs") >= 2)
    )


def staged_script_cleanup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Staged SQL scripts with their versions, bytes and runs, and whether every
    run that used them has ended (so the script can be deleted).

    Writes the deletable objects for the cleanup step and returns all scripts.
    """
    objects = read_table(spark, data_dir, "store_objects").select(
        "bucket", "object_key", "size_bytes"
    ).where(F.col("object_key").rlike(STAGED_SCRIPT))
    scripts = objects.groupBy("bucket", "object_key").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("size_bytes").alias("total_bytes")
    ).withColumn("entry_point", object_uri())
    runs = submitted_run_status(
        read_table(spark, data_dir, "job_runs"), read_table(spark, data_dir, "run_polls"), "entry_point"
    )
    usage = runs.join(scripts.select("entry_point"), "entry_point").groupBy("entry_point").agg(
        F.count(F.lit(1)).alias("runs"), F.bool_and("is_terminal").alias("_ended")
    )
    result = scripts.join(usage, "entry_point", "left").select(
        "bucket",
        "object_key",
        "versions",
        F.col("total_bytes").cast("long").alias("total_bytes"),
        F.coalesce(F.col("runs"), F.lit(0)).cast("long").alias("runs"),
        F.coalesce(F.col("_ended"), F.lit(True)).alias("deletable"),
    )
    path = out_dir or new_job_dir(spark, "staged_scripts")
    result.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    written.where(F.col("deletable")).select("bucket", "object_key").write.mode("overwrite").parquet(
        f"{path}_deletable"
    )
    return written


VALIDATION_RULES = (
    "unknown_application",
    "not_spark",
    "missing_sql",
    "bad_entry_point",
    "missing_offset",
    "negative_offset",
)


def validation_reasons(runs: DataFrame, applications: DataFrame) -> DataFrame:
    """Add ``reasons``: the sorted codes of the rules each record breaks."""
    apps = applications.select("application_id", F.col("app_type").alias("_app_type"), F.lit(True).alias("_known"))
    r = runs.join(apps, "application_id", "left")
    checks = [
        ("unknown_application", F.col("_known").isNull()),
        ("not_spark", F.col("_known").isNotNull() & ~F.col("_app_type").eqNullSafe(F.lit(SPARK_APP_TYPE))),
        (
            "missing_sql",
            (F.col("job_kind") == "SQL")
            & (F.col("sql_text").isNull() | F.col("sql_text").rlike("^\\s*$")),
        ),
        ("bad_entry_point", ~F.coalesce(F.col("entry_point").startswith("s3://"), F.lit(False))),
        ("missing_offset", F.col("workflow_id").isNotNull() & F.col("offset_hour").isNull()),
        ("negative_offset", F.coalesce(F.col("offset_hour") < 0, F.lit(False))),
    ]
    codes = F.array(*[F.when(cond, F.lit(code)) for code, cond in checks])
    return r.withColumn(
        "reasons", F.array_sort(F.filter(codes, lambda c: c.isNotNull()))
    ).drop("_app_type", "_known")


def job_submission_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split distinct submission records into clean and quarantined (with reasons).

    Returns the quarantine rows: job_run_id, reasons.
    """
    root = out_dir or new_job_dir(spark, "submissions")
    runs = read_table(spark, data_dir, "job_runs").dropDuplicates(["job_run_id"])
    checked = validation_reasons(runs, read_table(spark, data_dir, "applications"))
    stored = split_by(checked, F.size("reasons") == 0, "clean", root)
    return stored.where(~F.col("clean")).select("job_run_id", "reasons")


def default_application_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first application of type exactly ``Spark`` in the service listing.

    Raises when there is none, as the submitter does.
    """
    apps = read_table(spark, data_dir, "applications").where(F.col("app_type") == SPARK_APP_TYPE)
    pick = apps.orderBy("list_position", "application_id").limit(1).select(
        "application_id", "name", "list_position"
    )
    if pick.isEmpty():
        raise LookupError("no Spark application in the listing")
    return pick


# The generated driver script wraps the statement as spark.sql("...") with
# each double quote escaped as \" and everything else kept as is.
EMBEDDED_SQL = '(?s)spark\\.sql\\("(.*)"\\)\\s*\\ndf\\.show\\(\\)'


def staged_sql(body) -> "F.Column":
    """The SQL a staged driver script runs, recovered from its bytes (null if
    the bytes are not UTF-8 or hold no ``spark.sql("...")`` call)."""
    text = F.try_validate_utf8(body.cast("string"))
    found = F.regexp_extract(text, EMBEDDED_SQL, 1)
    return F.when(text.rlike(EMBEDDED_SQL), F.replace(found, F.lit('\\"'), F.lit('"')))


def staged_script_sql_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL runs whose staged script (latest version) runs another statement
    than the run submitted, so a same-second submission overwrote it."""
    objects = read_table(spark, data_dir, "store_objects").select(
        "bucket", "object_key", "version_id", "last_modified", "body"
    ).where(F.col("object_key").rlike(STAGED_SCRIPT))
    scripts = latest_versions(objects).select(
        object_uri().alias("entry_point"), staged_sql(F.col("body")).alias("staged_sql")
    )
    runs = distinct_runs(
        read_table(spark, data_dir, "job_runs").where(F.col("job_kind") == "SQL"),
        "entry_point",
        "submitted_at",
        "sql_text",
    )
    return runs.join(scripts, "entry_point").where(
        ~F.col("staged_sql").eqNullSafe(F.col("sql_text"))
    ).select("job_run_id", "entry_point", "submitted_at", "sql_text", "staged_sql")


def sql_quoting_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per SQL run, whether quoting its text into a driver script broke it
    (``broken``), altered it (``changed``) or left it alone (``same``), and the
    text that Spark was given."""
    runs = distinct_runs(
        read_table(spark, data_dir, "job_runs").where((F.col("job_kind") == "SQL") & F.col("sql_text").isNotNull()),
        "sql_text",
    )
    given = F.col("delivered_sql")
    outcome = F.when(given.isNull(), "broken").when(given == F.col("sql_text"), "same").otherwise("changed")
    return runs.withColumn("delivered_sql", pasted(F.col("sql_text"))).select(
        "job_run_id", outcome.alias("outcome"), "delivered_sql"
    )
