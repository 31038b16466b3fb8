"""Which Spark settings each job ran with, and from when to when.

A merge stores what its records say about runs, and then computes the periods of
the jobs that they touch again.  Jobs are dealt into buckets, and only the buckets
of these jobs are read and replaced.  So records may come in any order, late or
twice: a late one can split, shorten or extend a period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.conf import CONF, settings
from runlens.operators.sequences import with_previous

RUN_SCHEMA = "job_name string, submitted_at timestamp_ntz, run struct<job_run_id: string, settings: array<string>>, increment bigint, bucket int"
PERIOD_SCHEMA = "job_name string, valid_from timestamp_ntz, valid_to timestamp_ntz, settings array<string>, bucket int"


def conf_texts(options: Column) -> Column:
    """The ``--conf`` settings of an option string as ordered ``k=v`` texts; the
    last value of a repeated key counts."""
    confs = F.filter(settings(options), lambda s: s["kind"] == CONF)
    keys = F.transform(confs, lambda s: s["conf_key"])
    last = F.filter(confs, lambda s, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), s["conf_key"]))
    return F.array_sort(F.transform(last, lambda s: F.concat_ws("=", s["conf_key"], s["conf_value"])))


def setting_periods(runs: DataFrame) -> DataFrame:
    """Longest stretches of consecutive runs with equal settings, per job.

    Of runs submitted at one instant, that with the greatest id counts.
    """
    at_once = runs.groupBy("job_name", "submitted_at").agg(F.max("run").alias("run"))
    points = at_once.select("job_name", F.col("submitted_at").alias("valid_from"), "run.*")
    before = with_previous(points, ["job_name"], "valid_from", "job_run_id", carry=["settings"], copies=False)
    starts = before.where(F.col("prev_job_run_id").isNull() | (F.col("settings") != F.col("prev_settings"))).select(*points.columns)
    # Each start ends the period that began with the start before it.
    next_start = with_previous(starts, ["job_name"], "valid_from", "job_run_id", carry=["settings"], copies=False)
    over = next_start.where(F.col("prev_job_run_id").isNotNull()).select(
        "job_name", F.col("prev_valid_from").alias("valid_from"), F.col("valid_from").alias("valid_to"), F.col("prev_settings").alias("settings")
    )
    still = starts.groupBy("job_name").agg(F.max(F.struct("valid_from", "settings")).alias("last")).select(
        "job_name", "last.valid_from", F.lit(None).cast("timestamp_ntz").alias("valid_to"), "last.settings"
    )
    return over.unionByName(still)


def merge_submissions(spark: SparkSession, records: DataFrame, root: str, number: int, buckets: int = 64) -> None:
    """Merge batch ``number`` of submission records into the history under ``root``.

    A batch that is merged again, under its own or another number, changes nothing.
    """
    bucket = F.pmod(F.xxhash64("job_name"), F.lit(buckets)).cast("int").alias("bucket")
    run = F.struct("job_run_id", conf_texts(F.col("spark_conf")).alias("settings"))
    found = records.groupBy("job_name", "submitted_at").agg(F.max(run).alias("run")).select("*", bucket)
    found.write.mode("overwrite").partitionBy("bucket").parquet(f"{root}/runs/increment={number}")
    runs = spark.read.schema(RUN_SCHEMA).parquet(f"{root}/runs")
    touched = [r[0] for r in runs.where(F.col("increment") == number).select("bucket").distinct().collect()]  # at most ``buckets``
    periods = setting_periods(runs.where(F.col("bucket").isin(touched))).select("*", bucket)
    periods.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(f"{root}/periods")


def read_history(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(PERIOD_SCHEMA).parquet(f"{root}/periods").drop("bucket")
