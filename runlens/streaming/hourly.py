"""Streaming dashboard: polls per one-hour window of ``observed_at`` and state.

The stream's state holds the ids of all polls so far.  Each micro-batch looks up
just its own, so a poll counts once however late it arrives and however often it
is delivered.  The new polls are counted, and the counts are written to a folder
of the micro-batch.  They are summed on reading.

A micro-batch that runs again starts from the same state and replaces just its
own folder, so a restart neither loses nor repeats any poll.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.streaming.state_store import start_with_rocksdb
from runlens.streaming.tables import read_existing

COUNT_SCHEMA = "window_start timestamp_ntz, state string, polls bigint"


def hourly_counts_stream(spark: SparkSession, landing: str, root: str, files_per_batch: int = 10):
    """Start the hourly state-count stream over poll files in ``landing``."""
    schema = spark.read.parquet(landing).schema
    polls = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)

    def count(new: DataFrame, batch_id: int) -> None:
        hour = F.window("observed_at", "1 hour").start.alias("window_start")
        counts = new.groupBy(hour, "state").agg(F.count("*").alias("polls"))
        counts.write.mode("overwrite").parquet(f"{root}/counts/batch_id={batch_id}")

    return start_with_rocksdb(
        spark,
        polls.select("poll_id", "observed_at", "state")
        .dropDuplicates(["poll_id"])
        .writeStream.foreachBatch(count)
        .option("checkpointLocation", f"{root}/_stream")
        .trigger(availableNow=True),
    )


def read_counts(spark: SparkSession, root: str) -> DataFrame:
    counts = read_existing(spark, f"{root}/counts", COUNT_SCHEMA)
    if counts is None:
        return spark.createDataFrame([], COUNT_SCHEMA)
    return counts.groupBy("window_start", "state").agg(F.sum("polls").alias("polls"))
