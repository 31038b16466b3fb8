"""The runs table kept current from arriving polls.

Each run is stored as a mergeable summary: its first terminal poll and its
last poll, as structs ordered by ``(observed_at, poll_id)``.  Merging two
summaries is a ``min`` and a ``max``, so polls can arrive late, twice, or
in increments processed again after a restart, and the table still equals a
full recomputation.  Status is derived from the summary when read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.states import INITIAL_STATE, SUCCESS, is_terminal
from runlens.functions.timecols import as_utc_instant, ntz
from runlens.operators.run_status import RUN_KEYS
from runlens.session import new_job_dir
from runlens.streaming.tables import COMPACT_EVERY, merge_increment, read_combined, read_mark, write_mark

POLL_COLUMNS = (*RUN_KEYS, "observed_at", "poll_id", "state", "state_details")  # what a summary needs

SUMMARY_SCHEMA = (
    "application_id string, job_run_id string, "
    "first_terminal struct<observed_at:timestamp_ntz, poll_id:bigint, state:string, state_details:string>, "
    "last struct<observed_at:timestamp_ntz, poll_id:bigint, state:string>"
)


def combine_summaries() -> list:
    """Aggregates merging summaries of one run: earliest terminal, latest poll."""
    return [F.min("first_terminal").alias("first_terminal"), F.max("last").alias("last")]


def poll_summary(polls: DataFrame) -> DataFrame:
    """Per run in ``polls``: the first terminal poll and the last poll."""
    terminal = F.when(
        is_terminal(F.col("state")), F.struct("observed_at", "poll_id", "state", "state_details")
    )
    return polls.groupBy(*RUN_KEYS).agg(
        F.min(terminal).alias("first_terminal"),
        F.max(F.struct("observed_at", "poll_id", "state")).alias("last"),
    )


def status_from_summary(summary: DataFrame) -> DataFrame:
    """``application_id, job_run_id, status, is_terminal, success`` from summaries."""
    status = F.coalesce(F.col("first_terminal.state"), F.col("last.state"), F.lit(INITIAL_STATE))
    return summary.select(
        *RUN_KEYS,
        status.alias("status"),
        F.col("first_terminal").isNotNull().alias("is_terminal"),
        (status == F.lit(SUCCESS)).alias("success"),
    )


def merge_polls(
    table: str, polls: DataFrame, number: int, compact_every: int = COMPACT_EVERY
) -> None:
    """Merge increment ``number`` of polls into the runs summary table.

    Numbers count up from 0.  An increment that runs again changes nothing.
    """
    merge_increment(
        poll_summary(polls), table, number, SUMMARY_SCHEMA, RUN_KEYS, combine_summaries(), compact_every
    )


def read_summaries(spark: SparkSession, table: str) -> DataFrame:
    """Summaries of all runs."""
    return read_combined(spark, table, SUMMARY_SCHEMA, RUN_KEYS, combine_summaries())


def read_runs(spark: SparkSession, table: str) -> DataFrame:
    """The runs table (status view of the summaries)."""
    return status_from_summary(read_summaries(spark, table))


def upsert_increments(
    spark: SparkSession,
    polls: DataFrame,
    root: str,
    increment_hours: int = 24,
) -> DataFrame:
    """Merge ``polls`` into the runs table under ``root`` one increment of
    ``ingested_at`` at a time, resuming at the recorded high-water mark.

    Each increment adds its own rows to the table, then its latest
    ``ingested_at`` is recorded.  The next run takes up polls from that very
    time on, since more may have arrived at it; merging a poll again changes
    nothing.  Returns the runs table.
    """
    table, marks = f"{root}/runs", f"{root}/marks"
    number, mark = read_mark(spark, marks)
    arrived = F.col("ingested_at")
    pending = polls if mark is None else polls.where(arrived >= ntz(mark))
    first = pending.agg(F.min(arrived)).first()[0]
    if first is not None:
        day = dt.datetime.combine(first.date(), dt.time())
        seconds = F.unix_seconds(as_utc_instant(arrived)) - F.unix_seconds(as_utc_instant(ntz(day)))
        window = F.floor(seconds / (increment_hours * 3600))
        # Sorted into a folder per increment, so that each one reads its own polls only.
        sorted_in = new_job_dir(spark, "arrived_polls")
        polls = pending.where(arrived.isNotNull()).select(*POLL_COLUMNS, "ingested_at")
        polls.withColumn("window", window).write.partitionBy("window").parquet(sorted_in)
        lasts = spark.read.schema("ingested_at timestamp_ntz, window bigint").parquet(sorted_in)
        lasts = lasts.groupBy("window").agg(F.max(arrived).alias("last"))
        for row in lasts.orderBy("window").collect():  # a row per increment
            number += 1
            merge_polls(table, spark.read.schema(polls.schema).parquet(f"{sorted_in}/window={row['window']}"), number)
            write_mark(spark, marks, number, row["last"].strftime("%Y-%m-%d %H:%M:%S.%f"))
    return read_runs(spark, table)


def status_stream(
    spark: SparkSession,
    landing: str,
    root: str,
    files_per_batch: int = 10,
):
    """Start a stream over poll files landing in ``landing`` that keeps the
    runs table under ``root`` current; returns the StreamingQuery.

    The streaming checkpoint records which files were processed, and each
    micro-batch's merge is idempotent, so a restarted stream neither loses
    nor double-counts polls.  Runs until the files present are processed.
    """
    table = f"{root}/runs"
    schema = spark.read.parquet(landing).schema
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )
    return (
        stream.writeStream.foreachBatch(lambda df, batch_id: merge_polls(table, df, batch_id))
        .option("checkpointLocation", f"{root}/_stream")
        .trigger(availableNow=True)
        .start()
    )
