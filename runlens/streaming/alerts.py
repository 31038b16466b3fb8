"""Streaming alert: each run once, the first time its status resolves to FAILED.

A run's status is its first terminal state.  The stream's state holds that poll
for each run, so a micro-batch reads only the runs that it brings a terminal poll
for.  Notices are appended by a file sink; with the stream's checkpoint, a restart
neither loses nor repeats one.

A poll that arrives late can move a run's first terminal state earlier.  If the
run was reported before, that adds a correction, and the alert itself stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from runlens.functions.states import FAILED, is_terminal
from runlens.operators.run_status import RUN_KEYS
from runlens.streaming.state_store import start_with_rocksdb
from runlens.streaming.tables import read_existing

NOTICE_SCHEMA = (
    "application_id string, job_run_id string, observed_at timestamp_ntz, poll_id bigint, "
    "state string, state_details string, correction boolean"
)


class _FirstEnd(StatefulProcessor):
    """Watches one run: ``first`` is its earliest terminal poll so far, and
    whether the run was reported."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._first = handle.getValueState("first", "observed_at timestamp_ntz, poll_id bigint, reported boolean")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        first = pd.concat(rows).sort_values(["observed_at", "poll_id"]).head(1)
        place = (first["observed_at"].iloc[0].to_pydatetime(), int(first["poll_id"].iloc[0]))
        known = tuple(self._first.get()) if self._first.exists() else None
        if known and known[:2] <= place:
            return
        reported = bool(known and known[2])
        failed = first["state"].iloc[0] == FAILED
        self._first.update((*place, reported or failed))
        if reported or failed:
            yield first.assign(correction=reported)

    def close(self) -> None:
        pass


def alert_stream(spark: SparkSession, landing: str, root: str, files_per_batch: int = 10):
    """Start the alert stream over poll files in ``landing``; returns the query."""
    schema = spark.read.parquet(landing).schema
    ends = (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
        .where(is_terminal(F.col("state")))
        .select(*RUN_KEYS, "observed_at", "poll_id", "state", "state_details")
    )
    notices = ends.groupBy(*RUN_KEYS).transformWithStateInPandas(_FirstEnd(), NOTICE_SCHEMA, "Append", "None")
    return start_with_rocksdb(
        spark,
        notices.writeStream.format("parquet").option("path", f"{root}/alerts")
        .option("checkpointLocation", f"{root}/_stream").trigger(availableNow=True),
    )


def _notices(spark: SparkSession, root: str) -> DataFrame:
    notices = read_existing(spark, f"{root}/alerts", NOTICE_SCHEMA)
    return spark.createDataFrame([], NOTICE_SCHEMA) if notices is None else notices


def sent_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Every alert as it was sent: one per run that ever counted as failed."""
    return _notices(spark, root).where(~F.col("correction")).select(
        *RUN_KEYS, F.col("observed_at").alias("failed_at"), F.col("state_details").alias("details")
    )


def current_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Runs whose status is FAILED now, with the time and details they have now."""
    first = F.min(F.struct("observed_at", "poll_id", "state", "state_details")).alias("first")
    return (
        _notices(spark, root).groupBy(*RUN_KEYS).agg(first).where(F.col("first.state") == FAILED)
        .select(*RUN_KEYS, F.col("first.observed_at").alias("failed_at"), F.col("first.state_details").alias("details"))
    )
