"""Streaming alert: each unfinished run once, when nothing was heard of it for hours.

The state of a run is what its polls said last, and a timer that goes off when
arrivals have moved on by the allowed silence.  So an alert needs no further poll
of the silent run.  State is kept in RocksDB, and alerts are appended by a file
sink; with the stream's checkpoint, a restart neither loses nor repeats one.

A poll can arrive late and fill a silence whose alert is out.  ``current_silences``
says which silences there are, given all polls, in whatever order they came.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from runlens.functions.states import TERMINAL_STATES
from runlens.functions.timecols import as_utc_instant, hours
from runlens.operators.run_status import RUN_KEYS
from runlens.operators.sequences import with_previous
from runlens.streaming.run_table import poll_summary
from runlens.streaming.state_store import start_with_rocksdb

ALERT_SCHEMA = "application_id string, job_run_id string, silent_since timestamp_ntz, last_state string"


class _Silence(StatefulProcessor):
    """Watches one run: ``seen`` is the time and state of its last poll, ``over``
    is set once it has ended or was reported."""

    def __init__(self, allowed: dt.timedelta):
        self._allowed = allowed

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._seen = handle.getValueState("seen", "observed_at timestamp_ntz, poll_id bigint, state string")
        self._over = handle.getValueState("over", "over boolean")

    def _alert(self, key: tuple, since: dt.datetime, state: str | None) -> Row:
        return Row(application_id=key[0], job_run_id=key[1], silent_since=since, last_state=state)

    def _due(self, since: dt.datetime) -> int:
        return int((since.replace(tzinfo=dt.timezone.utc) + self._allowed).timestamp() * 1000) + 1

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        # Each call to the state costs more than many polls, so a run that starts
        # and ends within a micro-batch makes three.
        if self._over.exists():
            return
        known = self._seen.get()
        seen, over = known, False
        for poll in sorted(rows, key=lambda p: (p.observed_at, p.poll_id)):
            at = poll.observed_at
            if seen and at - seen[0] > self._allowed:
                yield self._alert(key, seen[0], seen[2])
                over = True
            elif poll.state in TERMINAL_STATES:
                over = True
            elif not seen or (at, poll.poll_id) > tuple(seen)[:2]:
                seen = (at, poll.poll_id, poll.state)
            if over:
                break
        if known and (over or seen[0] != known[0]):
            self._handle.deleteTimer(self._due(known[0]))
        if over:
            self._over.update((True,))
            if known:
                self._seen.clear()
        elif seen is not known:
            self._seen.update(tuple(seen))
            if not known or seen[0] != known[0]:
                self._handle.registerTimer(self._due(seen[0]))

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
        seen = self._seen.get()
        self._seen.clear()
        self._over.update((True,))
        yield self._alert(key, seen[0], seen[2])

    def close(self) -> None:
        pass


def silence_stream(spark: SparkSession, landing: str, root: str, allowed_hours: int = 6, files_per_batch: int = 10):
    """Start the alert stream over poll files in ``landing``; returns the query.

    Alerts go to the table ``<root>/alerts``.
    """
    schema = spark.read.parquet(landing).schema
    polls = (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
        .select(*RUN_KEYS, "observed_at", "poll_id", "state", as_utc_instant("ingested_at").alias("arrived"))
        .withWatermark("arrived", "0 seconds")
    )
    alerts = polls.groupBy(*RUN_KEYS).transformWithState(
        _Silence(dt.timedelta(hours=allowed_hours)), ALERT_SCHEMA, "Append", "EventTime"
    )
    return start_with_rocksdb(  # timers need it
        spark,
        alerts.writeStream.format("parquet").option("path", f"{root}/alerts")
        .option("checkpointLocation", f"{root}/_stream").trigger(availableNow=True),
    )


def current_silences(polls: DataFrame, allowed_hours: int = 6) -> DataFrame:
    """The first silence of each run before its end: the poll that it started
    with, and the time of the next one, if any."""
    polls = polls.select(*RUN_KEYS, "observed_at", "poll_id", "state", F.lit(None).cast("string").alias("state_details"))
    limit = hours(allowed_hours)
    place = lambda prefix: F.struct(F.col(f"{prefix}observed_at").alias("observed_at"), F.col(f"{prefix}poll_id").alias("poll_id"), F.col(f"{prefix}state").alias("state"))
    inner = with_previous(polls, RUN_KEYS, "observed_at", "poll_id", carry=["state"]).where(
        F.col("observed_at") > F.col("prev_observed_at") + limit
    ).select(*RUN_KEYS, place("prev_").alias("start"), F.col("observed_at").alias("resumed_at"))
    summary = poll_summary(polls)
    now = polls.agg(F.max("observed_at")).first()[0]
    last = summary.where(F.lit(now).cast("timestamp_ntz") > F.col("last.observed_at") + limit).select(
        *RUN_KEYS, F.col("last").alias("start"), F.lit(None).cast("timestamp_ntz").alias("resumed_at")
    )
    end = F.struct("first_terminal.observed_at", "first_terminal.poll_id")
    before_end = F.col("first_terminal").isNull() | (F.struct("start.observed_at", "start.poll_id") < end)
    return (
        inner.unionByName(last).join(summary.select(*RUN_KEYS, "first_terminal"), list(RUN_KEYS)).where(before_end)
        .groupBy(*RUN_KEYS).agg(F.min(F.struct("start", "resumed_at")).alias("first"))
        .select(*RUN_KEYS, F.col("first.start.observed_at").alias("silent_since"), F.col("first.start.state").alias("last_state"), "first.resumed_at")
    )
