"""Streaming and incremental jobs on small arrivals built here: late polls,
repeated deliveries, restarts and replays must all end in the batch result."""

import datetime as dt
import gzip
import os
import tempfile

from pyspark.sql import functions as F

from runlens.operators.run_status import run_status
from runlens.streaming.alerts import alert_stream, current_alerts, sent_alerts
from runlens.streaming.hourly import hourly_counts_stream, read_counts
from runlens.streaming.log_ingest import ingest_new_driver_logs, read_logs, read_quarantine
from runlens.streaming.run_table import merge_polls, read_runs, status_stream, upsert_increments

POLL_SCHEMA = (
    "poll_id bigint, application_id string, job_run_id string, observed_at timestamp_ntz, "
    "state string, state_details string, ingested_at timestamp_ntz"
)
T0 = dt.datetime(2025, 3, 1, 10, 0, 0)


def poll(pid, run, minutes, state, arrive_days=0, details=None):
    seen = T0 + dt.timedelta(minutes=minutes)
    return (pid, "app", run, seen, state, details, seen + dt.timedelta(days=arrive_days, seconds=3))


ROWS = [
    poll(1, "a", 0, "PENDING"), poll(2, "a", 5, "RUNNING"), poll(3, "a", 9, "FAILED", details="boom"),
    poll(4, "b", 0, "RUNNING"), poll(5, "b", 30, "SUCCESS"),
    poll(6, "b", 20, "FAILED", arrive_days=2),        # late: b resolves to FAILED at minute 20
    poll(7, "c", 0, "RUNNING"), poll(8, "c", 60 * 30, "CANCELLING"), poll(9, "c", 60 * 31, "CANCELLED"),
    poll(10, "d", 0, "SUCCESS"), poll(11, "d", 0, "FAILED"),
    poll(12, "e", 0, "running"), poll(13, "e", 1, None),
    poll(14, "f", 60 * 50, "FAILED", details="late run"),
    poll(15, "f", 60 * 49, "SUCCESS", arrive_days=3),  # late: f resolves to SUCCESS after its alert
]
ROWS = ROWS + ROWS[:3]  # repeated deliveries


def polls(spark, rows=ROWS):
    return spark.createDataFrame(rows, POLL_SCHEMA)


def as_set(df, cols=("application_id", "job_run_id", "status", "is_terminal", "success")):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def land(spark, rows, folder):
    """Write rows as one folder per arrival day (made up for the test), file
    times in arrival order so the file source replays arrivals in order."""
    df = polls(spark, rows).withColumn("day", F.date_format("ingested_at", "yyyyMMdd"))
    for i, day in enumerate(sorted({r.day for r in df.select("day").distinct().collect()})):
        target = f"{folder}/ingest_day={day}"
        df.where(F.col("day") == day).drop("day").coalesce(1).write.parquet(target)
        stamp = (T0 + dt.timedelta(days=i)).timestamp()
        for f in os.listdir(target):
            os.utime(os.path.join(target, f), (stamp, stamp))


def test_upsert_increments_equal_batch_and_replay_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="runlens-upsert-")
    df = polls(spark)
    expected = as_set(run_status(df))
    assert as_set(upsert_increments(spark, df, root, increment_hours=24)) == expected
    merge_polls(f"{root}/runs", df.where(F.col("poll_id") <= 6), 1000)
    assert as_set(read_runs(spark, f"{root}/runs")) == expected
    assert as_set(upsert_increments(spark, df, root, increment_hours=24)) == expected


def test_upsert_takes_up_later_polls_of_the_same_day_and_moment(spark):
    root = tempfile.mkdtemp(prefix="runlens-upsert-")
    noon = [poll(1, "a", 0, "RUNNING"), poll(2, "b", 120, "RUNNING")]
    later = [poll(3, "b", 120, "SUCCESS"), poll(4, "a", 180, "FAILED"), poll(5, "c", 240, "SUCCESS")]
    upsert_increments(spark, polls(spark, noon), root)
    got = upsert_increments(spark, polls(spark, noon + later), root)
    assert as_set(got) == as_set(run_status(polls(spark, noon + later)))


def test_status_stream_restart_resumes(spark):
    root = tempfile.mkdtemp(prefix="runlens-stream-")
    landing = f"{root}/landing"
    early = [r for r in ROWS if r[6] < T0 + dt.timedelta(days=2)]
    land(spark, early, landing)
    status_stream(spark, landing, root, files_per_batch=1).awaitTermination()
    assert as_set(read_runs(spark, f"{root}/runs")) == as_set(run_status(polls(spark, early)))
    land(spark, [r for r in ROWS if r not in early], landing)
    status_stream(spark, landing, root, files_per_batch=1).awaitTermination()
    assert as_set(read_runs(spark, f"{root}/runs")) == as_set(run_status(polls(spark)))


def test_alert_stream_alerts_once_and_tracks_status(spark):
    root = tempfile.mkdtemp(prefix="runlens-alerts-")
    early = [r for r in ROWS if r[6] < T0 + dt.timedelta(days=2)]
    for rows in (early, [r for r in ROWS if r not in early]):  # the second run resumes
        land(spark, rows, f"{root}/landing")
        alert_stream(spark, f"{root}/landing", root, files_per_batch=1).awaitTermination()
    got = {(r.job_run_id, r.failed_at, r.details) for r in current_alerts(spark, root).collect()}
    assert got == {
        ("a", T0 + dt.timedelta(minutes=9), "boom"),
        ("b", T0 + dt.timedelta(minutes=20), None),
    }
    assert sorted(r.job_run_id for r in sent_alerts(spark, root).collect()) == ["a", "b", "f"]


def test_hourly_counts_drop_repeats_keep_late(spark):
    root = tempfile.mkdtemp(prefix="runlens-hourly-")
    land(spark, ROWS, f"{root}/landing")
    hourly_counts_stream(spark, f"{root}/landing", root, files_per_batch=1).awaitTermination()
    got = {(r.window_start, r.state): r.polls for r in read_counts(spark, root).collect()}
    exp = {}
    for r in set(ROWS):
        key = (r[3].replace(minute=0, second=0, microsecond=0), r[4])
        exp[key] = exp.get(key, 0) + 1
    assert got == exp


def test_incremental_log_ingest(spark):
    root = tempfile.mkdtemp(prefix="runlens-logs-")
    key = "logs/applications/app/jobs/{}/SPARK_DRIVER/stderr.gz"
    schema = "bucket string, object_key string, version_id string, size_bytes long, last_modified timestamp_ntz, body binary"

    def obj(run, version, minutes, body):
        return ("b", key.format(run), version, len(body), T0 + dt.timedelta(minutes=minutes), bytearray(body))

    first = [obj("r1", "v1", 0, gzip.compress(b"one")), obj("r2", "v1", 1, gzip.compress(b"two"))]
    second = first + [
        obj("r1", "v2", 10, gzip.compress(b"one again")),
        obj("r2", "v2", 11, gzip.compress(b"two")[:5]),   # a cut-off newer version replaces a good one
        obj("r3", "v1", 12, gzip.compress(b"\xff")),
    ]
    assert ingest_new_driver_logs(spark, spark.createDataFrame(first, schema), root) == 2
    assert ingest_new_driver_logs(spark, spark.createDataFrame(second, schema), root) == 3
    assert ingest_new_driver_logs(spark, spark.createDataFrame(second, schema), root) == 0
    logs = {(r.job_run_id, r.content) for r in read_logs(spark, root).collect()}
    assert logs == {("r1", "one again"), ("r3", "")}
    quarantined = {(r.object_key.split("/")[4], r.reason) for r in read_quarantine(spark, root).collect()}
    assert quarantined == {("r2", "truncated"), ("r3", "not_utf8")}
