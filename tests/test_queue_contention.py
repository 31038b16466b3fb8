"""Capacity that others used during a wait, with runs made up to pause, start and end at its edges."""

from pyspark.sql import functions as F

from runlens.plans.capacity import queue_contention

EVENTS = [  # run, event, executor, hour
    ("pauses", "ExecutorAdded", "1", 1), ("pauses", "ExecutorRemoved", "1", 2), ("pauses", "ExecutorAdded", "2", 12),
    ("joins", "ExecutorAdded", "1", 9), ("joins", "ExecutorAdded", "2", 9), ("joins", "ApplicationEnd", None, 30),
    ("ends", "ExecutorAdded", "1", 3), ("ends", "ExecutorRemoved", "1", 8),
    ("starts", "ExecutorAdded", "1", 10),
    ("waits", "ExecutorAdded", "1", 9), ("waits", "ExecutorAdded", "1", 9),
]


def test_only_use_by_others_during_the_wait_counts(spark, tmp_path):
    time = lambda hour: (F.lit("2025-03-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour)).alias("time")
    events = spark.createDataFrame([(i, *e) for i, e in enumerate(EVENTS)], "event_id long, job_run_id string, event string, executor_id string, hour int")
    events.select("event_id", "job_run_id", "event", "executor_id", F.lit("app").alias("application_id"), time(F.col("hour"))).withColumnRenamed(
        "time", "event_time"
    ).write.parquet(f"{tmp_path}/executor_events.parquet")
    one = spark.range(1).select(F.lit("app").alias("application_id"), F.lit("waits").alias("job_run_id"))
    one.select("*", time(F.lit(8)).alias("submitted_at")).write.parquet(f"{tmp_path}/job_runs.parquet")
    one.select("*", F.lit("RUNNING").alias("state"), time(F.lit(10)).alias("observed_at")).write.parquet(f"{tmp_path}/run_polls.parquet")
    assert [tuple(r) for r in queue_contention(spark, str(tmp_path)).collect()] == [("waits", "app", 7200.0, 1, 2.0)]
