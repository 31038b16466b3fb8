"""Hand-made edge cases: broken log files, log roots, batch verdicts."""

import gzip
import os
import tempfile

from runlens.operators.logs import log_locations
from runlens.plans.batches import batch_verdicts


def test_log_locations_with_and_without_final_slash(spark):
    runs = spark.createDataFrame(
        [("a1", "r1", "s3://logs-bucket/spark-logs/"), ("a1", "r2", "s3://logs-bucket/spark-logs")],
        "application_id string, job_run_id string, log_uri string",
    )
    got = {(r.job_run_id, r.log_order): (r.log_type, r.uri, r.bucket, r.object_key) for r in log_locations(runs).collect()}
    for run in ("r1", "r2"):
        assert got[(run, 0)] == (
            "stderr",
            f"s3://logs-bucket/spark-logs/applications/a1/jobs/{run}/SPARK_DRIVER/stderr.gz",
            "logs-bucket",
            f"spark-logs/applications/a1/jobs/{run}/SPARK_DRIVER/stderr.gz",
        )
        assert got[(run, 1)][0] == "stdout"


def test_batch_verdicts(spark):
    runs = spark.createDataFrame(
        [
            ("b1", "wf", None, 1, "Script task", "FAILED", True, False),
            ("b1", "wf", None, 0, "SQL task", "CANCELLED", True, False),
            ("b2", "wf", None, 0, "SQL task", "SUCCESS", True, True),
            ("b2", "wf", None, 1, "Script task", "RUNNING", False, False),
            ("b3", "wf", None, 0, "SQL task", "SUCCESS", True, True),
            ("b4", "wf", None, 0, "SQL task", "SUCCESS", True, True),
            ("b4", "wf", None, 1, "Script task", "SUCCESS", True, True),
        ],
        "batch_id string, workflow_id string, schedule_time timestamp_ntz, task_seq int, task_name string, "
        "status string, is_terminal boolean, success boolean",
    )
    tasks = spark.createDataFrame([("wf", 0), ("wf", 1)], "workflow_id string, task_seq int")
    got = {r.batch_id: (r.complete, r.success, r.failed_tasks) for r in batch_verdicts(runs, tasks).collect()}
    assert got == {
        "b1": (True, False, "SQL task, Script task"),
        "b2": (False, False, ""),
        "b3": (False, False, ""),
        "b4": (True, True, ""),
    }
