"""Printed cells that split a character, and logs at the root of a bucket.  All rows are made up."""

import datetime as dt
import gzip

from pyspark.sql import functions as F

from runlens.functions.text import printer_cell
from runlens.operators.logs import fetch_logs, log_locations


def test_a_split_character_prints_as_question_mark(spark):
    texts = ["a" * 16 + "\U0001f600" + "bbb", "a" * 15 + "\U0001f600" + "bbbb"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(printer_cell(F.col("t"))).collect()
    assert [r[0] for r in got] == ["a" * 16 + "?...", "a" * 15 + "\U0001f600..."]


def test_logs_at_the_root_of_a_bucket_are_found(spark):
    runs = spark.createDataFrame([("a", "r", "s3://logs"), ("a", "q", "s3://logs/x/")], "application_id string, job_run_id string, log_uri string")
    body = bytearray(gzip.compress(b"why"))
    objects = [("logs", f"{root}applications/a/jobs/{run}/SPARK_DRIVER/stderr.gz", "v", dt.datetime(2025, 3, 1), body) for root, run in (("", "r"), ("x/", "q"))]
    table = spark.createDataFrame(objects, "bucket string, object_key string, version_id string, last_modified timestamp_ntz, body binary")
    found = fetch_logs(log_locations(runs, log_types=(("stderr", 0),)), table).collect()
    assert {r["job_run_id"]: r["content"] for r in found} == {"r": "why", "q": "why"}
