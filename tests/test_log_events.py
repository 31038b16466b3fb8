"""Log events against a walk over the lines.  The short logs are made up."""

import datetime as dt
import gzip
import re

import pytest
from pyspark.sql import functions as F

from runlens.functions.log_events import log_events
from runlens.plans.incremental import log_event_records
from runlens.streaming.log_events import add_new_events, read_events
from runlens.streaming.log_ingest import ingest_new_driver_logs
from tests import plain_logs

LINE = re.compile(r"(\d\d/\d\d/\d\d \d\d:\d\d:\d\d) (INFO|WARN|ERROR|DEBUG|TRACE) ([^ \t\n\x0b\f\r]+?): (.*)", re.DOTALL)


def events(text):
    lines = text.split("\n")
    if lines[-1] == "":
        lines.pop()
    out = []
    for line in lines:
        found = LINE.match(line)
        try:
            time = dt.datetime.strptime("20" + found[1], "%Y/%m/%d %H:%M:%S") if found else None
        except ValueError:
            time = None
        if time:
            out.append([time, found[2], found[3], found[4]])
        elif out:
            out[-1][3] += "\n" + line
        else:
            out.append([None, None, None, line])
    return [(i + 1, *e) for i, e in enumerate(out)]


TEXTS = [
    "", "\n", "no start\n\n", "25/03/01 10:00:00 INFO A.b: x: y\n25/03/01 10:00:01 ERROR B: boom\nTraceback\n  line\n\nE: why\n",
    "25/02/29 10:00:00 INFO A: no such day\n24/02/29 10:00:00 INFO A: leap\r\n24/02/29 24:00:00 INFO A: no such hour",
    "25/03/01 10:00:00 INFO A b: two words\n25/03/01 10:00:00 FATAL A: x\n 25/03/01 10:00:00 INFO A: blank before\n25/03/01 10:00:00 INFO A: ",
]


def test_events_of_odd_texts(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string").select("id", F.inline(log_events(F.col("text")))).collect()
    for number, text in enumerate(TEXTS):
        assert sorted(tuple(r)[1:] for r in rows if r["id"] == number) == events(text)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_events_of_all_driver_logs(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for o in plain_logs.latest([o for o in plain_logs.objects(data_dir) if plain_logs.DRIVER.search(o["object_key"])]):
        reason, text = plain_logs.decode(o["body"])
        if reason is None:
            expected += [(o["bucket"], o["object_key"], *e) for e in events(text)]
    got = log_event_records(spark, data_dir).select("bucket", "object_key", "event_no", "event_time", "level", "source", "message")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)
    assert spark.sql("SELECT count(*) FROM log_events").first()[0] == len(expected)


def test_a_newer_version_replaces_the_events(spark, tmp_path):
    key = "logs/applications/a/jobs/r/SPARK_DRIVER/stderr.gz"
    body = lambda text: bytearray(gzip.compress(text.encode()))
    objects = [("b", key, "v1", dt.datetime(2025, 3, 1), 1, body("one\n")), ("b", key, "v2", dt.datetime(2025, 3, 2), 1, body("two")),
               ("b", key, "v3", dt.datetime(2025, 3, 3), 1, bytearray(b"broken"))]
    seen = []
    for upto in (1, 2, 2, 3):
        table = spark.createDataFrame(
            objects[:upto], "bucket string, object_key string, version_id string, last_modified timestamp_ntz, size_bytes long, body binary"
        )
        ingest_new_driver_logs(spark, table, str(tmp_path))
        add_new_events(spark, str(tmp_path))
        seen.append([r["message"] for r in read_events(spark, str(tmp_path)).collect()])
    assert seen == [["one"], ["two"], ["two"], []]
