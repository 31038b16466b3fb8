"""The history of job settings against a walk over the runs in order."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from runlens.plans.incremental import job_option_history
from runlens.sources.tables import read_table
from runlens.streaming.option_history import conf_texts, merge_submissions, read_history


def settings(options):
    tokens, found, i = options.split(), {}, 0
    while i < len(tokens):
        if tokens[i] == "--conf" and i + 1 < len(tokens):
            key, _, value = tokens[i + 1].partition("=")
            found[key] = value
        i += 2 if tokens[i].startswith("--") else 1
    return tuple(sorted(f"{k}={v}" for k, v in found.items()))


def periods(records):
    latest = {}
    for job, at, run, options in records:
        latest[job, at] = max(latest.get((job, at), ("", "")), (run, options))
    out = []
    for job, points in itertools.groupby(sorted(latest.items(), key=lambda p: (p[0][0], p[0][1])), key=lambda p: p[0][0]):
        own = []
        for (_, at), (_, options) in points:
            if not own or own[-1][1] != settings(options):
                own.append((at, settings(options)))
        ends = [at for at, _ in own[1:]] + [None]
        out += [(job, at, end, values) for (at, values), end in zip(own, ends, strict=True)]
    return set(out)


def rows(df):
    found = [(r["job_name"], r["valid_from"], r["valid_to"], tuple(r["settings"])) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_history_of_the_submission_log(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    records = read_table(spark, data_dir, "job_runs").select("job_name", "submitted_at", "job_run_id", "spark_conf").collect()
    assert rows(job_option_history(spark, data_dir)) == periods(map(tuple, records))


def test_any_order_and_repeats_give_the_same_table(spark, tmp_path):
    draw = random.Random(3)  # made-up records of three jobs
    records = [
        (f"job{i % 3}", f"2025-03-{1 + i % 20:02d} 0{i % 7}:00:00", f"run{i:03d}", f"--conf a={draw.randint(1, 2)} --jars x --conf b=1 --conf b=2")
        for i in range(90)
    ]
    draw.shuffle(records)
    schema = "job_name string, submitted_at string, job_run_id string, spark_conf string"
    table = spark.createDataFrame(records, schema).withColumn("submitted_at", F.col("submitted_at").cast("timestamp_ntz"))
    expected = periods(map(tuple, table.collect()))
    parts = [table.where(F.col("job_run_id").isin([r[2] for r in records[i::3]])) for i in range(3)]
    for number, part in enumerate([*parts, parts[1]]):
        merge_submissions(spark, part, str(tmp_path), number, buckets=2)
    assert rows(read_history(spark, str(tmp_path))) == expected
    merge_submissions(spark, parts[1], str(tmp_path), 3, buckets=2)
    assert rows(read_history(spark, str(tmp_path))) == expected


def test_settings_ignore_order_and_other_options(spark):
    texts = ["--conf b=2  --conf a=1 -Dx=1", "--jars j --conf a=0 --conf b=2 --conf a=1", "", None, "--conf c=x=y"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(conf_texts(F.col("t"))).collect()
    assert [r[0] for r in got] == [["a=1", "b=2"], ["a=1", "b=2"], [], [], ["c=x=y"]]
