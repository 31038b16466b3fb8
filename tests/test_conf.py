"""Option-string parsing against a plain left-to-right scan in Python."""

import collections

import pyarrow.parquet as pq

from runlens.functions.conf import memory_mib, settings
from runlens.plans import submissions
from pyspark.sql import functions as F


def scan(options):
    out, tokens, i = [], (options or "").split(), 0
    while i < len(tokens):
        t = tokens[i]
        if t.startswith("--"):
            if i + 1 < len(tokens):
                v = tokens[i + 1]
                if t == "--conf":
                    k, _, val = v.partition("=")
                    out.append(("conf", k, val))
                else:
                    out.append(("option", t, v))
            i += 2
            continue
        if t.startswith("-D") and "=" in t:
            k, _, val = t.partition("=")
            out.append(("define", k, val))
        i += 1
    return out


CASES = [
    "--conf spark.executor.cores=8  --conf spark.executor.memory=32g ",
    "--conf a=1 --conf a=2 --jars s3://b/x.jar --files s3://b/app.properties",
    "--conf spark.driver.extraJavaOptions=-Dconfig.file=app.properties -DscheduleTime=2025-03-01 00:00:00 -DoffsetHour=24",
    "",
    "--conf",
    "stray --conf k --conf x==y -Dnovalue --name",
]


def test_settings_match_scan(spark, sf001):
    confs = CASES + [r["spark_conf"] for r in pq.read_table(f"{sf001}/job_runs.parquet").to_pylist()]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(confs)], "i int, c string")
    got = {r.i: [tuple(s) for s in r.s] for r in df.select("i", settings(F.col("c")).alias("s")).collect()}
    for i, c in enumerate(confs):
        assert got[i] == scan(c), c


def test_conf_settings_parse(spark, sf001):
    got = {(r.job_run_id, r.position): (r.conf_key, r.conf_value) for r in submissions.conf_settings_parse(spark, sf001).collect()}
    exp = {}
    for r in pq.read_table(f"{sf001}/job_runs.parquet").to_pylist():
        for pos, (_, k, v) in enumerate(scan(r["spark_conf"])):
            exp[(r["job_run_id"], pos)] = (k, v)
    assert got == exp


def test_conf_key_usage_and_resources(spark, sf001):
    runs = {}
    for r in pq.read_table(f"{sf001}/job_runs.parquet").to_pylist():
        runs.setdefault(r["job_run_id"], r)
    usage = collections.defaultdict(lambda: (set(), set()))
    per_app = collections.defaultdict(list)
    for rid, r in runs.items():
        pairs = [(k, v) for kind, k, v in scan(r["spark_conf"]) if kind == "conf"]
        for k, v in pairs:
            usage[k][0].add(rid)
            usage[k][1].add(v)
        per_app[r["application_id"]].append(dict(pairs))
    got = {r.conf_key: (r.runs, r.values) for r in submissions.conf_key_usage(spark, sf001).collect()}
    assert got == {k: (len(a), len(b)) for k, (a, b) in usage.items()}

    units = {"k": 1 / 1024, "m": 1, "g": 1024, "t": 1048576, "": 1 / 1048576}

    def mib(text):
        import re
        m = re.fullmatch(r"\s*([0-9]+(?:\.[0-9]+)?)\s*([kKmMgGtT]?)\s*", text or "")
        return float(m.group(1)) * units[m.group(2).lower()] if m else None

    got = {r.application_id: tuple(r)[1:] for r in submissions.executor_resource_summary(spark, sf001).collect()}
    for app, confs in per_app.items():
        cores = [int(c["spark.executor.cores"]) for c in confs if c.get("spark.executor.cores", "x").isdigit()]
        mems = [m for m in (mib(c.get("spark.executor.memory")) for c in confs) if m is not None]
        missing = sum(1 for c in confs if "spark.executor.cores" not in c or "spark.executor.memory" not in c)
        assert got[app] == (len(confs), max(cores) if cores else None, max(mems) if mems else None, missing)


def test_memory_units(spark):
    df = spark.createDataFrame([("32g",), ("32768m",), ("512K",), ("1t",), ("1048576",), ("lots",)], "m string")
    assert [r[0] for r in df.select(memory_mib(F.col("m"))).collect()] == [32768.0, 32768.0, 0.5, 1048576.0, 1.0, None]
