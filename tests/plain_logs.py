"""Plain-Python versions of the driver-log jobs, for comparison in tests."""

from __future__ import annotations

import collections
import gzip
import re

import pyarrow.parquet as pq

DRIVER = re.compile(r"/applications/([^/]+)/jobs/([^/]+)/SPARK_DRIVER/(stderr|stdout)\.gz$")
TERMINAL = ("SUCCESS", "FAILED", "CANCELLING", "CANCELLED")


def decode(body):
    if body is None or len(body) == 0:
        return "empty", None
    if not body.startswith(b"\x1f\x8b"):
        return "not_gzip", None
    try:
        raw = gzip.decompress(body)
    except Exception:
        return "truncated", None
    try:
        return None, raw.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", ""


def objects(data_dir):
    return pq.read_table(f"{data_dir}/store_objects.parquet").to_pylist()


def latest(objs):
    best = {}
    for o in objs:
        k = (o["bucket"], o["object_key"])
        if k not in best or (o["last_modified"], o["version_id"]) > (best[k]["last_modified"], best[k]["version_id"]):
            best[k] = o
    return list(best.values())


def driver_logs(data_dir):
    """Latest driver stderr/stdout objects with (reason, content)."""
    out = []
    for o in latest([o for o in objects(data_dir) if DRIVER.search(o["object_key"])]):
        app, run, kind = DRIVER.search(o["object_key"]).groups()
        reason, text = decode(o["body"])
        out.append(dict(o, application_id=app, job_run_id=run, log_type=kind, reason=reason, content=text))
    return out


def run_status(data_dir, keys=("application_id", "job_run_id")):
    polls = {r["poll_id"]: r for r in pq.read_table(f"{data_dir}/run_polls.parquet").to_pylist()}
    per = collections.defaultdict(list)
    for p in polls.values():
        per[tuple(p[k] for k in keys)].append(p)
    status = {}
    for k, ps in per.items():
        ps.sort(key=lambda p: (p["observed_at"], p["poll_id"]))
        term = [p for p in ps if p["state"] in TERMINAL]
        status[k] = term[0]["state"] if term else (ps[-1]["state"] or "PENDING")
    return status


def job_runs(data_dir):
    runs = {}
    for r in pq.read_table(f"{data_dir}/job_runs.parquet").to_pylist():
        runs.setdefault(r["job_run_id"], r)
    return runs


def stderr_address(run):
    uri = run["log_uri"] if run["log_uri"].endswith("/") else run["log_uri"] + "/"
    return uri + f"applications/{run['application_id']}/jobs/{run['job_run_id']}/SPARK_DRIVER/"


def fetch(data_dir):
    """Address -> (reason, content) of the latest object at each address."""
    out = {}
    for o in latest(objects(data_dir)):
        out[f"s3://{o['bucket']}/{o['object_key']}"] = decode(o["body"])
    return out
