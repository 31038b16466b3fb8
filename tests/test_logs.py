"""Driver-log jobs against plain-Python decoding of the same objects."""

import collections
import gzip
import re

import pandas as pd
import pytest

from runlens.functions import gzip_text
from runlens.functions.gzip_text import decode_gzip_utf8
from runlens.plans import log_reports
from tests import plain_logs as ref
from tests.conftest import DATA_ROOT


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def logdata(request):
    return f"{DATA_ROOT}/{request.param}"


def test_decoder_cases():
    text = "line one\nzweite Zeile – ü\n"
    good = gzip.compress(text.encode("utf-8"))
    assert decode_gzip_utf8(good) == (None, text)
    assert decode_gzip_utf8(gzip.compress(b"")) == (None, "")
    assert decode_gzip_utf8(good[: len(good) // 2]) == ("truncated", None)
    assert decode_gzip_utf8(b"plain text named .gz") == ("not_gzip", None)
    assert decode_gzip_utf8(b"") == ("empty", None)
    assert decode_gzip_utf8(None) == ("empty", None)
    assert decode_gzip_utf8(gzip.compress(b"\xff\xfe bad")) == ("not_utf8", "")
    assert decode_gzip_utf8(good + gzip.compress(b"more")) == (None, text + "more")


def test_driver_log_ingest(spark, logdata):
    got = {(r.bucket, r.object_key): r.content for r in log_reports.driver_log_ingest(spark, logdata).collect()}
    exp = {(o["bucket"], o["object_key"]): o["content"] for o in ref.driver_logs(logdata) if o["content"] is not None}
    assert got == exp


def test_corrupt_log_objects(spark, logdata):
    got = {(r.object_key, r.version_id): r.reason for r in log_reports.corrupt_log_objects(spark, logdata).collect()}
    exp = {}
    for o in ref.objects(logdata):
        if o["object_key"].endswith(".gz"):
            reason, _ = ref.decode(o["body"])
            if reason:
                exp[(o["object_key"], o["version_id"])] = reason
    assert got == exp and set(exp.values()) >= {"empty", "not_gzip", "truncated"}


def readable(data_dir):
    return [o for o in ref.driver_logs(data_dir) if o["reason"] is None]


def test_log_level_counts(spark, logdata):
    got = {(r.job_run_id, r.log_type, r.level): r.lines for r in log_reports.log_level_counts(spark, logdata).collect()}
    pat = re.compile(r"^\d\d/\d\d/\d\d \d\d:\d\d:\d\d (INFO|WARN|ERROR|DEBUG|TRACE) ")
    exp = collections.Counter()
    for o in readable(logdata):
        for line in o["content"].split("\n"):
            m = pat.match(line)
            if m:
                exp[(o["job_run_id"], o["log_type"], m.group(1))] += 1
    assert got == dict(exp)


def test_log_word_count(spark, logdata):
    got = {r.word: r.n for r in log_reports.log_word_count(spark, logdata).collect()}
    exp = collections.Counter()
    for o in readable(logdata):
        exp.update(w for w in re.split(r"[ \t\n\r\f]+", o["content"]) if w)
    assert got == dict(exp)


def test_log_error_signatures(spark, logdata):
    got = {r.signature: r.runs for r in log_reports.log_error_signatures(spark, logdata).collect()}
    status = ref.run_status(logdata)
    line = re.compile(r"^([A-Za-z_][A-Za-z0-9_.]*(?:Exception|Error))(?:: (.*))?$")
    exp = collections.Counter()
    for o in readable(logdata):
        if o["log_type"] != "stderr" or status.get((o["application_id"], o["job_run_id"])) != "FAILED":
            continue
        sig = "unknown"
        for text in o["content"].split("\n"):
            m = line.match(text)
            if m:
                code = re.match(r"(\[[^\]]+\])", m.group(2) or "")
                sig = m.group(1) + (" " + code.group(1) if code else "")
        exp[sig] += 1
    assert got == dict(exp) and len(exp) > 3


def failed_runs(data_dir):
    status = ref.run_status(data_dir, keys=("job_run_id",))
    return {k: r for k, r in ref.job_runs(data_dir).items() if status.get((k,), "PENDING") == "FAILED"}


def test_failed_run_log_report(spark, logdata):
    got = {(r.job_run_id, r.log_order): (r.log_type, r.content) for r in log_reports.failed_run_log_report(spark, logdata).collect()}
    fetched = ref.fetch(logdata)
    exp = {}
    for run_id, run in failed_runs(logdata).items():
        for order, kind in enumerate(("stderr", "stdout")):
            reason, text = fetched.get(ref.stderr_address(run) + f"{kind}.gz", ("missing", None))
            exp[(run_id, order)] = (kind, text if reason is None else "")
    assert got == exp


def test_failed_runs_without_logs(spark, logdata):
    got = {r.job_run_id: r.reason for r in log_reports.failed_runs_without_logs(spark, logdata).collect()}
    fetched = ref.fetch(logdata)
    exp = {}
    for run_id, run in failed_runs(logdata).items():
        reason, _ = fetched.get(ref.stderr_address(run) + "stderr.gz", ("missing", None))
        if reason:
            exp[run_id] = reason if reason in ("missing", "not_utf8") else "corrupt"
    assert got == exp and "missing" in exp.values()


def test_failed_batch_log_report(spark, logdata):
    got = {r.job_run_id: r.tail for r in log_reports.failed_batch_log_report(spark, logdata).collect()}
    fetched = ref.fetch(logdata)
    exp = {}
    for run_id, run in failed_runs(logdata).items():
        if run["batch_id"] is None:
            continue
        reason, text = fetched.get(ref.stderr_address(run) + "stderr.gz", ("missing", None))
        lines = (text if reason is None else "").split("\n")
        if lines and lines[-1] == "":
            lines = lines[:-1]
        exp[run_id] = "\n".join(lines[-5:])
    assert got == exp


def test_approx_top_error_signatures(spark, logdata):
    got = [(r.line, r.count_estimate) for r in log_reports.approx_top_error_signatures(spark, logdata).collect()]
    pat = re.compile(r" ERROR |[A-Za-z_][A-Za-z0-9_.]*(?:Exception|Error): ")
    counts = collections.Counter()
    for o in readable(logdata):
        if o["log_type"] == "stderr":
            counts.update(l for l in o["content"].split("\n") if pat.search(l))
    total = sum(counts.values())
    assert len(got) == min(20, len(counts))
    for line, est in got:
        assert counts[line] <= est <= counts[line] + 0.01 * total
    heavy = {l for l, c in counts.items() if c > 0.01 * total}
    assert heavy <= {l for l, _ in got}


def test_frequent_items_bounds(spark):
    import random

    rng = random.Random(2)
    items = [f"hot{i}" for i in range(5) for _ in range(400)] + [f"cold{rng.randrange(5000)}" for _ in range(8000)]
    rng.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "v string").repartition(6)
    got = {r.item: r.count_estimate for r in log_reports.top_items(df, "v", 20).collect()}
    true = collections.Counter(items)
    n = len(items)
    for item, est in got.items():
        assert true[item] <= est <= true[item] + n / 100
    assert {f"hot{i}" for i in range(5)} <= set(got)


def test_executor_log_error_share(spark, logdata):
    got = {(r.application_id, r.job_run_id): (r.executor_logs, r.unreadable_logs, r.logs_with_errors, r.error_share, r.status)
           for r in log_reports.executor_log_error_share(spark, logdata).collect()}
    key = re.compile(r"/applications/([^/]+)/jobs/([^/]+)/SPARK_EXECUTOR/([^/]+)/stderr\.gz$")
    err = re.compile(r" ERROR |[A-Za-z_][A-Za-z0-9_.]*(?:Exception|Error): ")
    status = ref.run_status(logdata)
    counts = collections.defaultdict(lambda: [0, 0, 0])
    for o in ref.latest([o for o in ref.objects(logdata) if key.search(o["object_key"])]):
        app, run, _ = key.search(o["object_key"]).groups()
        reason, text = ref.decode(o["body"])
        c = counts[(app, run)]
        if reason is None:
            c[0] += 1
            c[2] += 1 if err.search(text) else 0
        else:
            c[1] += 1
    exp = {k: (a, b, e, (e / a if a else None), status.get(k, "PENDING")) for k, (a, b, e) in counts.items()}
    assert got == exp and exp


def test_executor_lost_runs(spark, logdata):
    got = {(r.application_id, r.job_run_id): (r.lost_events, r.logs_reporting, r.status)
           for r in log_reports.executor_lost_runs(spark, logdata).collect()}
    key = re.compile(r"/applications/([^/]+)/jobs/([^/]+)/(SPARK_DRIVER|SPARK_EXECUTOR)/")
    lost = re.compile(r"(?i)executor \S+ lost|ExecutorLostFailure|container preempted")
    status = ref.run_status(logdata)
    counts = collections.defaultdict(lambda: [0, 0])
    for o in ref.latest([o for o in ref.objects(logdata) if key.search(o["object_key"]) and o["object_key"].endswith(".gz")]):
        reason, text = ref.decode(o["body"])
        if reason is not None:
            continue
        parts = text.split("\n")
        if parts and parts[-1] == "":
            parts = parts[:-1]
        n = sum(1 for line in parts if lost.search(line))
        app, run, _ = key.search(o["object_key"]).groups()
        counts[(app, run)][0] += n
        counts[(app, run)][1] += 1 if n else 0
    exp = {k: (a, b, status.get(k, "PENDING")) for k, (a, b) in counts.items() if a > 0}
    assert got == exp and exp


def test_decoded_texts_are_handed_on_in_pieces():
    texts = [str(i) * gzip_text.PIECE for i in range(3)] + ["end"]
    bodies = pd.Series([gzip.compress(text.encode()) for text in texts])
    pieces = list(gzip_text._decode_batch.func(iter([bodies])))
    assert [len(piece) for piece in pieces] == [1, 1, 1, 1]
    assert [text for piece in pieces for text in piece["text"]] == texts
