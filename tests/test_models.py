"""Learned jobs: held-out quality, calibration and template coverage."""

import collections
import re


from runlens.plans import log_templates, models
from tests import plain_logs as ref


def test_failure_risk_learns_a_pattern(spark):
    # Made-up runs for the test: one job name always fails, the others never do.
    rows = [
        (f"run{i:05d}", f"job-{i % 4}", "SQL", "app", "--conf spark.executor.cores=4", 1.0 if i % 4 == 0 else 0.0)
        for i in range(2000)
    ]
    runs = spark.createDataFrame(rows, "job_run_id string, job_name string, job_kind string, application_id string, spark_conf string, label double")
    _, scored = models.train_failure_risk(runs)
    got = scored.collect()
    assert got and all((r.risk > 0.5) == r.failed for r in got)


def test_failure_risk_is_calibrated_on_history(spark, sf001):
    rows = models.failure_risk_model(spark, sf001).collect()
    rate = sum(r.failed for r in rows) / len(rows)
    mean_risk = sum(r.risk for r in rows) / len(rows)
    assert len(rows) > 50 and abs(mean_risk - rate) < 0.08


def test_log_failure_classifier_beats_majority(spark, sf001):
    rows = models.log_failure_classifier(spark, sf001).collect()
    held = [r for r in rows if r.held_out]
    accuracy = sum(r.cause == r.predicted_cause for r in held) / len(held)
    majority = collections.Counter(r.cause for r in held).most_common(1)[0][1] / len(held)
    assert accuracy > majority
    assert all(r.predicted_cause in ("data_missing", "resources", "code_error") for r in rows)
    assert any(r.cause is None for r in rows)


def test_templates_cover_every_line_and_are_stable(spark, sf001):
    got = log_templates.log_template_mining(spark, sf001)
    rows = got.collect()
    prefix = re.compile(log_templates.PREFIX.replace("\\\\", "\\"))
    total = sum(
        1
        for o in ref.driver_logs(sf001)
        if o["reason"] is None
        for line in (o["content"].split("\n")[:-1] if o["content"].endswith("\n") else o["content"].split("\n"))
        if prefix.match(line)
    )
    assert sum(r.lines for r in rows) == total
    assert len({r.template for r in rows}) == len(rows)
    again = log_templates._merge_round(got)
    assert again.count() == len(rows)
