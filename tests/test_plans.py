"""Physical plans keep the properties the jobs rely on at scale."""

import pytest

from runlens.plans import batches, durations, log_reports, poll_reports, run_reports, submissions


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
NO_PYTHON_JOBS = [
    run_reports.daily_status_counts,
    run_reports.stuck_runs,
    durations.run_durations,
    durations.longest_runs_top_k,
    batches.batch_missing_tasks,
    poll_reports.poll_sessions,
    poll_reports.state_transition_counts,
    poll_reports.concurrent_runs_peak,
    submissions.conf_settings_parse,
    submissions.job_submission_validation,
    log_reports.executor_log_volume,
    log_reports.log_location_listing,
]


@pytest.mark.parametrize("job", NO_PYTHON_JOBS, ids=lambda j: j.__name__)
def test_no_python_and_no_cartesian(spark, sf0001, job):
    p = plan(job(spark, sf0001))
    assert not any(node in p for node in PYTHON_NODES)
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_top_k_is_limited_before_the_shuffle(spark, sf0001):
    assert "WindowGroupLimit" in plan(durations.longest_runs_top_k(spark, sf0001))


def test_log_bodies_are_read_only_where_decoded(spark, sf0001):
    p = plan(log_reports.failed_run_log_report(spark, sf0001))
    scans = [line for line in p.split("\n") if "FileScan" in line and "object_key" in line]
    with_body = [line for line in scans if "body" in line]
    assert len(with_body) == 1 and "RLIKE(object_key" in with_body[0]
    assert p.count("ArrowEvalPython") == 1


def test_status_reads_only_needed_columns(spark, sf0001):
    p = plan(run_reports.resolve_runs(spark, sf0001))
    scan = next(line for line in p.split("\n") if "FileScan" in line)
    assert "ingested_at" not in scan


SLOW = {"runs_table_upsert", "driver_log_incremental_ingest"}


def _library_jobs():
    from runlens.jobs import all_jobs

    return sorted((name, fn) for name, fn in all_jobs().items() if name not in SLOW)


@pytest.mark.parametrize("name,job", _library_jobs(), ids=[n for n, _ in _library_jobs()])
def test_no_job_builds_a_cartesian_product(spark, sf0001, name, job):
    p = plan(job(spark, sf0001))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_durations_scan_slim_polls_once(spark, sf0001):
    scans = [x for x in plan(durations.run_durations(spark, sf0001)).splitlines() if "run_polls.parquet" in x]
    assert len(scans) == 1 and "state_details" not in scans[0]


LOG_TEXT_JOBS = [
    log_reports.log_level_counts,
    log_reports.log_error_signatures,
    log_reports.log_word_count,
    log_reports.approx_top_error_signatures,
    log_reports.executor_log_error_share,
    log_reports.executor_lost_runs,
    log_reports.failed_run_log_report,
    log_reports.failed_runs_without_logs,
    log_reports.failed_batch_log_report,
]


@pytest.mark.parametrize("job", LOG_TEXT_JOBS, ids=lambda j: j.__name__)
def test_log_text_is_decoded_once(spark, sf0001, job):
    assert plan(job(spark, sf0001)).count("ArrowEvalPython") == 1


def test_sequence_rows_are_shuffled_once(spark, sf0001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        lines = plan(poll_reports.poll_sessions(spark, sf0001)).splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    joins = [i for i, line in enumerate(lines) if "SortMergeJoin" in line]
    assert len(joins) >= 2
    for i in joins:  # the rows come straight from their window, sorted and partitioned
        left = [line for line in lines[i + 1:] if ":- " in line or ":  " in line]
        before_window = left[: next(k for k, line in enumerate(left) if "Window" in line)]
        assert not any("Exchange" in line for line in before_window)
