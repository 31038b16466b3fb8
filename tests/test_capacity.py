"""Executor counts and quoting against plain Python."""

import collections

import duckdb
import pytest

from runlens.functions.python_literal import pasted_value
from runlens.plans.capacity import executor_count_usage
from runlens.plans.submissions import sql_quoting_damage


def expected_counts(data_dir):
    events = duckdb.sql(
        f"SELECT DISTINCT ON (event_id) application_id, job_run_id, event, event_time, executor_id"
        f" FROM '{data_dir}/executor_events.parquet'"
    ).fetchall()
    added, removed, ended = (collections.defaultdict(list) for _ in range(3))
    for app, run, event, time, executor in events:
        if time is None:
            continue
        if event == "ApplicationEnd":
            ended[app, run].append(time)
        elif executor is not None and event in ("ExecutorAdded", "ExecutorRemoved"):
            (added if event == "ExecutorAdded" else removed)[app, run, executor].append(time)
    changes = collections.defaultdict(collections.Counter)
    for (app, run, executor), times in added.items():
        start = min(times)
        stops = [t for t in removed[app, run, executor] + ended[app, run] if t >= start]
        changes[app, run][start] += 1
        if stops:
            changes[app, run][min(stops)] -= 1
    out = set()
    for run, counts in changes.items():
        times = sorted(t for t, c in counts.items() if c)
        executors = 0
        for time, after in zip(times, [*times[1:], None]):
            executors += counts[time]
            if executors:
                out.add((*run, time, after, executors))
    return out


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_executor_counts(spark, dataset):
    from tests.conftest import DATA_ROOT

    rows = executor_count_usage(spark, f"{DATA_ROOT}/{dataset}").collect()
    got = {tuple(r)[:5] for r in rows}
    assert got == expected_counts(f"{DATA_ROOT}/{dataset}") and len(got) == len(rows) > 0
    sized = [r for r in rows if r.cores is not None]
    assert sized and all(r.cores % r.executors == 0 for r in sized)


def test_pasted_values():
    same = ["", "select 1", 'say "hi"', "it's", "订单", r"a\_b"]
    assert [pasted_value(x) for x in same] == same
    assert pasted_value(r"a\\b") == r"a\b"
    assert pasted_value("a\\\nb") == "ab"
    for broken in ["a\nb", "a\rb", r'a\"b', r'a\" \"b', "a\\", r"\ud800", r"\x1", "a\0b"]:
        assert pasted_value(broken) is None


def test_quoting_damage_covers_each_sql_run(spark, odd):
    got = {r.job_run_id: r.delivered_sql for r in sql_quoting_damage(spark, odd).collect()}
    runs = duckdb.sql(
        f"SELECT DISTINCT job_run_id, sql_text FROM '{odd}/job_runs.parquet' WHERE job_kind = 'SQL' AND sql_text IS NOT NULL"
    ).fetchall()
    assert set(got) == {run for run, _ in runs}
    assert all((run, got[run]) in {(r, pasted_value(s)) for r, s in runs} for run in got)
