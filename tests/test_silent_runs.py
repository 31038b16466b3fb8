"""Alerts of silent runs, with polls made up for the tests arriving in several steps."""

import datetime as dt
from unittest.mock import MagicMock

import pytest
from pyspark.sql import Row

from runlens.plans.expected_sql import sql_text
from runlens.sources.tables import read_table
from runlens.streaming.silent_runs import _Silence, current_silences, silence_stream
from tests.frames import assert_rows_equal, duck_rows

POLLS = "application_id string, job_run_id string, observed_at timestamp_ntz, poll_id long, state string, ingested_at timestamp_ntz"


def poll(run, hour, number, state="RUNNING", late=0.0):
    at = dt.datetime(2025, 3, 1) + dt.timedelta(hours=hour)
    return ("app", run, at, number, state, at + dt.timedelta(hours=late))


ARRIVALS = [
    [poll("a", 0, 1), poll("b", 0, 2), poll("c", 0, 3), poll("d", 1, 4, None), poll("a", 2, 5, "SUCCESS")],
    [poll("b", 5, 6), poll("e", 8, 7), poll("b", 9, 8)],  # c and d are silent by now
    [poll("c", 5, 9, late=5), poll("b", 10, 10), poll("b", 10, 10), poll("e", 10.5, 11, "FAILED"), poll("c", 10.5, 12, "SUCCESS")],
    [poll("d", 20, 13), poll("f", 21, 14)],  # b is silent by now
]


def test_each_silence_is_reported_once_and_restarts_change_nothing(spark, tmp_path):
    landing, reported = str(tmp_path / "landing"), []
    for polls in ARRIVALS:
        spark.createDataFrame(polls, POLLS).coalesce(1).write.mode("append").parquet(landing)
        for _ in range(2):  # the second start finds nothing new
            query = silence_stream(spark, landing, str(tmp_path))
            query.awaitTermination()
            assert query.exception() is None
        reported.append(sorted(r["job_run_id"] for r in spark.read.parquet(f"{tmp_path}/alerts").collect()))
    assert reported == [[], ["c", "d"], ["c", "d"], ["b", "c", "d"]]
    alert = {r["job_run_id"]: r for r in spark.read.parquet(f"{tmp_path}/alerts").collect()}["d"]
    assert alert["silent_since"] == dt.datetime(2025, 3, 1, 1) and alert["last_state"] is None
    # The late poll of c has filled its silence.
    now = {r["job_run_id"]: r["resumed_at"] for r in current_silences(spark.read.parquet(landing)).collect()}
    assert now == {"b": None, "d": dt.datetime(2025, 3, 1, 20)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_silences_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    cols, expected = duck_rows(sql_text("silent_run_alert_stream"), data_dir)
    assert expected
    assert_rows_equal(current_silences(read_table(spark, data_dir, "run_polls")), cols, expected)


def test_a_run_within_one_micro_batch_makes_three_calls_to_the_state():
    handle = MagicMock()
    value = handle.getValueState.return_value
    value.exists.return_value, value.get.return_value = False, None
    watch = _Silence(dt.timedelta(hours=6))
    watch.init(handle)
    handle.reset_mock()
    polls = [Row(observed_at=dt.datetime(2025, 3, 1, h), poll_id=h, state=s) for h, s in [(2, "SUCCESS"), (1, "RUNNING")]]
    assert list(watch.handleInputRows(("app", "run"), iter(polls), None)) == []
    assert len(value.method_calls) == 3 and not handle.listTimers.called and not handle.registerTimer.called
