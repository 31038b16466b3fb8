"""Reruns, late arrivals and failures that must not leave old or partial results."""

import datetime as dt
import glob
import tempfile

from pyspark.sql import functions as F

from runlens.__main__ import main
from runlens.operators.run_status import run_status
from runlens.operators.sql import run_script, submit
from runlens.operators.writes import write_table
from runlens.plans.log_reports import EXCEPTION_NAME
from runlens.plans.log_templates import _merge_round, mine_templates
from runlens.plans.submission_jobs import scheduled_slice_job
from runlens.streaming import run_table
from runlens.streaming.alerts import alert_stream, current_alerts
from runlens.streaming.hourly import hourly_counts_stream, read_counts
from runlens.streaming.run_table import merge_polls, read_runs


def test_rerun_of_an_emptied_slice_returns_nothing(spark):
    root = tempfile.mkdtemp(prefix="runlens-slice-")
    events = [(1, dt.datetime(2024, 1, 14, 5), "view"), (2, dt.datetime(2024, 1, 15, 5), "buy")]

    def run(rows, schedule_time):
        folder = tempfile.mkdtemp(prefix="runlens-events-")
        spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, event_type string").write.parquet(f"{folder}/events.parquet")
        return {(r.slice_date.day, r.event_type, r.n) for r in scheduled_slice_job(spark, folder, schedule_time, out_dir=f"{root}/t").collect()}

    run(events, "2024-01-15 00:00:00")
    assert run(events, "2024-01-16 00:00:00") == {(15, "view", 1), (16, "buy", 1)}
    assert run(events[1:], "2024-01-15 00:00:00") == {(16, "buy", 1)}


def test_polls_far_out_of_order_all_count(spark):
    root = tempfile.mkdtemp(prefix="runlens-late-")
    start = dt.datetime(2025, 3, 1, 10)
    for i, hours in enumerate([40, 0, 80, 5, 0]):
        arrived = start + dt.timedelta(hours=hours)
        spark.createDataFrame(
            [(i % 4, arrived, "RUNNING", arrived)], "poll_id long, observed_at timestamp_ntz, state string, ingested_at timestamp_ntz"
        ).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        hourly_counts_stream(spark, f"{root}/landing", root).awaitTermination()
    assert read_counts(spark, root).agg(F.sum("polls")).first()[0] == 4


def test_alert_takes_an_earlier_failure_that_arrives_late(spark):
    root = tempfile.mkdtemp(prefix="runlens-alert-")
    start = dt.datetime(2025, 3, 1, 10)
    for i, (minute, details) in enumerate([(9, "second"), (4, "first")]):
        seen = start + dt.timedelta(minutes=minute)
        polls = spark.createDataFrame(
            [(i, "app", "run", seen, "FAILED", details, start + dt.timedelta(days=i))],
            "poll_id long, application_id string, job_run_id string, observed_at timestamp_ntz, state string,"
            " state_details string, ingested_at timestamp_ntz",
        )
        polls.coalesce(1).write.mode("append").parquet(f"{root}/landing")
        alert_stream(spark, f"{root}/landing", root).awaitTermination()
    assert [tuple(r) for r in current_alerts(spark, root).collect()] == [("app", "run", start + dt.timedelta(minutes=4), "first")]


def test_failing_query_stops_the_script(spark):
    outcome = submit(lambda: run_script(spark, ["SELECT raise_error('no')", "CREATE OR REPLACE TEMP VIEW after_failure AS SELECT 1", "SELECT 1"]))
    assert outcome.status == "FAILED"
    assert not spark.catalog.tableExists("after_failure")


def test_another_round_changes_no_template(spark):
    names = ["alpha", "beta", "gamma"]
    rows = [(" ".join(["job", *[names[(i // 3**k) % 3] for k in range(7)]]),) for i in range(0, 3**7, 5)]
    mined = mine_templates(spark.createDataFrame(rows, "message string"))
    assert sorted(mined.collect()) == sorted(_merge_round(mined).collect())


def test_bare_exception_names(spark):
    lines = spark.createDataFrame([("Exception: boom",), ("Error: x",), ("a.b.SomeError: y",)], "line string")
    got = [r[0] for r in lines.select(F.regexp_extract("line", EXCEPTION_NAME, 1)).collect()]
    assert got == ["Exception", "Error", "a.b.SomeError"]


def test_sql_from_the_command_line(sf0001, capfd):
    assert main(["sql", "SELECT count(*) AS n FROM applications WHERE app_type <> :kind", sf0001, "--arg", "kind=Hive"]) == 0
    assert "SUCCESS" in capfd.readouterr().out
    assert main(["sql", "SELECT nothing FROM applications", sf0001]) == 1


def test_increments_write_only_their_own_rows_and_may_stop_anywhere(spark):
    root = tempfile.mkdtemp(prefix="runlens-increments-")
    start = dt.datetime(2025, 3, 1, 10)
    schema = (
        "poll_id long, application_id string, job_run_id string, observed_at timestamp_ntz, state string, state_details string"
    )
    rows = [(i, "app", f"run{i % 3}", start - dt.timedelta(hours=i), state, None)
            for i, state in enumerate(["SUCCESS", "RUNNING", "FAILED", "PENDING", "CANCELLED", "RUNNING", "FAILED", "RUNNING"])]
    polls = spark.createDataFrame(rows, schema)
    for number in range(8):
        before = set(glob.glob(f"{root}/t/rows/*/*.parquet"))
        for _ in range(2):  # the second time as after a stop
            merge_polls(f"{root}/t", polls.where(F.col("poll_id") == number), number, compact_every=3)
        new = set(glob.glob(f"{root}/t/rows/*/*.parquet")) - before
        assert before <= set(glob.glob(f"{root}/t/rows/*/*.parquet"))
        assert new and all(f"increment={number}/" in name for name in new)
        expected = run_status(polls.where(F.col("poll_id") <= number)).select("job_run_id", "status").collect()
        assert sorted(read_runs(spark, f"{root}/t").select("job_run_id", "status").collect()) == sorted(expected)
    assert glob.glob(f"{root}/t/compacted/upto=5/*.parquet")


def test_named_tables(spark):
    location = tempfile.mkdtemp(prefix="runlens-named-") + "/t"
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n int, part string")
    try:
        write_table(rows, "named_rows", "create", partition_by=["part"], location=location)
        write_table(rows.select("part", "n"), "named_rows", "append", partition_by=["part"])
        write_table(spark.createDataFrame([("b", 7)], "part string, n int"), "named_rows", "overwrite_partitions")
        assert sorted(map(tuple, spark.table("named_rows").select("n", "part").collect())) == [(1, "a"), (1, "a"), (7, "b")]
    finally:
        spark.sql("DROP TABLE IF EXISTS named_rows")


def test_a_job_runs_once(spark):
    runs = spark.sparkContext.accumulator(0)

    def counted(batches):
        runs.add(1)
        yield from batches

    outcome = submit(lambda: spark.range(3).coalesce(1).mapInPandas(counted, "id long"))
    assert outcome.success and outcome.result.count() == 3
    assert runs.value == 1


def test_an_increment_reads_only_its_own_polls(spark, tmp_path, monkeypatch):
    start = dt.datetime(2025, 3, 1, 10)
    rows = [(i, "app", f"run{i % 3}", start, "RUNNING", None, start + dt.timedelta(days=i % 4)) for i in range(12)]
    polls = spark.createDataFrame(
        rows, "poll_id long, application_id string, job_run_id string, observed_at timestamp_ntz, state string,"
        " state_details string, ingested_at timestamp_ntz",
    )
    polls.write.parquet(f"{tmp_path}/polls")
    read = []

    def merge(table, polls, number):
        read.append((set(polls.inputFiles()), polls.count()))
        merge_polls(table, polls, number)

    monkeypatch.setattr(run_table, "merge_polls", merge)
    assert run_table.upsert_increments(spark, spark.read.parquet(f"{tmp_path}/polls"), str(tmp_path)).count() == 3
    assert [n for _, n in read] == [3, 3, 3, 3]
    assert len(set.union(*[files for files, _ in read])) == sum(len(files) for files, _ in read)
