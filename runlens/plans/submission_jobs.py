"""The submitter's own jobs, run directly on Spark.

SQL statements, statement lists and user functions run against the tables
registered as catalog views; each reports ``SUCCESS`` or ``FAILED`` and
prints its first rows, as the submission job's driver does.  Also here: the
result printer's preview, limits, table writes, scheduled slices and the
word-count script job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.timecols import ntz
from runlens.operators.sampling import preview
from runlens.operators.slices import grid_slices, time_slice, validate_slice
from runlens.operators.sql import run_job, run_script, run_sql, submit
from runlens.operators.wordcount import read_text_folder, word_count
from runlens.operators.writes import replace_slices, write_table
from runlens.session import SMALL_FILES, new_job_dir, settings
from runlens.sources.tables import read_table, register_tables

# Applications by name with their distinct SQL runs; :kind is bound at run time.
RUNS_PER_APPLICATION_SQL = """SELECT a.name AS app_name, count(DISTINCT r.job_run_id) AS runs
FROM job_runs r
JOIN applications a ON a.application_id = r.application_id
WHERE r.job_kind = :kind
GROUP BY a.name"""

# A view of the FAILED polls, then polls and distinct runs per application.
FAILED_POLLS_SCRIPT = (
    "CREATE OR REPLACE TEMPORARY VIEW failed_polls AS SELECT * FROM run_polls WHERE state = 'FAILED'",
    "SELECT application_id, count(*) AS polls, count(DISTINCT job_run_id) AS runs "
    "FROM failed_polls GROUP BY application_id",
)

# The scheduled SQL task: any ten rows of a table.
SAMPLE_ROWS_SQL = "SELECT * FROM job_runs LIMIT 10"


def _require(outcome):
    if not outcome.success:
        raise RuntimeError(f"job FAILED: {outcome.error}")
    return outcome.result


def sql_statement_job(
    spark: SparkSession, data_dir: str, sql: str = RUNS_PER_APPLICATION_SQL, kind: str = "SQL"
) -> DataFrame:
    """Run one SQL statement with bound values over the catalog tables."""
    register_tables(spark, data_dir)
    return _require(submit(lambda: run_sql(spark, sql, {"kind": kind})))


def sql_script_job(spark: SparkSession, data_dir: str, statements=FAILED_POLLS_SCRIPT) -> DataFrame:
    """Run statements in order in one session; the last one's rows are the result."""
    register_tables(spark, data_dir)
    return _require(submit(lambda: run_script(spark, statements)))


def workflow_task_batches(job_runs: DataFrame, workflow_tasks: DataFrame, kind: str) -> DataFrame:
    """A user script: per workflow with tasks of type ``kind``, those tasks and
    the workflow's distinct batches in the submission log."""
    tasks = (
        workflow_tasks.where(F.col("task_type") == kind)
        .groupBy("workflow_id")
        .agg(F.count_distinct("task_seq").alias("tasks"))
    )
    batches = (
        job_runs.where(F.col("batch_id").isNotNull())
        .groupBy("workflow_id")
        .agg(F.count_distinct("batch_id").alias("batches"))
    )
    return tasks.join(batches, "workflow_id", "left").select(
        "workflow_id", "tasks", F.coalesce(F.col("batches"), F.lit(0)).cast("long").alias("batches")
    )


def script_job_run(spark: SparkSession, data_dir: str, kind: str = "SCRIPT") -> DataFrame:
    """Run a user PySpark function over named catalog tables with keyword parameters."""
    register_tables(spark, data_dir)
    tables = {"job_runs": "job_runs", "workflow_tasks": "workflow_tasks"}
    return _require(submit(lambda: run_job(spark, workflow_task_batches, tables, kind=kind)))


def preview_job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The printer's first 20 submission records by submission time, as strings."""
    runs = read_table(spark, data_dir, "job_runs")
    return preview(
        runs,
        order_by=[F.col("submitted_at"), F.col("job_run_id")],
        columns=["job_run_id", "job_name", "sql_text"],
    )


def sample_rows_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """``SELECT * FROM job_runs LIMIT 10``: any ten whole rows, no order."""
    register_tables(spark, data_dir, ("job_runs",))
    return run_sql(spark, SAMPLE_ROWS_SQL)


def table_write_modes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Create a table partitioned by ``job_kind``, append with reordered columns,
    overwrite one partition, and read the table back."""
    path = out_dir or new_job_dir(spark, "job_runs_by_kind")
    runs = read_table(spark, data_dir, "job_runs")
    sql_rows = runs.where(F.col("job_kind") == "SQL")
    script_rows = runs.where(F.col("job_kind") == "SCRIPT")
    write_table(sql_rows, path, "create", partition_by=["job_kind"])
    write_table(script_rows.select(*reversed(runs.columns)), path, "append", partition_by=["job_kind"])
    write_table(sql_rows, path, "overwrite_partitions", partition_by=["job_kind"])
    data_cols = [c for c in runs.columns if c != "job_kind"]
    return spark.read.schema(runs.select(*data_cols, "job_kind").schema).parquet(path)


def scheduled_slice_job(
    spark: SparkSession,
    data_dir: str,
    schedule_time: str = "2024-01-15 00:00:00",
    offset_hour: int = 24,
    out_dir: str | None = None,
) -> DataFrame:
    """Count one slice of events per type and overwrite that slice's partition.

    The parameters are checked before anything is read; a rerun of the same
    slice leaves the table unchanged and other dates stay as they were.
    """
    t, h = validate_slice(schedule_time, offset_hour)
    path = out_dir or new_job_dir(spark, "event_slices")
    events = read_table(spark, data_dir, "events")
    counts = (
        time_slice(events, "ts", t, h)
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(t.date()).alias("slice_date"), "event_type", "n")
    )
    replace_slices(counts, path, "slice_date", [str(t.date())])
    return spark.read.schema("event_type string, n bigint, slice_date date").parquet(path).select(
        "slice_date", "event_type", "n"
    )


def schedule_backfill(
    spark: SparkSession,
    data_dir: str,
    first: str = "2025-03-02 00:00:00",
    last: str = "2025-06-01 00:00:00",
    step_hours: int = 24,
    offset_hour: int = 24,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the daily poll slice for every schedule time in ``[first, last]`` in one pass.

    Each poll is assigned to the schedule times whose slice holds it, so the
    whole backfill is one scan and one aggregate; each schedule time is its
    own partition, overwritten on a rerun.
    """
    t0, _ = validate_slice(first, offset_hour)
    t1, _ = validate_slice(last, offset_hour)
    count = int((t1 - t0) / dt.timedelta(hours=step_hours)) + 1
    path = out_dir or new_job_dir(spark, "poll_slices")
    polls = read_table(spark, data_dir, "run_polls").select("observed_at", "state")
    lo = t0 - dt.timedelta(hours=offset_hour)
    hi = t0 + dt.timedelta(hours=step_hours * (count - 1))
    in_span = polls.where((F.col("observed_at") >= ntz(lo)) & (F.col("observed_at") < ntz(hi)))
    assigned = in_span.select(
        F.explode(grid_slices(F.col("observed_at"), t0, step_hours, count, offset_hour)).alias("schedule_time"),
        "state",
    )
    counts = assigned.groupBy("schedule_time", "state").agg(F.count(F.lit(1)).alias("polls")).withColumn(
        "schedule_day", F.date_format("schedule_time", "yyyy-MM-dd'T'HH")
    )
    times = [t0 + dt.timedelta(hours=step_hours * i) for i in range(count)]
    replace_slices(counts, path, "schedule_day", [t.strftime("%Y-%m-%dT%H") for t in times])
    return spark.read.schema(
        "schedule_time timestamp_ntz, state string, polls bigint, schedule_day string"
    ).parquet(path).select("schedule_time", "state", "polls")


def wordcount_job(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """The word-count script job: count words of every text file under
    ``input_dir``, write the counts as Parquet to ``output_dir``, read them back."""
    with settings(spark, SMALL_FILES):
        word_count(read_text_folder(spark, input_dir), "value").write.mode("overwrite").parquet(output_dir)
    return spark.read.parquet(output_dir)
