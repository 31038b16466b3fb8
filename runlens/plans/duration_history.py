"""How run times develop: stored summaries, finishing curves and changes of level."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.functions.states import is_terminal, poll_order
from runlens.functions.timecols import seconds_between
from runlens.operators.run_status import distinct_runs, submitted_run_status
from runlens.operators.writes import replace_slices
from runlens.session import new_job_dir
from runlens.sources.tables import read_table

# Size of the stored sketches.  Up to this many durations are kept one by one;
# beyond, ranks are off by about 0.1 % of them.
SKETCH_SIZE = 4096

SUMMARY_SCHEMA = "application_id string, runs bigint, sketch binary, day date"


def _durations(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Finished runs with ``columns``, their day of submission and duration."""
    runs = submitted_run_status(
        read_table(spark, data_dir, "job_runs"), read_table(spark, data_dir, "run_polls"), "submitted_at", *columns
    )
    return runs.where("is_terminal").select(
        *columns, F.to_date("submitted_at").alias("day"), seconds_between("submitted_at", "terminal_at").alias("duration_s")
    )


def store_duration_summaries(durations: DataFrame, path: str, days: list[str]) -> None:
    """Replace the summaries of ``days`` in the table at ``path``.

    ``durations`` holds the ``application_id``, ``day`` and ``duration_s`` of all
    runs of these days.  There is a row per application and day, with the number
    of runs and a sketch of their durations.
    """
    summaries = durations.where(F.col("day").isin(*[F.to_date(F.lit(d)) for d in days])).groupBy("application_id", "day").agg(
        F.count("*").alias("runs"), F.expr(f"kll_sketch_agg_double(duration_s, {SKETCH_SIZE})").alias("sketch")
    )
    replace_slices(summaries, path, "day", days)


def duration_quantiles(summaries: DataFrame, last_days: DataFrame, days: int) -> DataFrame:
    """Median and 95 % quantile per application over the ``days`` days that end
    with each ``day`` of ``last_days``, from stored summaries alone."""
    ending = last_days.select("day", F.explode(F.sequence(F.date_sub("day", days - 1), "day")).alias("_own"))
    merged = summaries.withColumnRenamed("day", "_own").join(ending, "_own").groupBy("application_id", "day").agg(
        F.sum("runs").alias("runs"), F.expr("kll_merge_agg_double(sketch)").alias("sketch")
    )
    quantile = lambda share: F.expr(f"kll_sketch_get_quantile_double(sketch, {share}D)")
    return merged.select("application_id", "day", "runs", quantile(0.5).alias("p50_s"), quantile(0.95).alias("p95_s"))


def duration_sketch_history(
    spark: SparkSession, data_dir: str, start: str = "2025-03-01", end: str = "2025-05-31", days: int = 28, out_dir: str | None = None
) -> DataFrame:
    """Store a duration summary per application and day, and read from them the
    quantiles over the 28 days up to each day."""
    path = out_dir or new_job_dir(spark, "duration_summaries")
    calendar = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("day"))
    earlier = [str(r[0]) for r in spark.range(1).select(
        F.explode(F.sequence(F.date_sub(F.to_date(F.lit(start)), days - 1), F.to_date(F.lit(end))))
    ).collect()]  # a date per day
    store_duration_summaries(_durations(spark, data_dir, "application_id"), path, earlier)
    return duration_quantiles(spark.read.schema(SUMMARY_SCHEMA).parquet(path), calendar, days)


def finish_curves(runs: DataFrame, job: str, after: str, finished: str) -> DataFrame:
    """Kaplan-Meier estimate of the share of runs still unfinished after a time.

    ``after`` holds the whole seconds until a run finished or, where ``finished``
    is false, was last heard of.  Runs are counted per job and second first, so a
    job's windows hold at most a row for each second of its longest run.
    """
    counts = runs.groupBy(job, after).agg(F.count("*").alias("_all"), F.count_if(F.col(finished)).alias("finished"))
    by_time = Window.partitionBy(job).orderBy(after)
    later = by_time.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = counts.withColumn("at_risk", F.sum("_all").over(later))
    share = F.product(1 - F.col("finished") / F.col("at_risk")).over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return at_risk.withColumn("unfinished_share", share).where("finished > 0").select(job, after, "at_risk", "finished", "unfinished_share")


def time_to_finish_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job, how likely a run is still unfinished after a given time; runs
    that are still open count for as long as they were observed."""
    polls = read_table(spark, data_dir, "run_polls").groupBy("job_run_id").agg(
        F.min_by("observed_at", F.when(is_terminal(F.col("state")), poll_order())).alias("terminal_at"), F.max("observed_at").alias("last_at")
    )
    runs = distinct_runs(read_table(spark, data_dir, "job_runs"), "job_name", "submitted_at").join(polls, "job_run_id")
    known = F.floor(seconds_between("submitted_at", F.coalesce("terminal_at", "last_at")))
    timed = runs.select("job_name", F.greatest(known, F.lit(0)).cast("long").alias("after_s"), F.col("terminal_at").isNotNull().alias("_done"))
    return finish_curves(timed, "job_name", "after_s", "_done")


def best_stretches(values: np.ndarray, shortest: int = 5) -> list[int]:
    """Where to cut a series into stretches of even level; starts with 0.

    Minimises the squared distances from each stretch's mean plus, per stretch,
    ``2 ln(n)`` times the variance of the series.  Ties go to fewer stretches,
    then to earlier cuts.
    """
    n = values.size
    centred = values - values.mean()
    sums, squares = np.r_[0.0, np.cumsum(centred)], np.r_[0.0, np.cumsum(centred**2)]
    price = 2 * np.log(n) * np.mean(centred**2)
    slack = 1e-9 * max(squares[-1], 1e-300)  # sums that differ by less are equal
    best: list[tuple[float, int, list[int]] | None] = [(0.0, 0, [])] + [None] * n
    for end in range(min(shortest, n), n + 1):
        starts = [s for s in range(end - min(shortest, n) + 1) if best[s] is not None]
        for s in starts:
            cost = best[s][0] + squares[end] - squares[s] - (sums[end] - sums[s]) ** 2 / (end - s) + price
            option, now = (cost, best[s][1] + 1, [*best[s][2], s]), best[end]
            if now is None or cost < now[0] - slack or (cost <= now[0] + slack and option[1:] < now[1:]):
                best[end] = option
    return best[n][2]


def _stretches(table: pa.Table) -> pa.Table:
    table = table.sort_by("day")
    level = table["level_s"].to_numpy()
    cuts = [*best_stretches(level), level.size]
    days = table["day"].to_pylist()
    parts = list(zip(cuts[:-1], cuts[1:], strict=True))
    return pa.table({
        "job_name": table["job_name"].take(pa.array([a for a, _ in parts])),
        "from_day": pa.array([days[a] for a, _ in parts], pa.date32()),
        "to_day": pa.array([days[b - 1] for _, b in parts], pa.date32()),
        "days": pa.array([b - a for a, b in parts], pa.int64()),
        "level_s": pa.array([float(level[a:b].mean()) for a, b in parts]),
    })


def duration_shift_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job, the stretches of days between which its mean run time changed level."""
    daily = _durations(spark, data_dir, "job_name").groupBy("job_name", "day").agg(F.avg("duration_s").alias("level_s"))
    # A group holds one row for each day of a job.
    return daily.groupBy("job_name").applyInArrow(
        _stretches, "job_name string, from_day date, to_day date, days long, level_s double"
    )
