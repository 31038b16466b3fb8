"""Real capacity of runs: how many executors they had over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runlens.functions.conf import last_conf, memory_mib
from runlens.functions.timecols import ntz, seconds_between
from runlens.operators.as_of import last_before
from runlens.operators.intervals import gaps_between, merge_intervals
from runlens.operators.run_status import RUN_KEYS, distinct_runs
from runlens.operators.sequences import distinct_in_order, running_agg, with_previous
from runlens.session import ensure_checkpoint_dir
from runlens.sources.tables import read_table


def _lifetimes(events: DataFrame) -> DataFrame:
    """``RUN_KEYS, start, stop, executors``: executors of a run that came and went together.

    An executor stops at its first removal or the run's first end after its
    start; ``stop`` is null while it is in use.
    """
    events = events.dropDuplicates(["event_id"]).withColumn("run", F.struct(*RUN_KEYS))
    time = F.col("event_time")
    one_executor = Window.partitionBy("run", "executor_id")
    executors = events.where(F.col("executor_id").isNotNull()).withColumn(
        "start", F.min(F.when(F.col("event") == "ExecutorAdded", time)).over(one_executor)
    )
    removed = (F.col("event") == "ExecutorRemoved") & (time >= F.col("start"))
    groups = (
        executors.where(F.col("start").isNotNull())
        .groupBy("run", "executor_id", "start")
        .agg(F.min(F.when(removed, time)).alias("removed"))
        .groupBy("run", "start", "removed")
        .agg(F.count(F.lit(1)).alias("executors"))
    )
    ends = events.where(F.col("event") == "ApplicationEnd").select(F.col("run").alias("ended"), time.alias("end"))
    # Structs with null fields are equal, so runs without an id keep their ends.
    met = groups.join(ends, (F.col("run") == F.col("ended")) & (F.col("end") >= F.col("start")), "left")
    return (
        met.groupBy("run", "start", "removed", "executors")
        .agg(F.min("end").alias("end"))
        .select("run.*", "start", F.least("removed", "end").alias("stop"), "executors")
    )


def executor_count_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the stretches of time with an unchanged number of executors,
    with their cores and memory as requested by the run's options."""
    ensure_checkpoint_dir(spark)
    lives = _lifetimes(read_table(spark, data_dir, "executor_events"))
    changes = (
        lives.select(
            *RUN_KEYS,
            F.inline(
                F.array(
                    F.struct(F.col("start").alias("time"), F.col("executors").alias("change")),
                    F.struct(F.col("stop").alias("time"), (-F.col("executors")).alias("change")),
                )
            ),
        )
        .where(F.col("time").isNotNull())
        .groupBy(*RUN_KEYS, "time")
        .agg(F.sum("change").alias("change"))
        .where(F.col("change") != 0)
        .checkpoint()
    )
    # Each change ends the stretch that began with the change before it.
    ordered = with_previous(changes, RUN_KEYS, "time", "change", copies=False)
    counted = running_agg(ordered, RUN_KEYS, "time", "change", "change", "executors", inclusive=False)
    over = counted.select(*RUN_KEYS, F.col("prev_time").alias("from_time"), F.col("time").alias("to_time"), "executors")
    still = changes.groupBy(*RUN_KEYS).agg(F.max("time").alias("from_time"), F.sum("change").alias("executors"))
    stretches = over.unionByName(still, allowMissingColumns=True).where(F.col("executors") > 0)

    options = distinct_runs(read_table(spark, data_dir, "job_runs"), "application_id", "spark_conf").select(
        *RUN_KEYS,
        last_conf(F.col("spark_conf"), "spark.executor.cores").try_cast("bigint").alias("_cores"),
        memory_mib(last_conf(F.col("spark_conf"), "spark.executor.memory")).alias("_mib"),
    )
    return stretches.join(options, list(RUN_KEYS), "left").select(
        *RUN_KEYS,
        "from_time",
        "to_time",
        "executors",
        (F.col("executors") * F.col("_cores")).alias("cores"),
        (F.col("executors") * F.col("_mib")).alias("memory_mib"),
    )


def executor_loss_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each removed executor with the state that its run was last seen in by then."""
    columns = ["event_id", *RUN_KEYS, "executor_id", "event_time", "reason"]
    removed = read_table(spark, data_dir, "executor_events").where("event = 'ExecutorRemoved'").select(*columns)
    polls = read_table(spark, data_dir, "run_polls").select(*RUN_KEYS, "observed_at", "poll_id", "state")
    found = last_before(removed, polls, RUN_KEYS, "event_time", "event_id", "observed_at", "poll_id", ["state"])
    return found.select(*columns, "last.observed_at", "last.state")


def _micros(time: str | Column) -> Column:
    """Microseconds since 2000, wide enough to be multiplied and summed."""
    return F.timestamp_diff("MICROSECOND", ntz("2000-01-01 00:00:00"), F.col(time) if isinstance(time, str) else time).cast("decimal(38,0)")


def _use_during(waits: DataFrame, lives: DataFrame) -> DataFrame:
    """Per wait, the executor time (in microseconds) and the number of runs that
    its application saw from ``start`` to ``end``, its own run included.

    ``lives`` holds executors of a run that came and went together.  Their number
    in use is a step function of time.  Its integral up to any instant follows from
    two running sums, so a wait looks it up at its start and its end, and waits are
    never paired with runs.
    """
    application = ["application_id"]
    spans = lives.groupBy(*RUN_KEYS).agg(F.min("start").alias("first"), F.max("stop").alias("last"))
    change = lambda time, executors, started, ended: F.struct(
        F.col(time).alias("time"), executors.alias("executors"), F.lit(started).alias("started"), F.lit(ended).alias("ended")
    )
    n, none = F.col("executors").cast("long"), F.lit(0).cast("long")
    changes = (
        lives.select("application_id", F.inline(F.array(change("start", n, 0, 0), change("stop", -n, 0, 0))))
        .unionByName(spans.select("application_id", F.inline(F.array(change("first", none, 1, 0), change("last", none, 0, 1)))))
        .groupBy("application_id", "time").agg(*[F.sum(c).alias(c) for c in ("executors", "started", "ended")])
        .withColumn("moment", F.col("executors") * _micros("time"))
    )
    # At one instant, a wait's end comes before the changes and its start after them.
    mark = lambda time, order: F.struct(F.col(time).alias("time"), F.struct(F.lit(order).alias("order"), F.col("job_run_id").alias("run")).alias("place"))
    marks = waits.select("application_id", F.inline(F.array(mark("end", 0), mark("start", 2))))
    rows = changes.withColumn("place", F.struct(F.lit(1).alias("order"), F.lit("").alias("run"))).unionByName(marks, allowMissingColumns=True)
    rows = distinct_in_order(rows, application, "time", "place", copies=False)
    for column in ("executors", "moment", "started", "ended"):
        rows = running_agg(rows, application, "time", "place", column, f"all_{column}")
    used = F.col("all_executors") * _micros("time") - F.col("all_moment")
    at = lambda order, value: F.max(F.when(F.col("place.order") == order, value))
    return rows.where("place.order != 1").groupBy("application_id", F.col("place.run").alias("job_run_id")).agg(
        (at(0, used) - at(2, used)).alias("used"), (at(0, F.col("all_started")) - at(2, F.col("all_ended"))).alias("runs")
    )


def _runs_pausing(waits: DataFrame, lives: DataFrame) -> DataFrame:
    """Per wait, the runs that had executors before and after it, but none during it."""
    gaps = gaps_between(merge_intervals(lives, RUN_KEYS, "start", "stop"), RUN_KEYS, "start", "stop")
    days = F.explode(F.sequence(F.to_date("gap_start"), F.to_date("gap_end"))).alias("day")
    gaps = gaps.select("application_id", F.col("job_run_id").alias("pausing"), "gap_start", "gap_end", days)
    met = waits.withColumn("day", F.to_date("start")).join(gaps, ["application_id", "day"])
    inside = (F.col("gap_start") <= F.col("start")) & (F.col("gap_end") >= F.col("end"))
    return met.where(inside).groupBy(*RUN_KEYS).agg(F.count("*").alias("pausing"))


def queue_contention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run that started, how long it waited and what capacity other runs of its
    application used in that time."""
    ensure_checkpoint_dir(spark)
    started = read_table(spark, data_dir, "run_polls").where("state = 'RUNNING'").groupBy("job_run_id").agg(F.min("observed_at").alias("end"))
    runs = distinct_runs(read_table(spark, data_dir, "job_runs"), "application_id", "submitted_at").join(started, "job_run_id")
    runs = runs.select(*RUN_KEYS, F.col("submitted_at").alias("start"), "end").checkpoint()
    waits = runs.where(F.col("end") > F.col("start"))
    forever = ntz("9999-01-01 00:00:00")
    lives = (
        _lifetimes(read_table(spark, data_dir, "executor_events")).withColumn("stop", F.coalesce("stop", forever))
        .where(F.col("stop") > F.col("start")).checkpoint()
    )
    own = lives.withColumnsRenamed({"start": "from", "stop": "to"}).join(waits, list(RUN_KEYS)).where(
        (F.col("from") < F.col("end")) & (F.col("to") > F.col("start"))
    )
    shared = _micros(F.least("to", "end")) - _micros(F.greatest("from", "start"))
    own = own.groupBy(*RUN_KEYS).agg(F.sum(F.col("executors") * shared).alias("own_used"), F.lit(1).alias("own_run"))
    # A run that pauses for its own whole wait is neither among the others.
    found = _use_during(waits, lives).join(_runs_pausing(waits, lives), list(RUN_KEYS), "left").join(own, list(RUN_KEYS), "left")
    zero = lambda c: F.coalesce(c, F.lit(0))
    return runs.join(found, list(RUN_KEYS), "left").select(
        "job_run_id", "application_id", F.greatest(seconds_between("start", "end"), F.lit(0.0)).alias("wait_s"),
        (zero("runs") - zero("pausing") - zero("own_run")).cast("long").alias("other_runs"),
        ((zero("used") - zero("own_used")).cast("double") / 3.6e9).alias("other_executor_hours"),
    )
