"""Interval operators: merging covered periods and peak concurrency."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.operators.sequences import distinct_in_order, running_agg, with_previous


def merge_intervals(
    df: DataFrame, keys: Sequence[str], start: str = "start", end: str = "end", unit: str = "day"
) -> DataFrame:
    """Merge each key's intervals; overlapping or touching ones join.

    Returns ``keys, start, end`` with one row per merged interval.  The
    running maximum of earlier ends decides where a new interval begins; it
    is computed with the bucketed running aggregate, so a key with very many
    intervals is still spread over tasks.
    """
    keys = list(keys)
    iv = (
        df.select(*keys, F.col(start).alias("_s"), F.col(end).alias("_e"))
        .where(F.col("_s").isNotNull() & F.col("_e").isNotNull())
        .withColumn("_id", F.struct("_s", "_e"))
    )
    ordered = distinct_in_order(iv, keys, "_s", "_id", unit)
    reach = running_agg(ordered, keys, "_s", "_id", "_e", "_reach", how="max", inclusive=False)
    flagged = reach.withColumn(
        "_new", F.when(F.col("_reach").isNull() | (F.col("_s") > F.col("_reach")), 1).otherwise(0)
    )
    grouped = running_agg(flagged.drop("_reach"), keys, "_s", "_id", "_new", "_grp", how="sum")
    return grouped.groupBy(*keys, "_grp").agg(
        F.min("_s").alias(start), F.max("_e").alias(end)
    ).drop("_grp")


def gaps_between(
    merged: DataFrame, keys: Sequence[str], start: str = "start", end: str = "end"
) -> DataFrame:
    """Gaps between consecutive merged intervals: ``keys, gap_start, gap_end``."""
    prev = with_previous(merged, keys, start, end, carry=[end], copies=False)
    return prev.where(F.col(f"prev_{end}").isNotNull()).select(
        *keys, F.col(f"prev_{end}").alias("gap_start"), F.col(start).alias("gap_end")
    )


def peak_overlap_per_day(
    intervals: DataFrame,
    keys: Sequence[str],
    id_col: str,
    start: str = "start",
    end: str = "end",
) -> DataFrame:
    """Per key and calendar day touched: the greatest number of closed
    intervals sharing an instant of that day.

    ``id_col`` identifies an interval within its key.  Each interval is clipped to every day it touches; the sweep over its +1/-1
    events (starts before ends at the same instant, so touching ends count as
    overlapping) is a bucketed running sum, and the peak is its maximum.
    """
    keys = list(keys)
    days = intervals.select(
        *keys,
        id_col,
        start,
        end,
        F.explode(F.sequence(F.to_date(start), F.to_date(end))).alias("day"),
    )
    day_start = F.to_timestamp_ntz(F.col("day").cast("string"))
    clipped = days.select(
        *keys,
        "day",
        F.greatest(F.col(start), day_start).alias("_cs"),
        F.least(F.col(end), day_start + F.expr("INTERVAL 1 DAY")).alias("_ce"),
        F.col(id_col).alias("_iv"),
    )
    events = clipped.select(
        *keys,
        "day",
        F.explode(
            F.array(
                F.struct(F.col("_cs").alias("t"), F.lit(1).alias("delta"), F.col("_iv").alias("iv")),
                F.struct(F.col("_ce").alias("t"), F.lit(-1).alias("delta"), F.col("_iv").alias("iv")),
            )
        ).alias("_ev"),
    ).select(
        *keys,
        "day",
        F.col("_ev.t").alias("_t"),
        F.col("_ev.delta").alias("_delta"),
        F.struct((-F.col("_ev.delta")).alias("o"), F.col("_ev.iv").alias("iv")).alias("_tb"),
    )
    group = [*keys, "day"]
    ordered = distinct_in_order(events, group, "_t", "_tb", unit="hour", copies=False)
    swept = running_agg(ordered, group, "_t", "_tb", "_delta", "_open", how="sum")
    return swept.groupBy(*group).agg(F.max("_open").cast("long").alias("peak"))
