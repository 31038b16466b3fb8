"""Scheduled time slices: the rows one scheduled run should process.

A run scheduled at ``t`` with ``offset_hour`` h covers the half-open range
``[t - h hours, t)``, so adjacent slices never overlap and a rerun of a
slice reads exactly the same rows.  The timestamp column is compared as it
is stored (no cast), so both bounds reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.timecols import ntz


def parse_schedule_time(schedule_time: str | dt.datetime) -> dt.datetime:
    if isinstance(schedule_time, dt.datetime):
        return schedule_time
    return dt.datetime.strptime(str(schedule_time).strip(), "%Y-%m-%d %H:%M:%S")


def validate_slice(schedule_time: str | dt.datetime, offset_hour: int) -> tuple[dt.datetime, int]:
    """Check the schedule parameters before anything is read."""
    t = parse_schedule_time(schedule_time)
    if offset_hour is None or int(offset_hour) != offset_hour:
        raise ValueError("offset_hour must be an integer")
    if offset_hour < 0:
        raise ValueError("offset_hour must not be negative")
    return t, int(offset_hour)


def time_slice(df: DataFrame, ts_col: str, schedule_time: str | dt.datetime, offset_hour: int) -> DataFrame:
    """Rows with ``ts_col`` in ``[schedule_time - offset_hour hours, schedule_time)``.

    Null timestamps are dropped, an offset of 0 selects nothing and a
    negative offset raises.
    """
    t, h = validate_slice(schedule_time, offset_hour)
    lo, hi = t - dt.timedelta(hours=h), t
    return df.where((F.col(ts_col) >= ntz(lo)) & (F.col(ts_col) < ntz(hi)))


def grid_slices(ts: Column, first: dt.datetime, step_hours: int, count: int, offset_hour: int) -> Column:
    """Schedule times of a regular grid whose slices contain ``ts``.

    The grid is ``first + k * step`` for ``k`` in ``[0, count)``; a row
    belongs to every ``t`` with ``t - offset <= ts < t``.  Returns an array of
    timestamps, so one pass assigns every row to its slices (exactly one when
    the offset equals the step).
    """
    step_us = step_hours * 3_600_000_000
    off_us = offset_hour * 3_600_000_000
    first_lit = ntz(first)
    rel = F.timestamp_diff("MICROSECOND", first_lit, ts)
    k_lo = F.floor(rel / F.lit(step_us)) + 1
    k_hi = F.floor((rel + F.lit(off_us)) / F.lit(step_us))
    lo = F.greatest(k_lo, F.lit(0)).cast("int")
    hi = F.least(k_hi, F.lit(count - 1)).cast("int")
    ks = F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))
    return F.transform(ks, lambda k: F.timestamp_add("HOUR", k * F.lit(step_hours), first_lit))
