"""Time arithmetic on ``timestamp_ntz`` columns, free of session time zones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds as a double (null if either is null)."""
    micros = F.timestamp_diff("MICROSECOND", col_of(start), col_of(end))
    return micros.cast("double") / F.lit(1_000_000.0)


def hours(n: Column | str | int) -> Column:
    """A day-time interval of ``n`` hours."""
    v = F.lit(n) if isinstance(n, int) else col_of(n)
    return F.make_dt_interval(F.lit(0), v.cast("int"))


def ntz(value: "str | dt.datetime") -> Column:
    """A ``timestamp_ntz`` literal from ``yyyy-MM-dd HH:mm:ss`` text or a naive datetime.

    Built from text, so no session or machine time zone can shift it.
    """
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp_ntz(F.lit(value))


def as_utc_instant(c: Column | str) -> Column:
    """A ``timestamp_ntz`` read as UTC wall time, as a ``timestamp`` instant.

    Streaming watermarks need ``timestamp``; this conversion is exact and
    monotone whatever the session time zone is.
    """
    micros = F.timestamp_diff("MICROSECOND", ntz("1970-01-01 00:00:00"), col_of(c))
    return F.timestamp_micros(micros)
