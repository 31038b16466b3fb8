"""As-of join of two logs: what the second one last said when each event happened."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.operators.sequences import distinct_in_order, running_agg


def last_before(
    events: DataFrame, log: DataFrame, keys: Sequence[str], event_time: str, event_id: str,
    log_time: str, log_id: str, carry: Sequence[str], out: str = "last", unit: str = "day",
) -> DataFrame:
    """``events`` with a struct ``out`` of ``log_time``, ``log_id`` and ``carry``
    from the latest row of ``log``, by ``log_time`` and then ``log_id``, that has the
    same ``keys`` and isn't later than the event; null if there is none.

    Repeated rows of either side count once; ids tell rows apart.  Both logs are
    put in one order and the latest entry is carried along as a running maximum.
    That maximum is taken per key and ``unit`` of time, so a key with very many
    rows is spread over tasks, and no pairs are formed.
    """
    # Within an instant, log rows come before events.
    place = lambda side, number: F.struct(F.lit(side).alias("side"), F.col(number).cast("string").alias("id")).alias("_place")
    said, event = F.struct(log_time, log_id, *carry), F.struct(*events.columns)
    both = log.select(*keys, F.col(log_time).alias("_time"), place(0, log_id), said.alias("_said"), F.lit(None).alias("_event")).unionByName(
        events.select(*keys, F.col(event_time).alias("_time"), place(1, event_id), F.lit(None).alias("_said"), event.alias("_event"))
    )
    ordered = distinct_in_order(both, keys, "_time", "_place", unit)
    carried = running_agg(ordered, keys, "_time", "_place", "_said", out, how="max")
    return carried.where(F.col("_event").isNotNull()).select("_event.*", out)
