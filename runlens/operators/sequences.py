"""Ordered per-key sequences that stay parallel when one key is huge.

A plain ``Window.partitionBy(run)`` puts every row of a run in one task.  In
the poll log one long-running streaming run holds a large share of all rows,
so the sequence operators here split each key by a time bucket:

1. rows are windowed per ``(key, bucket)``, which spreads a hot key over as
   many tasks as it has buckets;
2. each bucket's last row is found with a partial aggregate (tiny output);
3. a window over those bucket summaries (one row per key and bucket) hands
   each bucket the last row of the bucket before it;
4. the first row of each bucket takes its predecessor from there.

Keys and bucket travel as one struct column.  Structs with equal or null
fields are equal, so null is a key too, and every window, aggregate and join
on that column uses the same partitioning: the rows are shuffled once.

The result equals an unsplit window ordered by ``(ts, tiebreak)``.  Exact
copies (rows sharing the tie-break id) are removed first with a partially
aggregated de-duplication, so a huge group of copies is collapsed per task
before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

BUCKET = "_bucket"


def time_bucket(keys: Sequence[str], ts: str, unit: str = "day") -> Column:
    """The bucket a row falls in: its keys and its timestamp truncated to ``unit``."""
    named = [F.col(k).alias(f"key{i}") for i, k in enumerate(keys)]
    return F.struct(*named, F.date_trunc(unit, F.col(ts)).alias("time"))


def _buckets_of_a_key(keys: Sequence[str]) -> WindowSpec:
    """One key's buckets in order of time."""
    return Window.partitionBy(*[F.col(f"{BUCKET}.key{i}") for i in range(len(keys))]).orderBy(f"{BUCKET}.time")


def distinct_in_order(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tiebreak: str,
    unit: str = "day",
    copies: bool = True,
) -> DataFrame:
    """Add the ``_bucket`` column; with ``copies``, first drop exact copies
    (rows sharing key, ``ts`` and the ``tiebreak`` id).

    Copies are dropped by an aggregate whose map-side partial step collapses
    them before any shuffle, so even a group of copies holding a large share
    of all rows never lands whole in one task.  Pass ``copies=False`` when
    the rows are known to be distinct.
    """
    if copies:
        df = df.dropDuplicates([*keys, ts, tiebreak])
    return df.withColumn(BUCKET, time_bucket(keys, ts, unit))


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tiebreak: str,
    carry: Sequence[str] = (),
    unit: str = "day",
    copies: bool = True,
) -> DataFrame:
    """Add ``prev_<c>`` for ``ts``, ``tiebreak`` and every ``carry`` column:
    the value on the previous distinct row of the same key, ordered by
    ``(ts, tiebreak)``; null on a key's first row.

    The output keeps ``_bucket`` (by day of ``ts`` unless told otherwise) so callers can
    continue with bucketed windows such as :func:`running_sum`.
    """
    keys = list(keys)
    cols = list(dict.fromkeys([ts, tiebreak, *carry]))
    rows = distinct_in_order(df, keys, ts, tiebreak, unit, copies)
    w = Window.partitionBy(BUCKET).orderBy(ts, tiebreak)
    for c in cols:
        rows = rows.withColumn(f"_lag_{c}", F.lag(F.col(c)).over(w))

    # The windowed rows are already partitioned by bucket, so neither the
    # per-bucket summary nor the join back shuffles them again.
    last_in_bucket = rows.groupBy(BUCKET).agg(
        F.max_by(F.struct(*cols), F.struct(ts, tiebreak)).alias("_last")
    )
    before = last_in_bucket.select(BUCKET, F.lag("_last").over(_buckets_of_a_key(keys)).alias("_before"))
    joined = rows.join(before, BUCKET, "left")
    first_in_bucket = F.col(f"_lag_{tiebreak}").isNull()
    for c in cols:
        joined = joined.withColumn(
            f"prev_{c}",
            F.when(first_in_bucket, F.col(f"_before.{c}")).otherwise(F.col(f"_lag_{c}")),
        )
    return joined.drop("_before", *[f"_lag_{c}" for c in cols])


def running_agg(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tiebreak: str,
    value: str,
    out: str,
    how: str = "sum",
    inclusive: bool = True,
) -> DataFrame:
    """Add ``out``: the running ``sum`` or ``max`` of ``value`` per key in
    ``(ts, tiebreak)`` order, over the rows before the current one and, when
    ``inclusive``, the current row too.  ``df`` must carry ``_bucket`` (from
    :func:`with_previous` or :func:`distinct_in_order`) and no exact copies.

    Within-bucket values come from a bucketed window; each bucket's offset
    combines all earlier buckets of the key, from a window over one row per
    bucket.  With nothing before a row the sum is 0 and the max is null.
    """
    if how not in ("sum", "max"):
        raise ValueError(f"unsupported running aggregate {how!r}")
    agg = F.sum if how == "sum" else F.max
    keys = list(keys)
    upper = Window.currentRow if inclusive else -1
    w = Window.partitionBy(BUCKET).orderBy(ts, tiebreak).rowsBetween(
        Window.unboundedPreceding, upper
    )
    inner = df.withColumn("_inner", agg(F.col(value)).over(w))
    totals = inner.groupBy(BUCKET).agg(agg(F.col(value)).alias("_total"))
    earlier = _buckets_of_a_key(keys).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(BUCKET, agg("_total").over(earlier).alias("_offset"))
    joined = inner.join(offsets, BUCKET, "left")
    if how == "sum":
        combined = F.coalesce(F.col("_inner"), F.lit(0)) + F.coalesce(F.col("_offset"), F.lit(0))
    else:
        combined = F.greatest(F.col("_inner"), F.col("_offset"))
    return joined.withColumn(out, combined).drop("_inner", "_offset")
