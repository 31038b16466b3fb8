"""Exact order statistics per group in bounded memory.

An exact median with Spark's ``percentile`` keeps every distinct value of a
group in one buffer, which fails for a group with tens of millions of
values.  Here equal values are counted first.  A quantile sketch
(``percentile_approx``) then cuts each group into slots: every twentieth of
the group, with a narrow one around the wanted quantile, and one for each cut
itself.  The slots' exact sizes tell which slot holds a wanted rank, and only
that slot's distinct values are gathered, about ``8 n / accuracy`` of them.
Any rank is found exactly; one far from ``quantile`` only gathers more.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantile: float,
    ranks: Mapping[str, Callable[[Column], Column]],
    accuracy: int = 10_000,
) -> DataFrame:
    """Per group of ``keys``: ``n`` (non-null values) and, for each name in
    ``ranks``, the value at the 1-based rank that ``ranks[name](n)`` gives.

    Ranks near ``quantile * n`` (for instance the two middle ranks of a
    median) are the cheapest.
    """
    keys = list(keys)
    vals = df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    kind = vals.schema["_v"].dataType
    delta = 4.0 / accuracy
    cuts = sorted({i / 20 for i in range(1, 20)} | {max(0.0, quantile - delta), min(1.0, quantile + delta)})
    groups = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("_v", cuts, accuracy).alias("_cuts")
    )
    for name, rank in ranks.items():
        groups = groups.withColumn(f"_k_{name}", rank(F.col("n")).cast("long"))
    group = [*keys, "n", *[f"_k_{name}" for name in ranks]]

    below = F.size(F.filter("_cuts", lambda c: c < F.col("_v")))
    up_to = F.size(F.filter("_cuts", lambda c: c <= F.col("_v")))
    counted = vals.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_n"))
    slotted = counted.join(groups, keys).select(*group, "_v", "_n", (below + up_to).alias("_slot"))

    earlier = Window.partitionBy(*keys).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slotted.groupBy(*group, "_slot").agg(F.sum("_n").alias("_size"))
    slots = slots.withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
    holds_a_rank = F.lit(False)
    for name in ranks:
        k = F.col(f"_k_{name}")
        holds_a_rank = holds_a_rank | ((k > F.col("_before")) & (k <= F.col("_before") + F.col("_size")))
    wanted = slots.where(holds_a_rank).select(*keys, "_slot", "_before")

    gathered = slotted.join(wanted, [*keys, "_slot"]).groupBy(*group, "_slot", "_before").agg(
        F.array_sort(F.collect_list(F.struct("_v", "_n"))).alias("_values")
    )

    def value_at(rank: Column) -> Column:
        """Walk the sorted values until ``rank`` is used up; null if it lies in another slot."""
        start = F.struct((rank - F.col("_before")).alias("left"), F.lit(None).cast(kind).alias("v"))
        return F.aggregate(
            "_values",
            start,
            lambda at, x: F.when(
                at["left"] > 0, F.struct((at["left"] - x["_n"]).alias("left"), x["_v"].alias("v"))
            ).otherwise(at),
            lambda at: F.when(at["left"] <= 0, at["v"]),
        )

    found = gathered.select(*keys, "n", *[value_at(F.col(f"_k_{name}")).alias(name) for name in ranks])
    return found.groupBy(*keys, "n").agg(*[F.max(name).alias(name) for name in ranks])


def exact_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Per group: ``n`` and the exact median (mean of the two middle values for an even count)."""
    mids = values_at_ranks(
        df,
        keys,
        value,
        0.5,
        {"_m1": lambda n: F.floor((n + 1) / 2), "_m2": lambda n: F.floor(n / 2) + 1},
    )
    return mids.select(*keys, "n", ((F.col("_m1") + F.col("_m2")) / F.lit(2.0)).alias(name))


def lower_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Per group: ``n`` and the lower middle value (the middle one for an odd count)."""
    mids = values_at_ranks(df, keys, value, 0.5, {name: lambda n: F.floor((n + 1) / 2)})
    return mids.select(*keys, "n", name)
