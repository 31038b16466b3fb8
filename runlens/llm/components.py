"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.storage import stored


def _toward_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """Point every neighbour of a node to the least node around it.

    Only minima are gathered per node, so a node with very many links is one
    row after the partial aggregation.
    """
    if both_ways:
        links = links.union(links.select("b", "a"))
        least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        moved = links.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(least)
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every node with a link.

    ``links`` has two columns.  Alternates between pointing larger and smaller
    neighbours to the least one around, until nothing moves; the number of
    rounds grows with the logarithm of the graph.
    """
    a, b = links.columns
    now = stored(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct(), "links"
    )
    mark = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()
        if state == mark or not state[0]:
            break
        mark = state
        now = stored(_toward_least(_toward_least(now, True), False), "links")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct()
    )
