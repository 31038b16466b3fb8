"""Find the linked members of groups of any size, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.llm.components import components
from runlens.llm.storage import stored

WITHIN = 2  # the side of rows that are compared with all of their tile


def _block(member: str, blocks: Column) -> Column:
    return F.pmod(F.xxhash64(member), blocks).cast("int")


def _upto(n: Column) -> Column:
    return F.sequence(F.lit(0), n - 1)


def _meet_first_block(members: DataFrame, block: int) -> DataFrame:
    """One task for each block, which the first block of its group visits."""
    task = lambda k: F.struct(
        F.xxhash64("key", k).alias("tile"), F.when(F.col("_own") == k, WITHIN).otherwise(0).alias("side")
    )
    own = F.array(task(F.col("_own")))
    return (
        members.withColumn("_blocks", F.ceil(F.col("size") / block).cast("int"))
        .withColumn("_own", _block("id", F.col("_blocks")))
        .select("id", F.explode(F.when(F.col("_own") == 0, F.transform(_upto(F.col("_blocks")), task)).otherwise(own)).alias("t"))
        .select("id", "t.*")
    )


def _meet_outsiders(members: DataFrame, block: int) -> DataFrame:
    """Tasks in which all members of a group meet those outside its main part.

    ``in_main`` and ``size`` count the members of that part and of the group.
    """
    task = lambda kind, i, j, side: F.struct(F.xxhash64("key", F.lit(kind), i, j).alias("tile"), side.alias("side"))
    is_main, own = F.col("root") == F.col("main"), F.col("_own")
    among = F.transform(
        _upto(F.col("_outer")),
        lambda k: task("outer", F.least(own, k), F.greatest(own, k), F.when(own == k, WITHIN).otherwise((own > k).cast("int"))),
    )
    to_main = F.transform(_upto(F.col("_inner")), lambda k: task("main", own, k, F.lit(1)))
    to_outer = F.transform(_upto(F.col("_outer")), lambda k: task("main", k, own, F.lit(0)))
    return (
        members.withColumn("_inner", F.ceil(F.col("in_main") / block).cast("int"))
        .withColumn("_outer", F.ceil((F.col("size") - F.col("in_main")) / block).cast("int"))
        .withColumn("_own", _block("id", F.when(is_main, F.col("_inner")).otherwise(F.col("_outer"))))
        .select("id", F.explode(F.when(is_main, to_outer).otherwise(F.concat(among, to_main))).alias("t"))
        .select("id", "t.*")
    )


def connect(members: DataFrame, sizes: DataFrame, find: Callable[[DataFrame], DataFrame], block: int) -> DataFrame:
    """Components of ids that ``find`` links within groups.

    ``members`` holds ``key`` and ``id``, and ``sizes`` the ``size`` of each
    ``key``.  ``find`` gets rows of ``id``, ``tile`` and ``side`` and returns
    links within tiles: rows of different sides are to be compared, and rows
    whose side is ``WITHIN`` with all.

    First each block meets the first block of its group, which joins most of a
    group of near copies at a cost that grows with its size.  Then only members
    outside the largest part so found meet all others, so no pair is missed.
    """
    found = components(find(_meet_first_block(members.join(sizes, "key"), block)))
    large = stored(sizes.where(F.col("size") > block).select("key"), "large-groups")
    if large.isEmpty():
        return found
    placed = stored(
        members.join(large, "key").join(found, F.col("id") == F.col("node"), "left")
        .select("key", "id", F.coalesce("component", "id").alias("root")),
        "members-of-large-groups",
    )
    split = stored(
        placed.groupBy("key", "root").agg(F.count("*").alias("n"))
        .groupBy("key").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.max("n").alias("in_main"), F.sum("n").alias("size"))
        .where("in_main < size"),
        "split-groups",
    )
    if split.isEmpty():
        return found
    return components(found.union(find(_meet_outsiders(placed.join(split, "key"), block))))


def by_tile(rows: DataFrame) -> DataFrame:
    """Bring the rows of each tile together, one tile after the other."""
    return rows.repartition("tile").sortWithinPartitions("tile")


def whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole tiles from rows ordered by tile, with each tile's start
    and the end of the last."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        last = batch.column("tile")[-1]
        if held[0].column("tile")[0] == last:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        tiles = table["tile"].to_numpy()
        cut = int(np.searchsorted(tiles, last.as_py()))
        yield table.slice(0, cut), _starts(tiles[:cut])
        held = table.slice(cut).to_batches()
    if held:
        table = pa.Table.from_batches(held).combine_chunks()
        yield table, _starts(table["tile"].to_numpy())


def _starts(tiles: np.ndarray) -> np.ndarray:
    return np.r_[0, np.flatnonzero(np.diff(tiles)) + 1, tiles.size]


class Groups:
    """Groups that grow together as members turn out to be linked."""

    def __init__(self) -> None:
        self._above: dict[int, int] = {}

    def root(self, x: int) -> int:
        above = self._above
        while (up := above.setdefault(x, x)) != x:
            above[x] = x = above[up]
        return x

    def link(self, a: int, b: int) -> None:
        a, b = self.root(a), self.root(b)
        self._above[max(a, b)] = min(a, b)

    def join(self, roots: np.ndarray, i: int, partners: np.ndarray) -> None:
        """Link row ``i`` with other rows; ``roots`` holds the root of each row."""
        for j in partners[roots[partners] != roots[i]]:
            low, high = sorted((int(roots[i]), int(roots[j])))
            if low != high:
                self.link(low, high)
                roots[roots == high] = low

    def links(self) -> pa.RecordBatch:
        """One link for each member to the root of its group."""
        pairs = [(x, r) for x in self._above if (r := self.root(x)) != x]
        return pa.RecordBatch.from_arrays(
            [pa.array([x for x, _ in pairs], pa.int64()), pa.array([r for _, r in pairs], pa.int64())], ["a", "b"]
        )
