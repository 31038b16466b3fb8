"""Group embeddings that point almost the same way, and keep one of each group.

Spherical k-means on a sample gives the centres of cells.  Each vector belongs
to the cell of its nearest centre and is compared, by blocked matrix products
in double precision, with all others of that cell.  A pair may straddle two
cells, so a vector also visits every cell whose centre is nearly as near as its
own.

How near: for vectors with cosine ``min_cosine`` the gap between two centres
differs by at most ``distance * gap between the centres``.  Vectors visit all
cells within that bound, so no pair is missed.  For a random direction of their
difference the gap spreads as the bound over the root of the dimension; with
``spreads`` given, only cells within so many spreads are visited.  That is
faster but loses pairs, many of them where vectors vary along few directions,
as those of language models do.

A large cell is split in blocks, and every two blocks meet in a task of their
own.  The number of cells is bounded: beyond it, cells grow instead.  Tasks return sums and a spanning forest, never all pairs.  Equal vectors
are compared once, and vectors of each length among themselves.

Rows: vectors that are null, zero, or that hold null or non-finite numbers link
with nothing, as do rows without an id.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.components import components
from runlens.llm.storage import stored


_WITHIN = 2  # the side of rows that meet their own block
_PRODUCTS = 1 << 22  # cosines that are held at a time


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Unit vectors as rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_kmeans(rows: np.ndarray, cells: int, rounds: int = 8, seed: int = 0) -> np.ndarray:
    """Centres of unit length; ``rows`` are unit vectors."""
    centres = rows[np.random.default_rng(seed).choice(len(rows), min(cells, len(rows)), replace=False)]
    for _ in range(rounds):
        nearest = np.concatenate([(rows[i : i + 4096] @ centres.T).argmax(axis=1) for i in range(0, len(rows), 4096)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return centres


def _visits(centres: np.ndarray, min_cosine: float, spreads: float | None):
    """Adds the cell of every vector and the cells that it visits as a guest."""
    size = centres.shape[1]
    reach = math.sqrt(2 - 2 * min_cosine) * (1.0 if spreads is None else min(1.0, spreads / math.sqrt(size)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                near = _matrix(batch.column("vector"), size) @ centres.T
                home = near.argmax(axis=1)
                gaps = near[np.arange(len(home)), home][:, None] - near
                apart = np.sqrt(np.maximum(2 - 2 * centres[home] @ centres.T, 0))
                visited = (gaps <= reach * apart + 1e-9) & (np.arange(len(centres)) < home[:, None])
                ends = np.r_[0, np.cumsum(visited.sum(axis=1))]
                cells = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.nonzero(visited)[1], pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(home, pa.int32()), cells], [*batch.schema.names, "home", "visited"]
                )

    return run


def _join_groups(group: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Groups after row ``left[k]`` joined row ``right[k]`` for each k; a group
    is named by its first row."""
    while True:
        a, b = group[left], group[right]
        if (a == b).all():
            return group
        group = group.copy()
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while (group[group] != group).any():
            group = group[group]


def _compare(size: int, min_cosine: float):
    """Links and a spanning forest of one pair of blocks.  Products are held
    for a strip of rows at a time."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, copies = table["id"], table["copies"].to_numpy()
        side, rows = table["side"].to_numpy(), _matrix(table["vector"], size)
        within = side[0] == _WITHIN
        first = np.arange(len(rows)) if within else np.flatnonzero(side == 0)
        second = first if within else np.flatnonzero(side != 0)
        others, others_copies = rows[second].T, copies[second]
        links, group = np.zeros(len(rows), np.int64), np.arange(len(rows))
        strip = max(1, _PRODUCTS // max(1, second.size))
        for at in range(0, first.size, strip):
            own = first[at : at + strip]
            linked = rows[own] @ others >= min_cosine
            if within:
                linked[np.arange(own.size), own] = False
            some = linked.any(axis=1)
            own, linked = own[some], linked[some]
            links[own] += linked @ others_copies
            if not within:
                links[second] += copies[own] @ linked
            i, j = np.nonzero(linked & (group[own][:, None] != group[second]))
            group = _join_groups(group, own[i], second[j])
        some = np.flatnonzero(links)
        return pa.table({
            "id": ids.take(pa.array(some)), "links": pa.array(links[some], pa.int64()),
            "root": ids.take(pa.array(group[some])),
        })

    return run


def _block_rows(total: int, size: int) -> int:
    """Rows of a block: a twelfth of all, so that copies stay few, as long as
    a block takes at most 64 MB and a pair of blocks about a minute."""
    return max(min(max(4096, total // 12), 1 << 16, (64 << 20) // (8 * size)), 1)


def _links_of_length(
    distinct: DataFrame, size: int, total: int, min_cosine: float, spreads: float | None, block: int | None, most_cells: int
) -> DataFrame:
    """``id``, ``links`` and ``root`` from every two blocks of the ``total`` vectors of one length."""
    id_type, vector_type = (distinct.schema[c].dataType.simpleString() for c in ("id", "vector"))
    vectors = distinct.where(F.size("vector") == size)
    block = block or _block_rows(total, size)
    cells = min(most_cells, math.ceil(min(math.sqrt(total), total / block)))  # smaller cells would only be visited more
    share = min(1.0, 32 * cells / total)
    sample = vectors.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) <= share * (1 << 30)).select("vector").toArrow()
    centres = spherical_kmeans(_matrix(sample["vector"], size), cells)

    placed = stored(
        vectors.mapInArrow(
            _visits(centres, min_cosine, spreads),
            f"vector {vector_type}, id {id_type}, copies long, home int, visited array<int>",
        ),
        "vector-cells",
    )
    here = lambda cell, guest: F.struct(cell.alias("cell"), F.lit(guest).alias("guest"))
    stays = F.concat(F.array(here(F.col("home"), False)), F.transform("visited", lambda c: here(c, True)))
    dealt = placed.withColumn("stay", F.explode(stays)).select("id", "copies", "vector", "stay.*")
    parts = dealt.groupBy("cell").agg(
        F.ceil(F.count_if(~F.col("guest")) / block).cast("int").alias("homes"),
        F.ceil(F.count_if("guest") / block).cast("int").alias("guests"),
    )
    own = F.pmod(F.xxhash64("id"), F.greatest(F.when(F.col("guest"), F.col("guests")).otherwise(F.col("homes")), F.lit(1))).cast("int")
    one = lambda i, j, side: F.struct(i.alias("i"), j.alias("j"), side.alias("side"))
    upto = lambda n: F.filter(F.sequence(F.lit(0), F.greatest(n, F.lit(1)) - 1), lambda k: k < n)
    as_home = F.concat(
        F.transform(upto(F.col("homes")), lambda k: one(F.least("own", k), F.greatest("own", k), F.when(F.col("own") == k, _WITHIN).otherwise((F.col("own") > k).cast("int")))),
        F.transform(upto(F.col("guests")), lambda k: one(F.col("own"), F.col("homes") + k, F.lit(0))),
    )
    as_guest = F.transform(upto(F.col("homes")), lambda k: one(k, F.col("homes") + F.col("own"), F.lit(1)))
    return stored(
        dealt.join(F.broadcast(parts), "cell")  # a row per cell
        .withColumn("own", own)
        .withColumn("meet", F.explode(F.when(F.col("guest"), as_guest).otherwise(as_home)))
        .select("cell", "meet.*", "id", "copies", "vector")
        .groupBy("cell", "i", "j")
        .applyInArrow(_compare(size, min_cosine), f"id {id_type}, links long, root {id_type}"),
        "vector-links",
    )


def link_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", min_cosine: float = 0.95,
    spreads: float | None = None, block: int | None = None, most_cells: int = 1024,
) -> DataFrame:
    """``id``, ``n_links``, ``component`` and ``kept`` of every row.

    ``kept`` is true for the smallest id of each group.  ``block`` is the
    number of vectors that a task compares with as many others; by default it
    follows from the number of vectors.  There are at most ``most_cells``
    centres, learnt from about 32 vectors each, however many vectors there are.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    distinct = stored(
        usable.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-vectors"
    )
    lengths = distinct.groupBy(F.size("vector").alias("size")).count().orderBy("size").collect()  # a row per length
    found = distinct.select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("root")).limit(0)
    for r in lengths:
        if r["count"] > 1:
            found = found.unionByName(_links_of_length(distinct, r["size"], r["count"], min_cosine, spreads, block, most_cells))

    groups = components(found.where("id != root").select("id", "root"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    verdicts = (
        distinct.join(links, "id", "left")
        .join(groups, F.col("id") == F.col("node"), "left")
        .select(
            F.col("vector").alias("_vector"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component"),
        )
    )
    match = (F.col("vector") == F.col("_vector")) & F.col("id").isNotNull()
    return rows.join(verdicts, match, "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component"),
    ).withColumn("kept", F.coalesce(F.col("id") == F.col("component"), F.lit(True)))
