"""Find documents that share almost all of their shingles, runs of ``size`` words.

Two documents link when their shingle sets have a Jaccard similarity of at
least ``percent`` / 100.  The join is exact:

1. Texts with equal sets count once.
2. Linked sets must share one of their first shingles in any common order, so
   only texts that do are compared.  Shingles that are frequent in a sample
   come last in that order, which keeps groups of unrelated texts small.
3. Within such a group, a tree of count vectors finds possible partners.  The
   shingles are hashed into groups and counted, and the sum of the smaller counts
   bounds the overlap of two texts, or of a text and all below a node.  Long texts
   have more groups, or all would look alike, and meet only texts of like length.
4. Texts that this leaves connected are compared by their whole sets.

Tasks return spanning forests, never all pairs.  Large groups are split in
blocks; those that turn out linked early aren't compared any further.

Rows: letters A-Z count as lower-case.  A text of fewer words has one
shingle; a null or blank text has none and links with nothing, as does a row
without an id.  Rows of one id count as one document.  An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.blocks import WITHIN, Groups, by_tile, connect, whole_tiles
from runlens.llm.components import components
from runlens.llm.storage import free_name, stored
from runlens.llm.words import hash_words, split_words, window_hashes

_GROUPS = 64  # of texts with less than 512 shingles; twice as many for twice the length
_LEAF = 32


def shingles(text: str | None, size: int) -> np.ndarray:
    """Hashes of the distinct runs of ``size`` words, in order."""
    words = [w.lower() for w in split_words(text)]
    return np.unique(window_hashes(hash_words(words), min(size, len(words)))) if words else np.empty(0, np.uint64)


def _list(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    return pa.array(rows, pa.list_(kind))


def _all_shingles(size: int):
    """Replace ``text`` by its shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py(), size).view(np.int64) for t in batch.column("text")]
            kept = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in kept], _list(sets, pa.int64())], [*kept, "shingles"])

    return run


def _common_shingles(texts: DataFrame, size: int, sample: int, most: int = 1 << 18) -> np.ndarray:
    """Shingles that several of about ``sample`` texts hold; at most ``most``."""
    share = min(1.0, sample / max(1, texts.count()))
    rows = (
        texts.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) <= share * (1 << 30)).select("text")
        .mapInArrow(_all_shingles(size), "shingles array<long>")
        .select(F.explode("shingles").alias("shingle"))
        .groupBy("shingle").count().where("count >= 3")
        .orderBy(F.desc("count"), "shingle").limit(most)
    )
    return np.sort(rows.select("shingle").toArrow()["shingle"].to_numpy().view(np.uint64))


def _sketch(common: np.ndarray, size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, firsts, counts = [], [], [], []
            for text in batch.column("text"):
                own = shingles(text.as_py(), size)
                late = common[np.minimum(np.searchsorted(common, own), common.size - 1)] == own if common.size else np.zeros(own.size, bool)
                must_share = -(-percent * own.size // 100)
                keys.append(xxhash.xxh3_128_digest(own.tobytes()))
                sizes.append(own.size)
                firsts.append(np.r_[own[~late], own[late]][: own.size - must_share + 1].view(np.int64))
                width = _GROUPS << max(0, own.size.bit_length() - 9)
                counts.append(np.bincount((own % np.uint64(width)).astype(np.int64), minlength=width).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"), pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()),
                 _list(firsts, pa.int64()), _list(counts, pa.int32())],
                ["id", "text_key", "set_key", "n_shingles", "firsts", "counts"],
            )

    return run


def _same_width(counts: pa.ListArray) -> np.ndarray:
    """Count vectors as rows as long as the shortest; parts of longer ones add up."""
    lengths = counts.value_lengths().to_numpy()
    if (lengths == lengths[0]).all():
        return counts.flatten().to_numpy().reshape(len(counts), -1)
    return np.stack([c.values.to_numpy().reshape(-1, lengths.min()).sum(axis=0) for c in counts])


class CountTree:
    """Count vectors under leaves that know the largest count in each group."""

    def __init__(self, counts: np.ndarray, percent: int):
        self.counts, self.sizes, self.percent = counts, counts.sum(axis=1), percent
        self.order = np.lexsort((*counts.T[:2], self.sizes))
        starts = np.arange(0, len(counts), _LEAF)
        self.upper = np.maximum.reduceat(counts[self.order], starts, axis=0)
        self.least = self.sizes[self.order][starts]

    def _may_link(self, own: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        overlap = np.minimum(own, counts).sum(axis=1)
        return 100 * overlap >= self.percent * (own.sum() + sizes - overlap)

    def partners(self, i: int, among: np.ndarray) -> np.ndarray:
        """Members of the mask ``among`` that may link with member ``i``."""
        own = self.counts[i]
        if len(self.counts) > 2 * _LEAF:
            leaves = np.flatnonzero(self._may_link(own, self.upper, self.least))
            at = (leaves[:, None] * _LEAF + np.arange(_LEAF)).ravel()
            near = self.order[at[at < len(self.counts)]]
            near = near[among[near]]
        else:
            near = np.flatnonzero(among)
        return near[self._may_link(own, self.counts[near], self.sizes[near])]


def _may_link(percent: int):
    """A forest over the texts of each tile whose count vectors allow a link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = Groups()
        for table, starts in whole_tiles(batches):
            ids, sides = table["id"].to_numpy(), table["side"].to_numpy()
            counts = table["counts"].combine_chunks()
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                own, side = ids[a:b].tolist(), sides[a:b]
                roots = np.array([groups.root(x) for x in own])
                if (roots == roots[0]).all():
                    continue
                tree = CountTree(_same_width(counts.slice(a, b - a)), percent)
                for i in range(len(own)):
                    among = roots != roots[i]
                    if side[i] != WITHIN:
                        among &= side != side[i]
                    if among.any():
                        groups.join(roots, i, tree.partners(i, among))
        yield groups.links()

    return run


def overlaps(sets: list[np.ndarray], width: int = 4096, most: int = 1 << 20) -> np.ndarray:
    """Sizes of the intersections of different ordered sets of hashes.

    Takes the hashes range by range, about ``most`` at a time, so that memory
    doesn't grow with the length of the texts.
    """
    ranges = sum(map(len, sets)) // most + 1
    cuts = np.array([k * (2**64 // ranges) for k in range(1, ranges)], np.uint64)
    out = np.zeros((len(sets), len(sets)), np.float64)
    for part in zip(*[np.split(s, np.searchsorted(s, cuts)) for s in sets], strict=True):
        _add_overlaps(out, part, width)
    return out


def _add_overlaps(out: np.ndarray, sets: tuple[np.ndarray, ...], width: int) -> None:
    """Add up products of blocks of the incidence matrix."""
    member = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    column = (np.cumsum(shared) - 1)[code]
    order = np.argsort(np.where(shared[code], column, values.size), kind="stable")[: int(count[shared].sum())]
    column, member = column[order], member[order]
    for at in range(0, int(shared.sum()), width):
        own = slice(*np.searchsorted(column, [at, at + width]))
        block = np.zeros((len(sets), width), np.float32)
        block[member[own], column[own] - at] = 1
        out += block @ block.T


def _link(size: int, percent: int):
    """A forest over the texts of each tile that do link.

    Tiles bring texts, which are shorter than their hashed shingles.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = Groups()
        for table, starts in whole_tiles(batches):
            ids, sides = table["id"].to_numpy(), table["side"].to_numpy()
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                roots = np.array([groups.root(x) for x in ids[a:b].tolist()])
                if (roots == roots[0]).all():
                    continue
                sets = [shingles(text.as_py(), size) for text in table["text"][int(a) : int(b)]]
                sizes, side = np.array([len(s) for s in sets]), sides[a:b]
                for i, both in enumerate(overlaps(sets)):
                    linked = 100 * both >= percent * (sizes[i] + sizes - both)
                    linked &= (side != side[i]) | (side == WITHIN)
                    groups.join(roots, i, np.flatnonzero(linked))
        yield groups.links()

    return run


def link_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80,
    sample: int = 20_000, block: int = 1024,
) -> DataFrame:
    """``id``, ``n_shingles`` and ``component`` (the smallest id that links
    reach) of every row; ids are integers."""
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.xxhash64(F.col(text_col)).alias("text_key")
    )
    common = _common_shingles(texts, size, sample)
    sketches = stored(
        texts.mapInArrow(
            _sketch(common, size, percent),
            "id long, text_key long, set_key binary, n_shingles long, firsts array<long>, counts array<int>",
        ).withColumn("row", F.monotonically_increasing_id()),
        "shingle-sketches",
    )
    originals = stored(
        sketches.where("id is not null and n_shingles > 0").groupBy("set_key")
        .agg(F.min(F.struct("id", "text_key", "row", "counts")).alias("o")).select("set_key", "o.*"),
        "distinct-sets",
    )

    octave = lambda n: F.floor(F.log2(n))
    octaves = F.sequence(octave(F.ceil(F.col("n_shingles") * percent / 100)), octave(F.col("n_shingles")))  # of partners
    firsts = (
        sketches.select("row", "firsts", F.explode(octaves).alias("octave")).join(originals.select("row", "id"), "row")
        .select(F.explode("firsts").alias("first"), "octave", "id").select(F.xxhash64("first", "octave").alias("key"), "id")
    )
    # Many shingles are shared by just the same texts, and one of them stands for all.
    members = [F.bit_xor(F.xxhash64("id", F.lit(i))).alias(f"members{i}") for i in range(2)]
    shared = stored(  # first, so that Spark can split the join by frequent shingles
        firsts.groupBy("key").agg(F.count("*").alias("size"), *members).where("size > 1")
        .groupBy("size", "members0", "members1").agg(F.min("key").alias("key")).select("key", "size"),
        "shared-shingles",
    )
    counts = originals.select("id", "counts")
    clusters = connect(
        firsts, shared,
        lambda met: by_tile(met.join(counts, "id")).mapInArrow(_may_link(percent), "a long, b long"), 4 * block,
    )

    members = clusters.select(F.col("component").alias("key"), F.col("node").alias("id"))
    sizes = stored(members.groupBy("key").agg(F.count("*").alias("size")), "cluster-sizes")
    whole = texts.join(originals.select("id", "text_key").join(members, "id").select("id", "text_key"), ["id", "text_key"])
    links = connect(
        members, sizes,
        lambda met: by_tile(met.join(whole.select("id", "text"), "id")).mapInArrow(_link(size, percent), "a long, b long"),
        block,
    )

    first = originals.select("set_key", F.col("id").alias("first"))
    return (
        sketches.select("id", "set_key", "n_shingles")
        .join(first, "set_key", "left")
        .join(links, F.col("first") == F.col("node"), "left")
        .select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "first", "id")).alias("component"))
    )


def keep_one_of_each(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """``docs`` without those that link, however indirectly, with a smaller id."""
    own = free_name(docs, "late_id")
    late = link_texts(docs, id_col, text_col, size, percent).where("id > component").select(F.col("id").alias(own))
    return docs.join(late, F.col(id_col) == F.col(own), "left_anti")
