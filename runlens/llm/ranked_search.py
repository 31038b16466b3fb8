"""Find the documents that match each of many queries best, by Block-Max MaxScore.

``index_terms`` writes the documents as an inverted index in segments of
bounded size.  The documents that hold a term are stored in compressed blocks,
each with its largest number of occurrences and its shortest text in the clear.

``search`` fetches only the lists of terms that occur in a query.  In every
segment, the lists whose greatest scores together can't reach the best documents
found so far bring in no candidates.  They only add to candidates of the other
lists, and a candidate that the figures of its block rule out is dropped before
the block is unpacked.  The best documents of all segments are then merged.

A document's score for a query sums, over the query's terms with repeats,
``w * ((10**9 * tf) div (1000 * tf + 8 * m))`` in whole numbers: ``tf`` counts the
term in the document, ``m`` is 25 plus 75 times the document's length relative to
the mean length, and ``w`` is ``floor(1000 * ln((2N + 2) / (2df + 1)))`` for a
term that ``df`` of the ``N`` documents with terms hold.

Rows: null and blank texts have no terms and are never found.  Rows without an
id are left out.  Each row counts as a document of its own, also if its id or
text comes again.  Equal scores rank by id.  Empty tables give an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runlens.llm.storage import stored
from runlens.llm.terms import split_terms

_BLOCK = 128  # documents of a term
_SPAN = 4096  # documents that are scored at a time
_OWN = b""  # no text holds this term; its row lists the documents of a segment

INDEX_SCHEMA = (
    "segment long, term binary, docs long, words long, ids array<long>, lengths array<long>, "
    "blocks array<struct<last: long, most: long, shortest: long, postings: binary>>"
)


def _pack(slots: np.ndarray, times: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """Compressed blocks of gaps between slots and of occurrences."""
    gaps = np.diff(slots, prepend=0)
    gaps[starts] = slots[starts]
    both, compress = np.stack([gaps, times]).astype("<u4"), zstandard.ZstdCompressor(1).compress
    return [compress(both[:, a:b].tobytes()) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]


def _unpack(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    gaps, times = np.frombuffer(zstandard.decompress(block), "<u4").astype(np.int64).reshape(2, -1)
    return np.cumsum(gaps), times


def _segment(number: int, ids: np.ndarray, texts: list[str | None]) -> pa.RecordBatch:
    """Index rows of the given documents, which get slots in order of their ids."""
    order = np.argsort(ids, kind="stable")
    words = [pa.array(split_terms(texts[i]), pa.binary()) for i in order]
    lengths = np.array([len(w) for w in words], np.int64)
    coded = pa.concat_arrays(words).dictionary_encode()
    pairs, times = np.unique(
        coded.indices.to_numpy().astype(np.int64) * ids.size + np.repeat(np.arange(ids.size), lengths), return_counts=True
    )
    term, slot = np.divmod(pairs, ids.size)
    starts = np.searchsorted(term, np.arange(len(coded.dictionary) + 1))
    held = np.diff(starts)
    cuts = np.flatnonzero((np.arange(term.size) - np.repeat(starts[:-1], held)) % _BLOCK == 0)
    ends = np.r_[cuts[1:], term.size][: cuts.size]
    reduce = lambda how, values: how.reduceat(values, cuts) if cuts.size else np.empty(0, np.int64)
    blocks = pa.StructArray.from_arrays(
        [
            pa.array(slot[ends - 1], pa.int64()),
            pa.array(reduce(np.maximum, times), pa.int64()),
            pa.array(reduce(np.minimum, lengths[slot]), pa.int64()),
            pa.array(_pack(slot, times, cuts, ends), pa.binary()),
        ],
        ["last", "most", "shortest", "postings"],
    )
    others = pa.nulls(held.size, pa.list_(pa.int64()))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(held.size + 1, number)),
            pa.concat_arrays([pa.array([_OWN]), coded.dictionary]),
            pa.array(np.r_[np.count_nonzero(lengths), held]),
            pa.array(np.r_[lengths.sum(), np.add.reduceat(times, starts[:-1]) if times.size else held]),
            pa.concat_arrays([pa.array([ids[order]], pa.list_(pa.int64())), others]),
            pa.concat_arrays([pa.array([lengths], pa.list_(pa.int64())), others]),
            pa.ListArray.from_arrays(np.searchsorted(cuts, np.r_[0, starts]).astype(np.int32), blocks),
        ],
        ["segment", "term", "docs", "words", "ids", "lengths", "blocks"],
    )


def _segments(most_docs: int, most_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        number = None

        def index() -> pa.RecordBatch:
            ids = np.concatenate([b.column("id").to_numpy() for b in held])
            return _segment(number, ids, [t.as_py() for b in held for t in b.column("text")])

        for batch in batches:
            if batch.num_rows:
                number = batch.column("segment")[0].as_py() if not held else number
                held.append(batch)
            if sum(b.num_rows for b in held) >= most_docs or sum(b.nbytes for b in held) >= most_bytes:
                yield index()
                held = []
        if held:
            yield index()

    return run


def index_terms(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_docs: int = 1 << 16, most_bytes: int = 1 << 25
) -> DataFrame:
    """Store and return the inverted index of ``docs``: a row per segment and
    term, and under the empty term a row with the segment's documents."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    numbered = texts.withColumn("segment", F.monotonically_increasing_id())
    return stored(numbered.mapInArrow(_segments(most_docs, most_bytes), INDEX_SCHEMA), "term-index")


class _Term:
    """The documents of one term in a segment, unpacked where needed."""

    def __init__(self, weight: int, blocks: list[dict], lengths: np.ndarray, mean: tuple[int, int]):
        self._lengths, self._mean, self._weight = lengths, mean, weight
        self._packed, self._open = [b["postings"] for b in blocks], {}
        self.last = np.array([b["last"] for b in blocks])
        self.bounds = self._scores(np.array([b["most"] for b in blocks]), np.array([b["shortest"] for b in blocks]))

    def _scores(self, times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        docs, words = self._mean
        return self._weight * (10**9 * times // (1000 * times + 8 * (25 + 75 * lengths * docs // words)))

    def block(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Slots and scores of the documents of block ``i``."""
        if i not in self._open:
            slots, times = _unpack(self._packed[i])
            self._open[i] = slots, self._scores(times, self._lengths[slots])
        return self._open[i]


def _best(lists: list[tuple[_Term, int]], docs: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots and scores of the ``k`` best documents for terms and their repeats."""
    lists = sorted(lists, key=lambda t: t[0].bounds.max() * t[1])
    reach = np.cumsum([term.bounds.max() * times for term, times in lists])  # of a list and all before it
    slots, scores, least = np.empty(0, np.int64), np.empty(0, np.int64), 1
    for start in range(0, docs, _SPAN):
        essential = int(np.searchsorted(reach, least))
        sums = np.zeros(min(_SPAN, docs - start), np.int64)
        for term, times in lists[essential:]:
            first, end = np.searchsorted(term.last, [start, start + sums.size])
            for i in range(first, min(end + 1, term.last.size)):
                at, values = term.block(i)
                here = (at >= start) & (at < start + sums.size)
                sums[at[here] - start] += values[here] * times
        left = np.flatnonzero(sums)
        for j in reversed(range(essential)):
            term, times = lists[j]
            block = np.searchsorted(term.last, left + start)
            bound = np.r_[term.bounds, 0][block] * times + (reach[j - 1] if j else 0)
            possible = sums[left] + bound >= least
            left, block = left[possible], block[possible]
            for i in np.unique(block[block < term.last.size]):
                at, values = term.block(i)
                wanted = left[block == i]
                place = np.minimum(np.searchsorted(at, wanted + start), at.size - 1)
                sums[wanted] += np.where(at[place] == wanted + start, values[place] * times, 0)
        slots, scores = np.r_[slots, left + start], np.r_[scores, sums[left]]
        best = np.lexsort((slots, -scores))[:k]
        slots, scores = slots[best], scores[best]
        if slots.size == k:
            least = int(scores[-1]) + 1  # an equal score of a later document ranks lower
    return slots[scores > 0], scores[scores > 0]


def _best_of_segment(k: int, mean: tuple[int, int]):
    def run(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        own = next(r for r in rows if r["term"] == _OWN)
        ids, lengths = np.array(own["ids"], np.int64), np.array(own["lengths"], np.int64)
        lists: dict[int, list[tuple[_Term, int]]] = {}
        for row in rows:
            if row["term"] != _OWN and row["weight"]:
                term = _Term(row["weight"], row["blocks"], lengths, mean)
                for use in row["uses"]:
                    lists.setdefault(use["query"], []).append((term, use["times"]))
        found = {query: _best(terms, ids.size, k) for query, terms in lists.items()}
        merge = lambda parts: np.concatenate([np.empty(0, np.int64), *parts])
        return pa.table({
            "query": merge([np.full(slots.size, query) for query, (slots, _) in found.items()]),
            "id": merge([ids[slots] for slots, _ in found.values()]),
            "score": merge([scores for _, scores in found.values()]),
        })

    return run


def _terms_of_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for query, text in zip(batch.column("query").to_pylist(), batch.column("text").to_pylist(), strict=True):
            terms = split_terms(text)
            yield pa.RecordBatch.from_arrays(
                [pa.array([query] * len(terms), pa.int64()), pa.array(terms, pa.binary())], ["query", "term"]
            )


def search(
    index: DataFrame, queries: DataFrame, id_col: str = "item_id", text_col: str = "text", k: int = 10, together: int = 1000
) -> DataFrame:
    """``query``, ``rank``, ``id`` and ``score`` of the ``k`` best documents of each query.

    Rows of ``queries`` with the same id are one query.  About ``together`` of
    them visit a segment at a time.
    """
    texts = queries.select(F.col(id_col).cast("long").alias("query"), F.col(text_col).alias("text")).where("query is not null")
    terms = texts.mapInArrow(_terms_of_queries, "query long, term binary").groupBy("query", "term").agg(F.count("*").alias("times"))
    group = F.pmod(F.xxhash64("query"), F.lit(-(-texts.count() // together) or 1)).alias("group")
    uses = stored(
        terms.groupBy(group, "term").agg(F.collect_list(F.struct("query", "times")).alias("uses")), "query-terms"
    )
    total = index.where(F.col("term") == F.lit(_OWN)).agg(F.sum("docs").alias("docs"), F.sum("words").alias("words")).first()
    mean = (total["docs"] or 0, total["words"] or 1)
    weight = F.floor(1000 * F.log(F.lit(2.0 * mean[0] + 2) / (2 * F.sum("docs") + 1)))
    weights = index.select("term", "docs").join(uses.select("term").distinct(), "term").groupBy("term").agg(weight.alias("weight"))
    own = uses.select("group").distinct().select(
        F.lit(_OWN).alias("term"), "group", F.lit(None).cast(uses.schema["uses"].dataType).alias("uses"), F.lit(0).cast("long").alias("weight")
    )
    wanted = uses.join(weights, "term").select("term", "group", "uses", "weight").union(own)
    best = (
        index.join(wanted, "term").groupBy("segment", "group")
        .applyInArrow(_best_of_segment(k, mean), "query long, id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "rank", "id", "score")
