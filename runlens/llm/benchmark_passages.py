"""Find the words of documents that benchmark items hold too.

A window is a run of ``window`` words of an item, or the whole item if it is
shorter.  All of a document's words inside any occurrence of a window are hit.
The join is exact:

1. Windows are cut into shingles, runs of ``shingle`` words.  Documents are read
   once; runs of shingles that a filter of fixed size lets pass, and that are
   long enough for a window, are stored with their words.
2. A document that holds a window holds its rarest shingle.  So only that
   shingle of each window, by the counts over all documents, is joined.
3. Its position in the window says where the window would start and end.  If
   that lies within the stored run, the words are compared one by one.

Rows: words are ASCII letters and digits and characters beyond ASCII, with A-Z
in lower case.  A null or blank text has no words.  Each row counts as a document
of its own.  Items without an id hit words, but aren't listed.  Without items,
nothing is hit; without documents, the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.llm.storage import stored
from runlens.llm.terms import split_terms
from runlens.llm.words import hash_words, window_hashes

_FILTER_BITS = 1 << 24

WINDOW_SCHEMA = "item long, words array<binary>, size int, shingles array<long>"
DOCUMENT_SCHEMA = (
    "id long, row long, n_words long, runs array<struct<at: long, words: array<binary>, shingles: array<long>>>"
)


def _windows(window: int, shingle: int):
    """The windows of each item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column("item").to_pylist(), batch.column("text").to_pylist(), strict=True):
                words = split_terms(text)
                size = min(window, len(words))
                starts = range(len(words) - size + 1 if words else 0)
                hashes = window_hashes(hash_words(words), min(shingle, size)).view(np.int64) if words else []
                own = [hashes[i : i + size - min(shingle, size) + 1] for i in starts]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([item] * len(starts), pa.int64()),
                        pa.array([words[i : i + size] for i in starts], pa.list_(pa.binary())),
                        pa.array([size] * len(starts), pa.int32()),
                        pa.array(own, pa.list_(pa.int64())),
                    ],
                    ["item", "words", "size", "shingles"],
                )

    return run


def _filter(shingles: DataFrame) -> np.ndarray:
    """Bits that are set for the values of column ``shingle``; 2 MB for any number of them."""
    bit = F.pmod("shingle", F.lit(_FILTER_BITS))
    flag = F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))
    table = shingles.groupBy(F.floor(bit / 64).alias("at")).agg(F.bit_or(flag).alias("bits")).toArrow()
    out = np.zeros(_FILTER_BITS // 64, np.int64)
    out[table["at"].to_numpy()] = table["bits"].to_numpy()
    return out


def _possible_runs(bits: np.ndarray, least: dict[int, int]):
    """Each document with its runs of shingles that windows may hold.

    ``least`` is the size of the smallest window for each size of shingle.
    """

    def runs_of(words: list[bytes]) -> Iterator[dict]:
        hashed = hash_words(words)
        for size, smallest in least.items():
            hashes = window_hashes(hashed, size).view(np.int64)
            at = hashes & (_FILTER_BITS - 1)
            passed = np.r_[0, (bits[at >> 6] >> (at & 63)) & 1, 0]
            edges = np.flatnonzero(np.diff(passed)).reshape(-1, 2)
            for a, b in edges[np.diff(edges)[:, 0] > smallest - size].tolist():
                yield {"words": words[a : b + size - 1], "shingles": hashes[a:b], "at": a}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct({"at": pa.int64(), "words": pa.list_(pa.binary()), "shingles": pa.list_(pa.int64())}))
        for batch in batches:
            words = [split_terms(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("row"), pa.array([len(w) for w in words], pa.int64()),
                 pa.array([list(runs_of(w)) for w in words], kind)],
                ["id", "row", "n_words", "runs"],
            )

    return run


def find_passages(
    docs: DataFrame, items: DataFrame, window: int = 10, shingle: int = 5,
    id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text",
) -> DataFrame:
    """``id``, ``n_words``, ``n_hit``, ``items`` and ``hits`` of every document.

    ``items`` lists the ids of the items with a hit, and ``hits`` the ``start``
    and ``size`` of each occurrence of a window, in order.
    """
    windows = stored(
        items.select(F.col(item_col).cast("long").alias("item"), F.col(text_col).alias("text"))
        .mapInArrow(_windows(window, shingle), WINDOW_SCHEMA).withColumn("window", F.monotonically_increasing_id()),
        "item-windows",
    )
    by_size = windows.groupBy(F.least("size", F.lit(shingle)).alias("shingle")).agg(F.min("size").alias("least"))
    least = {r["shingle"]: r["least"] for r in by_size.collect()}  # at most ``shingle`` rows
    bits = _filter(windows.select(F.explode("shingles").alias("shingle")))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"))
    found = stored(texts.mapInArrow(_possible_runs(bits, least), DOCUMENT_SCHEMA), "possible-runs")
    runs = found.select("row", F.explode("runs").alias("run")).select("row", "run.*")

    counts = runs.select(F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("count"))
    rarest = stored(
        windows.select("window", "item", "words", "size", F.posexplode("shingles").alias("offset", "shingle"))
        .join(counts, "shingle").groupBy("window")
        .agg(F.min(F.struct("count", "shingle", "offset", "item", "words", "size")).alias("w"))
        .select("w.shingle", "w.offset", "w.item", F.col("w.words").alias("wanted"), "w.size"),
        "rarest-shingles",
    )
    first = F.col("place") - F.col("offset")
    hits = stored(
        runs.select("row", "at", "words", F.posexplode("shingles").alias("place", "shingle")).join(rarest, "shingle")
        .where((first >= 0) & (first + F.col("size") <= F.size("words")))
        .where(F.slice("words", first + 1, F.col("size")) == F.col("wanted"))
        .select("row", "item", (F.col("at") + first).alias("start"), F.col("size").cast("long").alias("size")).distinct(),
        "window-hits",
    )
    by_row = hits.groupBy("row").agg(
        F.array_sort(F.collect_set("item")).alias("items"), F.array_sort(F.collect_set(F.struct("start", "size"))).alias("hits")
    )
    return found.select("id", "row", "n_words").join(by_row, "row", "left").select(
        "id", "n_words", F.coalesce(_covered(F.col("hits")), F.lit(0)).cast("long").alias("n_hit"),
        *[F.coalesce(c, F.array().cast(by_row.schema[c].dataType)).alias(c) for c in ("items", "hits")],
    )


def _covered(hits: Column) -> Column:
    """How many words an ordered list of hits covers."""

    def add(so_far: Column, hit: Column) -> Column:
        end = F.greatest(so_far["end"], hit["start"] + hit["size"])
        return F.struct((so_far["n"] + end - F.greatest(hit["start"], so_far["end"])).alias("n"), end.alias("end"))

    none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(hits, none, add, lambda so_far: so_far["n"])
