"""Remove passages that an earlier document already holds.

Every run of ``window`` words gets a Rabin-Karp hash.  Spark finds for each
hash the smallest document id in which it starts; a later document loses every
word that such a window covers, so neighbouring windows merge into maximal
intervals.

Counting all windows would shuffle several times the corpus.  Equal windows
pick the same *anchor*, the smallest hash among their runs of eight words, so
only windows whose anchor occurs in two different texts are counted.  No
repeated window is lost that way.  Texts with the same words count once, with
their smallest id.

Rows: a null or blank text has no words.  Rows of one id don't affect each
other.  A row without an id is kept whole and counts as no one's predecessor.
Repeated rows give repeated results.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.storage import free_name, stored
from runlens.llm.words import hash_words, sliding_min, split_words, window_hashes

_ANCHOR_WORDS = 8


def _anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """The anchor of every window of a text."""
    run = min(_ANCHOR_WORDS, window)
    return sliding_min(window_hashes(hashes, run), window - run + 1)


def _sketches(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, anchors = [], [], []
            for text in batch.column("text"):
                words = split_words(text.as_py())
                sizes.append(len(words))
                digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
                anchors.append(
                    np.unique(_anchors(hash_words(words), window)).view(np.int64)
                    if len(words) >= window else None
                )
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"), pa.array(sizes, pa.int64()),
                 pa.array(digests, pa.string()), pa.array(anchors, pa.list_(pa.int64()))],
                ["id", "text_key", "n_words", "digest", "anchors"],
            )

    return run


def _windows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, places, hashes = [], [], []
            for text, shared in zip(batch.column("text"), batch.column("shared"), strict=True):
                words = split_words(text.as_py())
                own = hash_words(words)
                wanted = shared.values.to_numpy(zero_copy_only=False).view(np.uint64)
                at = np.flatnonzero(np.isin(_anchors(own, window), wanted))
                texts.append(b" ".join(words).decode())
                places.append(at.astype(np.int32))
                hashes.append(window_hashes(own, window)[at].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("number"), pa.array(texts, pa.string()),
                 pa.array(places, pa.list_(pa.int32())), pa.array(hashes, pa.list_(pa.int64()))],
                ["id", "number", "words", "starts", "hashes"],
            )

    return run


def merge_windows(starts: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Maximal half-open word intervals that the windows cover."""
    starts = np.unique(starts)
    gaps = np.flatnonzero(np.diff(starts) > window)
    first = np.r_[starts[:1], starts[gaps + 1]]
    last = np.r_[starts[gaps], starts[-1:]] + window
    return [(int(a), int(b)) for a, b in zip(first, last, strict=True)]


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept_texts, spans = [], [], []
            for text, starts in zip(batch.column("words"), batch.column("starts"), strict=True):
                words, kept, at = text.as_py().split(" "), [], 0
                found = merge_windows(starts.values.to_numpy(zero_copy_only=False), window)
                for start, end in found:
                    kept += words[at:start]
                    at = end
                kept += words[at:]
                removed.append(len(words) - len(kept))
                kept_texts.append(" ".join(kept))
                spans.append([{"start": a, "end": b} for a, b in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("number"), pa.array(removed, pa.int64()),
                 pa.array(kept_texts, pa.string()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["number", "n_removed", "kept_text", "spans"],
            )

    return run


def find_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50
) -> DataFrame:
    """What each document keeps once repeated passages are gone.

    Returns one row per row of ``docs``: ``id``, ``text_key`` (xxhash64 of the
    text), ``n_words``, ``n_removed``, ``spans`` (removed half-open word
    intervals), ``kept_text`` (the kept words joined by one space; null where
    nothing was removed) and ``words_sha256`` (of all words, joined likewise).
    """
    texts = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"),
        F.xxhash64(F.col(text_col)).alias("text_key"),
    )
    id_type = texts.schema["id"].dataType.simpleString()
    sketches = stored(
        texts.mapInArrow(
            _sketches(window),
            f"id {id_type}, text_key long, n_words long, digest string, anchors array<long>",
        ),
        "text-sketches",
    )
    originals = stored(
        sketches.where(F.col("id").isNotNull() & (F.col("n_words") >= window))
        .groupBy("digest")
        .agg(F.min(F.struct("id", "text_key", "anchors")).alias("o"))
        .select("digest", "o.*", F.monotonically_increasing_id().alias("number")),
        "distinct-texts",
    )

    anchors = originals.select("number", F.explode("anchors").alias("anchor"))
    # Stored first, so that Spark can split the joins by frequent hashes.
    shared = stored(anchors.groupBy("anchor").count().where("count > 1").select("anchor"), "shared-anchors")
    wanted = originals.select("number", "id", "text_key").join(
        anchors.join(shared, "anchor").groupBy("number").agg(F.collect_list("anchor").alias("shared")),
        "number",
    )
    windows = stored(
        texts.join(wanted, ["id", "text_key"]).mapInArrow(
            _windows(window),
            f"id {id_type}, number long, words string, starts array<int>, hashes array<long>",
        ),
        "shared-windows",
    )

    each = windows.select("id", "number", F.explode(F.arrays_zip("starts", "hashes")).alias("w")).select(
        "id", "number", F.col("w.starts").alias("start"), F.col("w.hashes").alias("hash")
    )
    first_seen = stored(
        each.groupBy("hash")
        .agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .where("first < last")
        .select("hash", "first"),
        "first-seen",
    )
    repeats = (
        each.join(first_seen, "hash")
        .where("id > first")
        .groupBy("number")
        .agg(F.collect_set("start").alias("starts"))
    )
    changed = (
        windows.select("number", "words")
        .join(repeats, "number")
        .mapInArrow(
            _cut(window),
            "number long, n_removed long, kept_text string,"
            " spans array<struct<start: long, end: long>>",
        )
        .dropDuplicates(["number"])
    )

    result = (
        sketches.drop("anchors")
        .join(originals.select("digest", "number", F.col("id").alias("first")), "digest", "left")
        .join(changed, "number", "left")
    )
    copy, own = F.col("id") > F.col("first"), F.col("id") == F.col("first")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_words").alias("end")))
    return result.select(
        "id",
        "text_key",
        "n_words",
        F.when(copy, F.col("n_words")).when(own, F.coalesce("n_removed", F.lit(0))).otherwise(0)
        .cast("long").alias("n_removed"),
        F.when(copy, whole).when(own, F.col("spans")).alias("spans"),
        F.when(copy, F.lit("")).when(own, F.col("kept_text")).alias("kept_text"),
        F.col("digest").alias("words_sha256"),
    )


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50
) -> DataFrame:
    """``docs`` with repeated passages cut from the text; texts left empty go."""
    own, key, kept = (free_name(docs, name) for name in ("repeat_id", "repeat_key", "kept_text"))
    found = (
        find_repeats(docs, id_col, text_col, window)
        .where(F.col("kept_text").isNotNull())
        .select(F.col("id").alias(own), F.col("text_key").alias(key), F.col("kept_text").alias(kept))
        .dropDuplicates([own, key])
    )
    match = (F.col(id_col) == F.col(own)) & (F.xxhash64(F.col(text_col)) == F.col(key))
    text = F.coalesce(kept, F.col(text_col))
    return (
        docs.join(found, match, "left")
        .where(F.col(kept).isNull() | (F.col(kept) != ""))
        .select(*[text.alias(c) if c == text_col else F.col(c) for c in docs.columns])
    )
