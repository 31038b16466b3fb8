"""Encode whole texts with a byte-level BPE vocabulary, and decode them.

A text longer than ``piece_chars`` is cut into pieces, which tasks encode in
parallel.  Neighbours are then joined pairwise, as a tree: a window around
each join is encoded anew and grows until its first tokens equal the left
side's and its last tokens the right side's.  A BPE encoding is right exactly
where every two neighbouring tokens are, so the joined tokens equal those of
the whole text.  That holds for text without any place to split, too.

Rows: a null text is empty and has no tokens.  Repeated rows are encoded
alike.  An empty table gives an empty result.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How this vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
_AGREE = 8  # tokens that must be equal on either side of a window
_WINDOW = 64  # tokens on either side of a join, at first


class Vocabulary:
    """Ranks of byte strings, read from a file of base64 strings and ids."""

    def __init__(self, data: bytes):
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, data.splitlines())}
        self._bpe = tiktoken.Encoding(
            "bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)}
        )
        self.names = [str(i) for i in range(len(ranks) + 1)]

    def encode(self, text: str) -> list[int]:
        return self._bpe.encode(text, allowed_special="all")

    def encode_all(self, texts: list[str | None]) -> pa.ListArray:
        """Tokens of many texts, without a Python object for each token."""
        ids = [self._bpe.encode_to_numpy(text or "", allowed_special="all") for text in texts]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.uint32), *ids]).astype(np.int32)))

    def decode(self, ids: list[int]) -> bytes:
        return self._bpe.decode_bytes(ids)

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Tokens of two neighbouring texts, as of one text."""
        if not left or not right:
            return left or right
        width = _WINDOW
        while True:
            a, b = max(0, len(left) - width), min(len(right), width)
            while a and not self._starts_char(left[a]):
                a -= 1
            while b < len(right) and not self._starts_char(right[b]):
                b += 1
            window = self.encode(self.decode(left[a:] + right[:b]).decode("utf-8"))
            fits_left = not a or window[:_AGREE] == left[a : a + _AGREE]
            fits_right = b == len(right) or window[-_AGREE:] == right[b - _AGREE : b]
            if fits_left and fits_right:
                return left[:a] + window + right[b:]
            width *= 2

    def _starts_char(self, token: int) -> bool:
        return self._bpe.decode_single_token_bytes(token)[0] & 0xC0 != 0x80


def join_tree(pieces: list[list[int]], join: Callable[[list[int], list[int]], list[int]]) -> list[int]:
    """Join neighbours pairwise until one list is left."""
    while len(pieces) > 1:
        pairs = [join(a, b) for a, b in zip(pieces[::2], pieces[1::2], strict=False)]
        pieces = pairs + pieces[len(pairs) * 2 :]
    return pieces[0] if pieces else []


_LOADED: dict[str, Vocabulary] = {}


def _vocabulary(name: str) -> Vocabulary:
    """The vocabulary file shipped under ``name``, read once per worker."""
    if name not in _LOADED:
        with open(SparkFiles.get(name), "rb") as file:
            _LOADED[name] = Vocabulary(file.read())
    return _LOADED[name]


def _encode(name: str, column: str, make: Callable[[Vocabulary, list[int]], tuple], types: list[tuple[str, pa.DataType]]):
    """Replace ``column`` by what ``make`` gives for each value's tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(name)
        for batch in batches:
            kept = [n for n in batch.schema.names if n != column]
            if column == "text" and make is _ids:
                ids = vocabulary.encode_all(batch.column(column).to_pylist())
                yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in kept], ids], [*kept, "ids"])
                continue
            made = []
            for value in batch.column(column):
                if column == "text":
                    ids = vocabulary.encode(value.as_py() or "")
                else:
                    pieces = sorted(value.as_py(), key=lambda p: p["piece"])
                    ids = join_tree([p["ids"] for p in pieces], vocabulary.join)
                made.append(make(vocabulary, ids))
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(n) for n in kept], *[pa.array([m[i] for m in made], t) for i, (_, t) in enumerate(types)]],
                [*kept, *[n for n, _ in types]],
            )

    return run


def _ids(_: Vocabulary, ids: list[int]) -> tuple:
    return (ids,)


def _digests(vocabulary: Vocabulary, ids: list[int]) -> tuple:
    names = vocabulary.names
    return (
        len(ids),
        hashlib.sha256(",".join([names[i] for i in ids]).encode()).hexdigest(),
        hashlib.sha256(vocabulary.decode(ids)).hexdigest(),
    )


_TOKENS = ([("ids", pa.list_(pa.int32()))], "ids array<int>")
_SUMS = (
    [("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())],
    "n_tokens long, ids_sha256 string, decoded_sha256 string",
)


def encode_texts(
    docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text",
    piece_chars: int = 1 << 16, digests: bool = False,
) -> DataFrame:
    """``id`` and token ``ids`` of every row.

    With ``digests``, the number of tokens and the SHA-256 of the ids (decimal,
    joined by commas) and of the decoded text stand in for the ids.
    """
    spark = docs.sparkSession
    name = vocabulary_file.rsplit("/", 1)[-1]
    spark.sparkContext.addFile(vocabulary_file)
    make, (types, columns) = (_digests, _SUMS) if digests else (_ids, _TOKENS)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    size = F.coalesce(F.length("text"), F.lit(0))
    short = texts.where(size <= piece_chars).mapInArrow(_encode(name, "text", make, types), f"id {kind}, {columns}")

    starts = F.sequence(F.lit(0), ((size - 1) / piece_chars).cast("int"))
    pieces = (
        texts.where(size > piece_chars)
        .withColumn("row", F.monotonically_increasing_id())
        .select("id", "row", F.posexplode(F.transform(starts, lambda i: F.substr("text", i * piece_chars + 1, F.lit(piece_chars)))).alias("piece", "text"))
        .repartition("row", "piece")
        .mapInArrow(_encode(name, "text", _ids, _TOKENS[0]), f"id {kind}, row long, piece int, ids array<int>")
    )
    long = (
        pieces.groupBy("row").agg(F.first("id").alias("id"), F.collect_list(F.struct("piece", "ids")).alias("pieces"))
        .select("id", "pieces")
        .mapInArrow(_encode(name, "pieces", make, types), f"id {kind}, {columns}")
    )
    return short.unionByName(long)


def decode_texts(tokens: DataFrame, vocabulary_file: str, id_col: str = "id", ids_col: str = "ids") -> DataFrame:
    """``id`` and ``text`` of rows of token ids."""
    name = vocabulary_file.rsplit("/", 1)[-1]
    tokens.sparkSession.sparkContext.addFile(vocabulary_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(name)
        for batch in batches:
            texts = [vocabulary.decode(x or []).decode("utf-8", "replace") for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())], ["id", "text"])

    rows = tokens.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, text string")
