"""Pack texts into padded batches of a token budget.

What counts as a token is up to the caller: BPE tokens with ``pack_tokens``, or
any other measure of a row, such as its words, with ``pack_by_length``.

Texts longer than ``max_length`` tokens are cut into full pieces and a rest,
so nothing is lost.  Dynamic programming over the histogram of all lengths
chooses the padded lengths that waste the least.  Each batch holds as many
pieces of one padded length as the budget allows.

Rows: a null or blank text has no tokens and fills no batch.  Repeated rows
are packed each.  An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.llm.storage import stored


def best_lengths(counts: dict[int, int], buckets: int) -> list[int]:
    """Up to ``buckets`` padded lengths that need the least padding in all.

    The best split point moves right as the last length does, so each layer
    of the table is filled by halving.
    """
    lengths = np.array(sorted(counts), np.int64)
    if not lengths.size:
        return []
    many = np.r_[0, np.cumsum([counts[int(x)] for x in lengths])].astype(np.int64)
    n = lengths.size
    cost = lengths * many[1:]  # padded tokens of the first i + 1 lengths in one bucket
    cuts = []
    for _ in range(min(buckets, n) - 1):
        before = np.r_[0, cost]
        best, cut = np.empty(n, np.int64), np.empty(n, np.int64)
        todo = [(0, n - 1, 0, n - 1)]
        while todo:
            low, high, first, last = todo.pop()
            if low > high:
                continue
            i = (low + high) // 2
            j = np.arange(first, min(i, last) + 1)
            padded = before[j] + lengths[i] * (many[i + 1] - many[j])
            k = int(padded.argmin())
            best[i], cut[i] = padded[k], j[k]
            todo += [(low, i - 1, first, int(j[k])), (i + 1, high, int(j[k]), last)]
        cost = best
        cuts.append(cut)
    chosen, i = [int(lengths[-1])], n - 1
    for cut in reversed(cuts):
        i = int(cut[i]) - 1
        if i < 0:
            break
        chosen.append(int(lengths[i]))
    return sorted(chosen)


_SPACE = r"\x20\x09-\x0D"


def count_words(text: Column) -> Column:
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{_SPACE}]+"), ""))


def cut_words(text: Column, most: int) -> Column:
    """Pieces of ``most`` words and a rest, each with the space that follows its words."""
    # possessive, so that the matcher loops over the words and doesn't nest a call for each
    return F.regexp_extract_all(text, F.lit(f"(?:[^{_SPACE}]++[{_SPACE}]*+){{1,{most}}}+"), F.lit(0))


def pack_by_length(
    docs: DataFrame, length: Column, id_col: str = "doc_id", max_length: int = 2048, budget: int = 65536,
    buckets: int = 16, group_rows: int = 1 << 18, parts: Column | None = None,
) -> DataFrame:
    """One row per piece: where it lies in its text, its padded length, its
    batch and its row in the batch.

    Batches are numbered within ``padded_length`` and ``group``.  A group is a
    hashed share of about ``group_rows`` pieces, so a frequent length spreads
    over many tasks; each group ends in at most one partly filled batch.

    ``parts`` is an array of what each piece of a row holds, such as
    ``cut_words(text, max_length)``; a piece's own comes back as ``part``.  One
    task sorts a group with its parts, so long parts call for fewer ``group_rows``.
    """
    every = F.sequence(F.lit(0), ((length - 1) / max_length).cast("int"))
    carried = [] if parts is None else ["part"]
    whole = docs.where(length > 0).select(
        F.col(id_col).alias("id"), length.cast("long").alias("n"),
        F.posexplode(every if parts is None else parts).alias("piece", "part"),
    )
    pieces = stored(
        whole.select(
            *carried, "id", "piece", (F.col("piece") * F.lit(max_length).cast("long")).alias("start"),
            F.least(F.col("n") - F.col("piece") * max_length, F.lit(max_length)).cast("int").alias("length"),
        )
        .withColumn("draw", F.xxhash64("id", "piece", F.monotonically_increasing_id())),
        "text-pieces",
    )
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # max_length rows at most
    chosen = best_lengths(histogram, buckets)
    padded = F.lit(None).cast("int")
    groups = F.lit(1)
    for under, size in reversed(list(zip([0, *chosen], chosen, strict=False))):
        rows = sum(c for n, c in histogram.items() if under < n <= size)
        padded = F.when(F.col("length") <= size, size).otherwise(padded)
        groups = F.when(F.col("length") <= size, -(-rows // group_rows)).otherwise(groups)
    place = F.row_number().over(Window.partitionBy("padded_length", "group").orderBy("draw", "id", "piece")) - 1
    capacity = F.greatest(F.floor(F.lit(budget) / F.col("padded_length")), F.lit(1))
    return (
        pieces.withColumn("padded_length", padded)
        .withColumn("group", F.pmod("draw", groups.cast("long")).cast("int"))
        .withColumn("place", place)
        .select(
            "id", "piece", "start", "length", "padded_length", "group",
            F.floor(F.col("place") / capacity).alias("batch"), (F.col("place") % capacity).alias("row"), *carried,
        )
    )


def pack_tokens(tokens: DataFrame, max_length: int = 2048, group_rows: int = 1 << 14, **options) -> DataFrame:
    """Batches of token ids: ``pack_by_length`` over rows of ``id`` and ``ids``,
    such as ``encode_texts`` gives.  A piece's own tokens come back as ``ids``."""
    length = F.coalesce(F.size("ids"), F.lit(0))
    starts = F.sequence(F.lit(0), F.floor((length - 1) / max_length).cast("int"))
    parts = F.transform(starts, lambda i: F.slice("ids", i * max_length + 1, F.lit(max_length)))
    return pack_by_length(tokens, length, "id", max_length, group_rows=group_rows, parts=parts, **options).withColumnRenamed("part", "ids")
