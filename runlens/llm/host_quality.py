"""Quality rules for documents, backed by the record of their host.

Base rules reject a text of under 50 words, or one in which more than half of
the words stand in repeated three-word runs.  The failures are then counted
per host.  A host's failure rate is shrunk towards the corpus by a beta prior
fitted to all hosts, so a small host needs more evidence; documents of a host
whose shrunk rate exceeds ``max_host_rate`` go as well.

Everything is built-in column expressions.  Repetition inside a text is found
by sorting the hashes of its three-word runs, so a long text costs n log n.

Rows: a null text has no words and fails.  A document without a host is judged
by the base rules alone.  Repeated rows count each.  An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.llm.storage import free_name, stored

_SPACE = r"[\x20\x09-\x0D]+"
_SYMBOLS = r"[#*$%&|<>]"


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, whatever ``body`` repeats."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x.cast("long"))


def _repeat_words(words: Column) -> Column:
    """Words in three-word runs that occur twice or more in the text."""
    runs = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.struct(
            F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")
        ),
    )
    repeated = _bind(
        F.array_sort(runs),
        lambda s: F.transform(
            F.filter(
                s,
                lambda e, k: F.coalesce(F.get(s, k - 1)["h"] == e["h"], F.lit(False))
                | F.coalesce(F.get(s, k + 1)["h"] == e["h"], F.lit(False)),
            ),
            lambda e: e["i"],
        ),
    )
    covered = _bind(
        F.array_sort(repeated),
        lambda p: F.transform(p, lambda x, k: F.least(F.coalesce(F.get(p, k + 1) - x, F.lit(3)), F.lit(3))),
    )
    return _total(covered)


def text_statistics(text: Column) -> Column:
    """Struct of word, symbol and repetition counts of a text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return _bind(
        F.array_remove(F.split(text, _SPACE), ""),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(_SYMBOLS)).cast("long").alias("n_symbols"),
            _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeat_words(w).alias("n_repeat_words"),
        ),
    )


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < 50) | (100 * n_repeat_words > 50 * n_words)


def host_rates(judged: DataFrame) -> DataFrame:
    """Shrunk failure rate per host of rows with ``host`` and ``base_failed``.

    The beta prior has the mean and, by moments, the spread of the hosts'
    rates; hosts that differ no more than chance get the corpus rate.
    """
    hosts = (
        judged.where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    )
    rate = F.col("failed") / F.col("n")
    total = hosts.agg(
        (F.sum("failed") / F.sum("n")).alias("mean"), F.var_pop(rate).alias("spread"),
        F.avg(1 / F.col("n")).alias("noise"),
    ).first()
    mean = total["mean"] or 0.0
    chance = mean * (1 - mean)
    between = max((total["spread"] or 0.0) - chance * (total["noise"] or 0.0), 1e-6)
    weight = max(chance / between - 1, 1.0)
    return hosts.withColumn("host_rate", (F.col("failed") + mean * weight) / (F.col("n") + weight))


def judge_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
    max_host_rate: float = 0.5,
) -> DataFrame:
    """Counts and verdict of every document; ``kept`` false means rejected."""
    judged = stored(
        docs.select(
            F.col(id_col).alias("id"), F.col(host_col).alias("host"), text_statistics(F.col(text_col)).alias("s")
        )
        .select("id", "host", "s.*")
        .withColumn("base_failed", base_failed(F.col("n_words"), F.col("n_repeat_words"))),
        "text-statistics",
    )
    rates = host_rates(judged).select("host", "host_rate")
    return judged.join(rates, "host", "left").withColumn(
        "kept", ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= max_host_rate)
    )


def keep_good_documents(
    docs: DataFrame, text_col: str = "text", host_col: str = "source", max_host_rate: float = 0.5
) -> DataFrame:
    """The rows of ``docs`` that both the base rules and their host pass."""
    failed = text_statistics(F.col(text_col))
    failed = base_failed(failed["n_words"], failed["n_repeat_words"])
    flag, own = free_name(docs, "base_failed"), free_name(docs, "bad_host")
    flagged = stored(docs.withColumn(flag, failed), "flagged-documents")
    judged = flagged.select(F.col(host_col).alias("host"), F.col(flag).alias("base_failed"))
    # A stored table has a known size: where it is small, the texts aren't shuffled by host.
    bad = stored(
        host_rates(judged).where(F.col("host_rate") > max_host_rate).select(F.col("host").alias(own)), "bad-hosts"
    )
    return (
        flagged.where(~F.col(flag))
        .join(bad, F.col(host_col) == F.col(own), "left_anti")
        .drop(flag)
    )
