"""Mine message templates from driver log lines.

Round 0 masks the obviously variable parts of each message (numbers, ids,
addresses, paths, quoted values).  Each later round merges templates of the
same length that differ in exactly one token position (not the first) into
one template with ``<*>`` there, choosing for each template the merge that
covers the most lines.  Rounds repeat until the set of templates stops
changing.  Every round works on the distinct templates (far fewer than
lines) and is checkpointed, so the lineage stays short however many rounds
run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.text import lines
from runlens.session import ensure_checkpoint_dir
from runlens.sources.objects import readable_driver_logs
from runlens.sources.tables import read_table

WILDCARD = "<*>"
# The line prefix 'yy/MM/dd HH:mm:ss ' is dropped; the message starts at the level.
PREFIX = "^\\d\\d/\\d\\d/\\d\\d \\d\\d:\\d\\d:\\d\\d "
# Variable parts masked in round 0, most specific first.
MASKS = (
    "[a-z][a-z0-9+.-]*://[^\\s]+",  # URIs
    "(?:/[^\\s/]+){2,}",  # paths
    "\\b\\d{1,3}(?:\\.\\d{1,3}){3}(?::\\d+)?\\b",  # IP addresses
    "'[^']*'|\"[^\"]*\"",  # quoted values
    "\\b[0-9a-f]{8,}\\b|\\b[0-9a-z]{16}\\b",  # hex and 16-character ids
    "[-+]?\\b\\d+(?:[.,:_-]\\d+)*\\b",  # numbers, times, versions
)


def mask(message: Column) -> Column:
    out = message
    for pattern in MASKS:
        out = F.regexp_replace(out, pattern, WILDCARD)
    return F.regexp_replace(F.trim(out), "\\s+", " ")


def _token_hash(seed: int):
    return lambda token, at: F.xxhash64(at, token, F.lit(seed))


def _merge_round(templates: DataFrame) -> DataFrame:
    """One round: templates -> templates with one-position merges applied.

    A template is known by two 64-bit hashes: its tokens' hashes, joined by
    exclusive or.  Swapping one token for a wildcard then changes the hashes
    without the other tokens, so a candidate has the same small size however
    long its line is.
    """
    join = lambda hashes: F.aggregate(hashes, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))
    known = templates.withColumn("tokens", F.split("template", " "))
    for seed in (0, 1):
        known = known.withColumn(f"whole{seed}", join(F.transform("tokens", _token_hash(seed))))
    whole = ["whole0", "whole1"]
    cands = known.select(*whole, "lines", F.posexplode("tokens").alias("at", "token")).where(
        (F.col("at") > 0) & (F.col("token") != WILDCARD)
    )
    merged = [
        F.col(f"whole{seed}")
        .bitwiseXOR(_token_hash(seed)(F.col("token"), F.col("at")))
        .bitwiseXOR(_token_hash(seed)(F.lit(WILDCARD), F.col("at")))
        .alias(f"merged{seed}")
        for seed in (0, 1)
    ]
    cands = cands.select(*whole, "lines", "at", *merged)
    groups = cands.groupBy("merged0", "merged1").agg(
        F.count(F.lit(1)).alias("members"), F.sum("lines").alias("covered")
    ).where(F.col("members") >= 2)
    best = (
        cands.join(groups, ["merged0", "merged1"])
        .groupBy(*whole)
        .agg(F.max_by("at", F.struct("covered", "merged0", "merged1")).alias("gap"))
    )
    swapped = F.transform("tokens", lambda token, at: F.when(at == F.col("gap"), WILDCARD).otherwise(token))
    return (
        known.join(best, whole, "left")
        .select(
            F.when(F.col("gap").isNull(), F.col("template")).otherwise(F.array_join(swapped, " ")).alias("template"),
            "lines", "example",
        )
        .groupBy("template")
        .agg(F.sum("lines").alias("lines"), F.min("example").alias("example"))
    )


def mine_templates(messages: DataFrame) -> DataFrame:
    """``template, lines, example`` from a DataFrame of ``message`` strings.

    Rounds go on until one changes no template.  Each change adds a wildcard,
    so they end.
    """
    spark = messages.sparkSession
    ensure_checkpoint_dir(spark)
    templates = (
        messages.where(F.col("message") != "")
        .groupBy(mask(F.col("message")).alias("template"))
        .agg(F.count(F.lit(1)).alias("lines"), F.min("message").alias("example"))
        .checkpoint()
    )
    state = _fingerprint(templates)
    while True:
        templates = _merge_round(templates).checkpoint()
        before, state = state, _fingerprint(templates)
        if state == before:
            return templates


def _fingerprint(templates: DataFrame) -> tuple:
    return tuple(templates.agg(F.count("*"), F.sum(F.xxhash64("template").cast("decimal(38,0)"))).first())


def log_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message templates of every readable driver log line, with line counts."""
    logs = readable_driver_logs(read_table(spark, data_dir, "store_objects"))
    messages = logs.select(F.explode(lines(F.col("content"))).alias("line")).where(
        F.col("line").rlike(PREFIX)
    ).select(F.regexp_replace("line", PREFIX, "").alias("message"))
    return mine_templates(messages)
