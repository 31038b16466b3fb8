"""Allow and block URLs by rules that are looked up through their tokens.

Every rule is a regular expression plus the literal tokens that a matching URL
must hold.  A rule is filed under the one of its tokens that the URLs at hand
hold least often.  Each URL fetches the rules filed under its own tokens, and
only these run their expressions.

Rows: a null URL, or one without ``://``, has an empty host and path, fits no
rule and is allowed.  Equal URLs are judged once.  An empty table gives an
empty result.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` runs on host and path joined; each of ``tokens`` (lower-case
    letters and digits) must stand alone in every URL that it matches."""

    name: str
    action: str
    pattern: str
    tokens: tuple[str, ...]
    is_host: bool


def _tokens(text: str) -> tuple[str, ...]:
    return tuple(sorted(set(re.findall("[a-z0-9]+", text.lower()))))


def host_rule(action: str, place: str) -> UrlRule:
    """``example.net/en/``: this host with its subdomains, paths that start so."""
    host, _, path = place.partition("/")
    head = re.match(r"/(?:.*[^A-Za-z0-9])?", "/" + path)[0]  # a cut-off last word isn't a whole token
    return UrlRule(place, action, rf"^([^/]*\.)?{re.escape(host)}{re.escape('/' + path)}", _tokens(host + head), True)


def phrase_rule(action: str, phrase: str) -> UrlRule:
    """The phrase between separators, anywhere in host or path."""
    return UrlRule(
        phrase, action, rf"(?i)(?<![a-z0-9]){re.escape(phrase)}(?![a-z0-9])", _tokens(phrase), False
    )


def load_rules(table: DataFrame) -> tuple[list[UrlRule], list[UrlRule]]:
    """Host rules and phrase rules from rows of ``action`` (block or allow),
    ``kind`` (host or phrase) and ``value``, for ``judge_urls``.

    ``table`` may come from any source that Spark reads.  A rule list is small
    beside the pages, so it is held on the driver.  Repeated rows count once.  A
    row with a null, an unknown action or kind, or a phrase without a letter a-z
    or digit is an error.
    """
    made = {"host": [], "phrase": []}
    for action, kind, value in sorted(table.select("action", "kind", "value").distinct().toLocalIterator(), key=str):
        if action not in ("block", "allow") or kind not in made or value is None:
            raise ValueError(f"not a rule: action {action}, kind {kind}, value {value}")
        rule = host_rule(action, value if "/" in value else f"{value}/") if kind == "host" else phrase_rule(action, value)
        if not rule.tokens:
            raise ValueError(f"rule {value!r} holds no letter a-z or digit to file it under")
        made[kind].append(rule)
    return made["host"], made["phrase"]


# An example of phrase rules: names that link farms and shops for
# pills, loans and gambling put in their addresses.
SPAM_PHRASES = (
    "spam-farm", "link-farm", "cheap-pills", "online-pharmacy", "viagra", "cialis", "casino", "free-slots",
    "payday-loans", "get-rich", "porn", "xxx", "adult-chat", "replica-watches", "essay-writing-service",
    "click-bait", "free-money", "crypto-giveaway",
)
SPAM_RULES = tuple(phrase_rule("block", p) for p in SPAM_PHRASES)


def split_url(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path, both empty where the URL has no ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def judge_urls(
    pages: DataFrame, host_rules: Sequence[UrlRule], phrase_rules: Sequence[UrlRule] = SPAM_RULES,
    id_col: str = "page_id", url_col: str = "url",
) -> DataFrame:
    """``id``, ``host``, ``path``, ``rule``, ``phrase`` and ``verdict`` of every row.

    The longest fitting host rule decides; without one, any fitting phrase
    rule does, and else the URL is allowed.
    """
    spark = pages.sparkSession
    host, path = split_url(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    held = (
        urls.select(F.concat("host", "path").alias("address")).distinct()
        .select("address", F.explode(F.array_distinct(F.split(F.lower("address"), "[^a-z0-9]+"))).alias("token"))
    )

    rules = [*host_rules, *phrase_rules]
    tokens = spark.createDataFrame(pa.table({"token": sorted({t for r in rules for t in r.tokens})}))
    counts = {r["token"]: r["count"] for r in held.join(tokens, "token").groupBy("token").count().collect()}
    filed = [(min(r.tokens, key=lambda t: (counts.get(t, 0), t)), r) for r in rules]
    index = spark.createDataFrame(pa.table({
        "token": [t for t, _ in filed], "pattern": [r.pattern for _, r in filed],
        "action": [r.action for _, r in filed], "name": [r.name for _, r in filed],
        "is_host": [r.is_host for _, r in filed],
    }))

    best = (
        held.join(index, "token")
        .where(F.rlike("address", F.col("pattern")))
        .groupBy("address")
        .agg(F.max(F.struct("is_host", F.length("name").alias("size"), "name", "action")).alias("hit"))
    )
    found = urls.join(best, F.concat("host", "path") == F.col("address"), "left")
    return found.select(
        "id", "host", "path",
        F.when(F.col("hit.is_host"), F.col("hit.name")).alias("rule"),
        F.when(~F.col("hit.is_host"), F.col("hit.name")).alias("phrase"),
        F.coalesce("hit.action", F.lit("allow")).alias("verdict"),
    )
