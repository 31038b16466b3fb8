"""Search for, and passages of, benchmark items against plain Python versions.

All texts are made up for the tests."""

import collections
import math
import random
import re

import pytest

from runlens.llm.benchmark_passages import find_passages
from runlens.llm.ranked_search import index_terms, search
from runlens.llm.terms import split_terms

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
DOC = "doc_id long, text string, segment string, id string, term string, row string"


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def documents(spark, texts, partitions=3):
    """Rows with columns of which some are named like those that the library adds."""
    rows = [(i, t, "x", "y", "z", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC).repartition(partitions)


def made_up_texts(n, seed=5):
    draw = random.Random(seed)
    words = [f"W{i}" for i in range(60)] + ["Émile", "ÉMILE", "naïve", "日本", "x_y", "don't"]
    weights = [1 / (i + 1) for i in range(len(words))]
    texts = [" ".join(draw.choices(words, weights, k=draw.choice([1, 5, 40, 200]))) for _ in range(n)]
    return [None, "", " \t.,", "W0", "w0", *texts, texts[0], texts[0], " ".join(words * 60)]


@pytest.mark.parametrize("text", [None, "", "a-B_c", "Ünï x 1,5", "\U0001f600a\x7fb", "[A]`Z{z}"])
def test_terms_equal_the_pattern(text):
    assert [t.decode() for t in split_terms(text)] == terms(text)


def best_by_scoring_all(texts, query, k):
    docs = [collections.Counter(terms(t)) for t in texts]
    n, total = sum(map(bool, docs)), sum(d.total() for d in docs)
    held = collections.Counter(t for d in docs for t in d)
    found = []
    for i, doc in enumerate(docs):
        m = 25 + 75 * doc.total() * n // total
        score = sum(
            math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * doc[t] // (1000 * doc[t] + 8 * m))
            for t in terms(query) if t in doc
        )
        if score > 0:
            found.append((-score, i))
    return [(i, -score) for score, i in sorted(found)[:k]]


@pytest.mark.parametrize("most_docs", [40, 100_000])
def test_search_equals_scoring_all(spark, most_docs):
    texts = made_up_texts(700)
    queries = ["w1 w2 w3", "W50 émile w50", "w0", "日本 w59 nothing", "", None, "missing", " ".join(f"w{i}" for i in range(60))]
    items = spark.createDataFrame(list(enumerate(queries)), "item_id long, text string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        rows = search(index_terms(documents(spark, texts), most_docs=most_docs), items, k=7, together=3).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for number, query in enumerate(queries):
        own = sorted((r["rank"], r["id"], r["score"]) for r in rows if r["query"] == number)
        assert [r[0] for r in own] == list(range(1, len(own) + 1))
        assert [r[1:] for r in own] == best_by_scoring_all(texts, query, 7)


def test_search_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert search(index_terms(none), items).collect() == []
    assert search(index_terms(documents(spark, ["w1", None])), items.limit(0)).collect() == []
    assert search(index_terms(documents(spark, [None, ""])), items).collect() == []


def hits_by_comparing_all(text, items, window):
    words, hit, found = terms(text), set(), set()
    for item, content in items:
        own = terms(content)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for j in range(len(words) - size + 1):
                if words[j : j + size] == own[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(item)
    return len(words), len(hit), sorted(found - {None})


@pytest.mark.parametrize("window,shingle", [(10, 5), (4, 4), (3, 5)])
def test_passages_equal_comparing_all(spark, window, shingle):
    texts = made_up_texts(60)
    draw = random.Random(7)
    items = [(1, "w0"), (2, None), (3, ""), (4, "W1, w0"), (None, "w2 w0 w1"), (5, "W3 w3 w3 w3 w3 w3 w3 w3 w3 w3 w3 w3")]
    for number in range(10, 25):  # passages of documents, some twice and some with a changed word
        words = terms(texts[10 + number % 12])
        start = draw.randrange(max(1, len(words) - 20))
        part = words[start : start + 20]
        items.append((number, " ".join(part)))
        items.append((100 + number, "; ".join([*part[:9], "changed", *part[10:]])))
    texts.append("before " + " w3" * 30 + " after")
    found = find_passages(
        documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"), window, shingle
    )
    assert {r["id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found.collect()} == {
        i: hits_by_comparing_all(t, items, window) for i, t in enumerate(texts)
    }


def test_passages_of_empty_tables(spark):
    docs = documents(spark, ["w1 w2", None])
    items = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert find_passages(docs.limit(0), items).collect() == []
    rows = find_passages(docs, items.limit(0)).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(0, 2, 0, [], []), (1, 0, 0, [], [])]
