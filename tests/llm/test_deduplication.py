"""Repeated passages, similar texts and similar vectors against brute force."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from runlens.llm import similar_vectors
from runlens.llm.repeated_passages import find_repeats, merge_windows, remove_repeats
from runlens.llm.similar_texts import keep_one_of_each, link_texts, overlaps
from runlens.llm.similar_vectors import link_vectors
from tests.llm.corpus import SCHEMA, documents


@pytest.fixture(scope="module")
def rows():
    made = documents()
    return [*made, made[3], (None, made[0][1], None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).withColumn("id", F.lit("clash")).withColumn("number", F.lit("clash"))


def words(text):
    return (text or "").encode().split()


def groups(nodes, links):
    """Smallest node that links reach, for every node."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


@pytest.mark.parametrize("window", [50, 6])
def test_words_in_windows_of_earlier_documents_go(docs, rows, window):
    first = {}
    for i, text, *_ in rows:
        own = words(text)
        for at in range(len(own) - window + 1):
            if i is not None:
                key = tuple(own[at : at + window])
                first[key] = min(first.get(key, i), i)
    expected = []
    for i, text, *_ in rows:
        own, gone = words(text), set()
        for at in range(len(own) - window + 1):
            if i is not None and first[tuple(own[at : at + window])] < i:
                gone.update(range(at, at + window))
        kept = b" ".join(w for k, w in enumerate(own) if k not in gone)
        expected.append((i, len(own), len(gone), hashlib.sha256(kept).hexdigest()))
    kept = F.coalesce(F.sha2(F.col("kept_text"), 256), F.col("words_sha256"))
    got = [tuple(r) for r in find_repeats(docs, window=window).select("id", "n_words", "n_removed", kept).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert any(0 < r[2] < r[1] for r in expected)


def test_neighbouring_windows_merge():
    assert merge_windows(np.array([3, 0, 1, 9, 30]), 5) == [(0, 8), (9, 14), (30, 35)]


def test_removing_repeats_keeps_columns_and_other_texts(docs):
    kept = remove_repeats(docs)
    assert kept.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert texts[2006] == "é" * 3000 and 2000 in texts


def shingle_set(text, size):
    own = [w.lower() for w in words(text)]
    return frozenset(tuple(own[i : i + size]) for i in range(max(1, len(own) - size + 1))) if own else frozenset()


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
@pytest.mark.parametrize("block", [1024, 2])
def test_texts_link_exactly_from_the_threshold(docs, rows, block, size, percent):
    sets = {i: shingle_set(t, size) for i, t, *_ in rows if i is not None}
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    expected = groups(sets, links)
    got = {r["id"]: (r["n_shingles"], r["component"]) for r in link_texts(docs, size=size, percent=percent, block=block).collect() if r["id"] is not None}
    assert got == {i: (len(sets[i]), expected[i]) for i in sets}
    assert len(set(expected.values())) < len(sets) - 5


def test_overlaps_are_exact_in_any_number_of_ranges():
    draw = np.random.default_rng(5)
    pool = draw.integers(0, 2**64, 300, np.uint64, endpoint=False)
    sets = [np.unique(draw.choice(pool, k)) for k in (1, 5, 80, 200, 290)]
    expected = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    for most in (7, 100, 1 << 20):
        got = overlaps(sets, width=16, most=most)
        np.fill_diagonal(got, [len(s) for s in sets])
        assert got.tolist() == expected


def test_chains_of_copies_in_large_groups_link_exactly(spark):
    """Texts that drift word by word, so that only neighbours link, and a few that don't."""
    base = [f"w{k}" for k in range(120)]
    drift = [[f"new{k}" if k < 2 * i else w for k, w in enumerate(base)] for i in range(50)]
    apart = [base[:60] + [f"{i}x{k}" for k in range(60)] for i in range(10)]
    made = [(i * 7919 % 997, " ".join(t)) for i, t in enumerate(drift + apart)]
    sets = {i: shingle_set(t, 5) for i, t in made}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    frame = spark.createDataFrame(made, "doc_id long, text string")
    got = {r["id"]: r["component"] for r in link_texts(frame, percent=90, block=4).collect()}
    assert got == groups(sets, links) and len(set(got.values())) == 11


def test_one_text_of_each_group_stays(docs):
    left = keep_one_of_each(docs)
    assert left.columns == docs.columns
    assert left.where("doc_id is not null").select("doc_id").distinct().count() == link_texts(docs).select("component").where("component is not null").distinct().count()


def test_vectors_link_exactly_at_the_threshold(spark):
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 16))
    vectors = [(i, (centres[i % 12] + draw.normal(size=16) * 0.25 * (i % 4)).tolist()) for i in range(300)]
    vectors += [(900 + i, vectors[5][1]) for i in range(40)]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 16), (1003, [float("nan")] * 16), (1004, [None] * 16), (1005, [1.0, 2.0])]
    frame = spark.createDataFrame([*vectors, *odd, (None, vectors[0][1])], "vec_id long, embedding array<double>")
    rows = np.array([v for _, v in vectors])
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    linked = rows @ rows.T >= 0.95
    np.fill_diagonal(linked, False)
    ids = [i for i, _ in vectors]
    expected = groups(ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(linked), strict=True)])
    for block, cells in ((1024, 1024), (16, 1024), (16, 3)):
        got = {r["id"]: (r["n_links"], r["component"], r["kept"]) for r in link_vectors(frame, block=block, most_cells=cells).collect()}
        assert {i: got[i] for i in ids} == {i: (int(n), expected[i], expected[i] == i) for i, n in zip(ids, linked.sum(axis=1), strict=True)}
        assert all(got[i] == (0, i, True) for i, _ in odd)


def test_strips_of_products_join_to_the_same_groups(monkeypatch):
    """Chains of links that run through many strips, within a block and between two."""
    angle = np.random.default_rng(11).permutation(np.r_[np.arange(0, 90) * 0.01, 2 + np.arange(0, 40) * 0.01, 4.0])
    rows = np.c_[np.cos(angle), np.sin(angle)]
    cosine = rows @ rows.T
    np.fill_diagonal(cosine, 0)
    for side in (np.full(len(rows), 2), np.arange(len(rows)) % 2):
        linked = (cosine >= np.cos(0.025)) & ((side[0] == 2) | (side[:, None] != side))
        expected = groups(range(len(rows)), list(zip(*map(np.ndarray.tolist, np.nonzero(linked)), strict=True)))
        table = pa.table({"id": np.arange(len(rows)), "copies": np.ones(len(rows), np.int64), "side": side.astype(np.int32), "vector": pa.array(rows.tolist())})
        for products in (1, 700, 1 << 20):
            monkeypatch.setattr(similar_vectors, "_PRODUCTS", products)
            got = similar_vectors._compare(2, float(np.cos(0.025)))(table).to_pylist()
            assert {r["id"]: (r["links"], r["root"]) for r in got} == {
                i: (int(n), expected[i]) for i, n in enumerate(linked.sum(axis=1)) if n
            }


def test_links_across_cells_of_uneven_vectors(spark):
    """Nearly all variation lies along three of 256 directions, and pairs differ along those."""
    draw = np.random.default_rng(5)
    scale = np.r_[np.ones(3), np.full(253, 0.002)]
    rows = draw.normal(size=(1500, 256)) * scale
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    expected = (rows @ rows.T >= 0.95).sum(axis=1) - 1
    assert {r["id"]: r["n_links"] for r in link_vectors(frame, block=64).collect()} == dict(enumerate(expected.tolist()))


def test_vectors_of_every_length_are_compared(spark):
    vectors = [(i, [1.0, 0.1 * i, 0.0]) for i in range(3)] + [(10, [1.0, 2.0]), (11, [1.0, 2.0]), (12, [1.0, 2.1]), (13, [3.0])]
    got = {r["id"]: (r["n_links"], r["component"]) for r in link_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>")).collect()}
    assert got == {0: (2, 0), 1: (2, 0), 2: (2, 0), 10: (2, 10), 11: (2, 10), 12: (2, 10), 13: (0, 13)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert find_repeats(none).count() == 0
    assert link_texts(none).count() == 0
    assert link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


