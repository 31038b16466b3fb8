"""Stages that drop or cut documents, on tables whose columns have unlucky names."""

import pytest
from pyspark.sql import functions as F

from runlens.llm.host_quality import keep_good_documents
from runlens.llm.language_id import has_letter, keep_known_languages
from runlens.llm.repeated_passages import remove_repeats
from runlens.llm.similar_texts import keep_one_of_each
from tests.llm.corpus import SCHEMA, documents

NAMES = ("_id", "_key", "_kept", "_failed", "_host", "late_id", "base_failed", "bad_host", "repeat_id", "kept_text", "id")


@pytest.mark.parametrize("stage", [keep_good_documents, keep_one_of_each, remove_repeats])
def test_other_columns_stay_and_change_nothing(spark, stage):
    docs = spark.createDataFrame(documents(n=25), SCHEMA)
    clashing = docs.select("*", *[F.lit(name).alias(name) for name in NAMES])
    got = stage(clashing)
    assert got.columns == clashing.columns
    rows = sorted(map(tuple, got.collect()), key=repr)
    assert rows == sorted((tuple(r) + NAMES for r in stage(docs).collect()), key=repr) and rows


@pytest.mark.parametrize("text,expected", [("½ ² ①", False), ("123 _", False), ("½ é", True), ("日", True)])
def test_only_letters_make_a_language(text, expected):
    assert has_letter(text) is expected


def test_only_texts_in_the_wanted_languages_stay(spark):
    words = {"en": "the house and the river with many trees", "de": "das schöne Haus und der Fluss mit Bäumen"}
    texts = [(i, " ".join(words[k].split()[i % 5 :] * 3), k) for i, k in enumerate(["en", "de"] * 30)]
    texts += [(98, words["de"], None), (99, words["en"], None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in keep_known_languages(docs, languages=["en"]).collect()}
    assert kept == {i for i, _, k in texts[:60] if k == "en"} | {99}
