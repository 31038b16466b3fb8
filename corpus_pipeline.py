"""From raw documents to packed training batches.

Each stage takes all that the one before it kept, and its result is written
before the next one starts.  All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runlens.llm.bpe import encode_texts
from runlens.llm.host_quality import keep_good_documents
from runlens.llm.language_id import keep_known_languages
from runlens.llm.length_buckets import pack_tokens
from runlens.llm.queries import vocabulary_file
from runlens.llm.repeated_passages import remove_repeats
from runlens.llm.similar_texts import keep_one_of_each
from runlens.llm.storage import stored
from runlens.sources.tables import read_table


LANGUAGES = ("en",)


def wanted_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the texts in ``LANGUAGES``, as told by the text and not by its label."""
    return keep_known_languages(docs, languages=LANGUAGES)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop short and repetitive texts, and all texts of hosts full of them."""
    return keep_good_documents(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return keep_one_of_each(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds."""
    return remove_repeats(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Padded batches of BPE tokens: one row per piece of a text, with its tokens."""
    return pack_tokens(encode_texts(docs, vocabulary_file())).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", wanted_languages),
    ("quality", good_quality),
    ("near_copies", one_of_each),
    ("repeated_passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
