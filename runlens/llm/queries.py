"""The corpus operators applied to the tables of a data folder.

Each function reads its whole table and returns one row per row of it, unless
it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.llm.benchmark_passages import find_passages
from runlens.llm.bpe import encode_texts
from runlens.llm.chat_perspectives import join_messages, rotate_perspectives
from runlens.llm.conversation_repair import digest_conversations, repair_conversations
from runlens.llm.host_quality import judge_documents
from runlens.llm.language_id import identify_languages, learn_languages
from runlens.llm.length_buckets import pack_tokens
from runlens.llm.ranked_search import index_terms, search
from runlens.llm.repeated_passages import find_repeats
from runlens.llm.shuffled_shards import shard_of, slots, write_shards
from runlens.llm.similar_texts import link_texts
from runlens.llm.similar_vectors import link_vectors
from runlens.llm.url_filters import host_rule, judge_urls
from runlens.sources.tables import read_table

SHARDS = 40

HOST_RULES = (
    host_rule("block", "net/"),
    host_rule("allow", "example.net/en/"),
    host_rule("block", "example.com/de/"),
    host_rule("allow", "org/fr/"),
)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words each document loses to passages of earlier ones, and what stays."""
    found = find_repeats(read_table(spark, data_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_removed",
        F.coalesce(F.sha2(F.col("kept_text"), 256), F.col("words_sha256")).alias("kept_sha256"), "spans",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document and the verdict of its rules and host."""
    return judge_documents(read_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "host", "host_rate",
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return link_vectors(read_table(spark, data_dir, "embeddings")).select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), "kept"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be used, by their address."""
    return judge_urls(read_table(spark, data_dir, "pages"), HOST_RULES).withColumnRenamed("id", "page_id")


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each conversation as a chat, once per speaker, with the characters to train on."""
    messages = rotate_perspectives(read_table(spark, data_dir, "conversations"))
    return join_messages(messages).withColumnRenamed("conversation", "conv_id")


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digests of each document's BPE tokens and of the text they decode to."""
    docs = read_table(spark, data_dir, "documents")
    return encode_texts(docs, vocabulary_file(), digests=True).withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document stands in 40 shuffled shards, and its shard among 41."""
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long")
    written = slots(write_shards(read_table(spark, data_dir, "documents"), SHARDS, size))
    return written.select("shard", "slot", "record.doc_id", "record.text").select(
        "doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", "slot", shard_of(F.col("doc_id"), SHARDS + 1).alias("grown_shard"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return link_texts(read_table(spark, data_dir, "documents"), size=3, percent=90).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """BPE tokens of all documents in padded batches; one row per piece."""
    tokens = encode_texts(read_table(spark, data_dir, "documents"), vocabulary_file())
    return pack_tokens(tokens).withColumnRenamed("id", "doc_id")


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    index = index_terms(read_table(spark, data_dir, "documents"))
    return search(index, read_table(spark, data_dir, "benchmark")).select(
        F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score"
    )


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the result, for each conversation of ``turns``."""
    report, repaired = repair_conversations(turns)
    digests = digest_conversations(repaired)
    none = F.sha2(F.lit(""), 256)  # of conversations that lost all turns
    return report.join(digests.withColumnRenamed("conversation", "_id"), F.col("_id").eqNullSafe(F.col("conversation")), "left").select(
        F.col("conversation").alias("conv_id"), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
        F.coalesce("sha256", none).alias("repaired_sha256"),
    )


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that each document shares with benchmark items in runs of ten."""
    found = find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
