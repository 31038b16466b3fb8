"""Word count: tokens split on space, tab, newline, carriage return and form feed.

Case, punctuation and Unicode are kept.  Tokens are exploded and counted
with a partial aggregate, so very frequent words are combined per task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.text import words


def word_count(df: DataFrame, text_col: str | Column) -> DataFrame:
    """``(word string, n bigint)`` over a text column; null and empty texts add nothing."""
    text = F.col(text_col) if isinstance(text_col, str) else text_col
    return (
        df.select(F.explode(words(text)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def read_text_folder(spark, folder: str) -> DataFrame:
    """Every text file under ``folder`` (recursively), one row per line in ``value``."""
    return spark.read.option("recursiveFileLookup", "true").text(folder)
