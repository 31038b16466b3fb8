"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from runlens.session import new_job_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and return that table.

    It ends the plan so far: what follows reads files that survive the loss of
    an executor, and several readers don't compute ``df`` again.
    """
    spark = df.sparkSession
    path = new_job_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it if ``df`` has a column of that name."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name = f"_{name}"
    return name
