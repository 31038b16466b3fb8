"""Parquet tables of a data folder, as DataFrames or as catalog views."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# The job-history tables this library reads.
HISTORY_TABLES = ("applications", "workflow_tasks", "job_runs", "run_polls", "store_objects")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; Spark prunes columns and pushes filters."""
    return spark.read.parquet(table_path(base_dir, name))


def register_tables(
    spark: SparkSession, base_dir: str, names: Iterable[str] = HISTORY_TABLES
) -> None:
    """Register each Parquet table as a temporary view under its own name."""
    for name in names:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)


def scan(spark: SparkSession, name: str) -> DataFrame:
    """All columns of a catalog table; an unknown name raises AnalysisException."""
    return spark.table(name)
