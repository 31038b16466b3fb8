"""Store results as tables: create, append and partition overwrite by column name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

MODES = ("create", "append", "overwrite", "overwrite_partitions")


def table_columns(spark: SparkSession, path: str) -> list[str] | None:
    """Columns of the Parquet table at ``path``, or None if there is none."""
    try:
        return spark.read.parquet(path).columns
    except AnalysisException:
        return None


def _files(spark: SparkSession, path: str) -> set[str]:
    """Files of the table at ``path``, from a listing; none is opened."""
    try:
        return set(spark.read.schema("none int").parquet(path).inputFiles())
    except AnalysisException:
        return set()


def replace_slices(df: DataFrame, path: str, column: str, owned: Sequence[str]) -> None:
    """Overwrite the partitions ``owned`` of the table at ``path`` with ``df``.

    Owned partitions for which ``df`` has no rows become empty; others stay.
    ``df`` is computed once, by the write.  A partition that the write replaced
    has new files, so one that still has an earlier file got no rows.
    """
    spark = df.sparkSession
    earlier = _files(spark, path)
    write_table(df, path, "overwrite_partitions", partition_by=[column])
    if earlier:
        left = {file.rsplit("/", 2)[-2] for file in earlier & _files(spark, path)}
        for folder in sorted(left & {f"{column}={name}" for name in owned}):
            df.drop(column).limit(0).write.mode("overwrite").parquet(f"{path}/{folder}")


def split_by(df: DataFrame, test: Column, name: str, path: str) -> DataFrame:
    """Store ``df`` once, with the rows that pass ``test`` and the others in
    partitions of their own, ``name=true`` and ``name=false``; returns the table."""
    marked = df.withColumn(name, F.coalesce(test, F.lit(False)))
    marked.write.mode("overwrite").partitionBy(name).parquet(path)
    return df.sparkSession.read.schema(marked.schema).parquet(path)


def write_table(
    df: DataFrame,
    target: str,
    mode: str = "create",
    partition_by: Sequence[str] = (),
    location: str | None = None,
) -> None:
    """Write ``df`` as the Parquet table ``target``: a path if it holds a
    slash, else the name of a catalog table, such as ``mart.daily_orders``.

    ``create`` fails if the table exists; ``append`` adds rows;
    ``overwrite`` replaces everything; ``overwrite_partitions`` replaces only
    the partitions present in ``df`` (a rerun of one slice leaves the others
    as they were).  Columns are always matched by name: when the table exists
    its column order is applied first, so input column order never matters.
    A new catalog table keeps its files in ``location``, or in the warehouse.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    spark = df.sparkSession
    named = "/" not in target
    if named:
        existing = spark.table(target).columns if spark.catalog.tableExists(target) else None
    else:
        existing = table_columns(spark, target)
    if existing is not None and mode != "overwrite":
        missing = set(existing) ^ set(df.columns)
        if missing:
            raise ValueError(f"columns differ from the table {target}: {sorted(missing)}")
        df = df.select(*existing)
    writer = df.write.format("parquet")
    if mode == "overwrite_partitions":
        if named and existing is not None:
            # For catalog tables only the session's setting counts.
            setting = "spark.sql.sources.partitionOverwriteMode"
            usual = spark.conf.get(setting)
            spark.conf.set(setting, "dynamic")
            try:
                writer.insertInto(target, overwrite=True)
            finally:
                spark.conf.set(setting, usual)
            return
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.mode({"create": "errorifexists", "append": "append"}.get(mode, "overwrite"))
    if named:
        if location:
            writer = writer.option("path", location)
        writer.saveAsTable(target)
    else:
        writer.save(target)
