"""Table lineage of submitted SQL: which catalog tables each statement reads and writes.

Names are found with regular expressions on the JVM (no SQL parser): the
text after ``FROM``/``JOIN``, further names after commas and the source of a
``MERGE`` are read, the target of ``INSERT``, ``CREATE
TABLE/VIEW``, ``MERGE INTO``, ``UPDATE``, ``DELETE FROM``, ``DROP``,
``TRUNCATE`` and ``ALTER TABLE`` is written.  Comments and string literals are removed first,
common-table-expression names are not tables, and names are compared
without back-quotes and in lower case, as Spark resolves them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.operators.run_status import distinct_runs
from runlens.sources.tables import read_table

# One (possibly qualified, possibly back-quoted) table name.
PART = r"(?:`[^`]+`|[^\s,;()`'\".])+"
NAME = "(" + PART + r"(?:\." + PART + ")*)"
WRITE = (
    r"(?is)\b(?:INSERT\s+(?:INTO|OVERWRITE)(?:\s+TABLE)?"
    r"|CREATE\s+(?:OR\s+REPLACE\s+)?(?:GLOBAL\s+)?(?:TEMPORARY\s+|TEMP\s+|EXTERNAL\s+)?(?:TABLE|VIEW)(?:\s+IF\s+NOT\s+EXISTS)?"
    r"|MERGE\s+INTO|(?:^|;)\s*UPDATE|(?:^|;)\s*DELETE\s+FROM|DROP\s+(?:TABLE|VIEW)(?:\s+IF\s+EXISTS)?|TRUNCATE\s+TABLE|ALTER\s+TABLE)\s+"
    + NAME
)
READ = r"(?is)\b(?:FROM|JOIN)\s+" + NAME
PLAIN_NAME = "(?:" + NAME[1:]
MERGE_SOURCE = r"(?is)\bMERGE\s+INTO\s+" + PLAIN_NAME + r"(?:\s+(?:AS\s+)?\w+)?\s+USING\s+" + NAME
# FROM a x, b AS y: every item is a name with an optional alias.
ITEM = r"(?!LATERAL\b)" + PLAIN_NAME + r"(?:\s+(?:AS\s+)?\w+)?"
SOURCE_LIST = r"(?is)\bFROM\s+(" + ITEM + r"(?:\s*,\s*" + ITEM + ")+)"
CTE = r"(?is)(?:\bWITH\s+(?:RECURSIVE\s+)?|,\s*)([A-Za-z_][A-Za-z0-9_]*)\s+AS\s*\("
COMMENTS = r"(?s)--[^\n]*|/\*.*?\*/|'[^'\\]*+(?:\\.[^'\\]*+)*+'|\"[^\"\\]*+(?:\\.[^\"\\]*+)*+\""


def _clean(names: Column) -> Column:
    return F.transform(names, lambda n: F.lower(F.regexp_replace(n, "`", "")))


def table_references(sql: Column) -> Column:
    """``array<struct<table_name, access>>`` of the tables one SQL text reads and writes."""
    text = F.regexp_replace(sql, COMMENTS, " ")
    writes = _clean(F.regexp_extract_all(text, F.lit(WRITE), 1))
    ctes = _clean(F.regexp_extract_all(text, F.lit(CTE), 1))
    # A DELETE's FROM names its target, not a source.
    reads_text = F.regexp_replace(text, r"(?i)\bDELETE\s+FROM\b", "DELETE ")
    listed = F.flatten(F.transform(F.regexp_extract_all(reads_text, F.lit(SOURCE_LIST), 1), lambda x: F.split(x, r"\s*,\s*")))
    sources = F.concat(
        F.regexp_extract_all(reads_text, F.lit(READ), 1),
        F.regexp_extract_all(reads_text, F.lit(MERGE_SOURCE), 1),
        F.transform(listed, lambda x: F.regexp_extract(x, NAME, 1)),
    )
    reads = F.array_except(_clean(sources), ctes)
    return F.concat(_as_refs(reads, "read"), _as_refs(writes, "write"))


def _as_refs(names: Column, access: str) -> Column:
    return F.transform(
        F.array_distinct(names), lambda n: F.struct(n.alias("table_name"), F.lit(access).alias("access"))
    )


def sql_table_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per submitted SQL run, table and access (``read`` or ``write``)."""
    runs = distinct_runs(read_table(spark, data_dir, "job_runs"), "sql_text").where(
        F.col("sql_text").isNotNull()
    )
    refs = runs.select("job_run_id", F.explode(table_references(F.col("sql_text"))).alias("r"))
    return refs.select("job_run_id", "r.table_name", "r.access").where(F.col("table_name") != "")
