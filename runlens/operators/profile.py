"""Counts that describe each column of a table."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_columns(df: DataFrame) -> DataFrame:
    """``column_name, rows, nulls, distinct_values``, one row per column of ``df``.

    Columns of one type are counted together, so a columnar table is read once
    in all, and a shuffle carries each column's different values with their
    counts.  Values are equal as they are in grouping: text is compared
    exactly, NaN equals NaN, and 0.0 equals -0.0.
    """
    numbered = df.toDF(*map(str, range(len(df.columns))))
    alike = defaultdict(list)
    for field in numbered.schema.fields:
        alike[field.dataType.simpleString()].append(field.name)

    def counts(columns: list[str]) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(int(c)).alias("at"), F.col(c).alias("value")) for c in columns])
        values = numbered.select(F.inline(cells)).groupBy("at", "value").agg(F.count(F.lit(1)).alias("n"))
        return values.select("at", "n", F.col("value").isNull().alias("is_null"))

    names = F.array(*map(F.lit, df.columns))
    # a value that occurs 0 times, for tables without rows
    none = df.sparkSession.range(1).select(F.posexplode(names).alias("at", "name")).select(
        "at", F.lit(0).cast("long").alias("n"), F.lit(True).alias("is_null")
    )
    return (
        reduce(DataFrame.unionAll, map(counts, alike.values()), none)
        .groupBy("at")
        .agg(F.sum("n").alias("rows"), F.sum(F.when(F.col("is_null"), F.col("n")).otherwise(0)).alias("nulls"),
             F.count_if(~F.col("is_null")).alias("distinct_values"))
        .select(F.get(names, F.col("at")).alias("column_name"), "rows", "nulls", "distinct_values")
    )
