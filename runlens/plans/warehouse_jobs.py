"""Scheduled jobs on the warehouse's own tables: column profiles, the monthly
sales mart and the export of a query's result."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.operators.csv_export import read_csv, write_csv
from runlens.operators.profile import profile_columns
from runlens.operators.sql import run_sql
from runlens.operators.writes import write_table
from runlens.session import new_job_dir
from runlens.sources.tables import read_table, register_tables, scan

PROFILED = ("job_runs", "run_polls", "executor_events", "customer", "orders", "lineitem", "events")

# Every statement ever submitted, for readers outside the warehouse.
SUBMITTED_SQL = "SELECT DISTINCT job_run_id, job_name, sql_text, submitted_at FROM job_runs"


def table_profile(spark: SparkSession, data_dir: str, tables: Sequence[str] = PROFILED) -> DataFrame:
    """Rows, nulls and distinct values of every column of ``tables``, stored as
    the catalog table ``table_profile``."""
    register_tables(spark, data_dir, tables)
    profiles = [profile_columns(scan(spark, t)).select(F.lit(t).alias("table_name"), "*") for t in tables]
    write_table(
        reduce(DataFrame.unionAll, profiles).coalesce(1), "table_profile", "overwrite",
        location=new_job_dir(spark, "table_profile"),
    )
    return spark.table("table_profile")


def sales_by_month(
    lineitem: DataFrame, orders: DataFrame, customer: DataFrame, nation: DataFrame, region: DataFrame
) -> DataFrame:
    """Order lines, orders and revenue per month, region and market segment.

    Lines are summed per order before they meet it, on the key that the join
    needs anyway.  Lines with a missing key count under null.
    """
    sold = lineitem.groupBy("l_orderkey").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("l_extendedprice") * (1 - F.col("l_discount"))).alias("revenue"),
    )
    places = nation.join(region, nation["n_regionkey"] == region["r_regionkey"], "left").select("n_nationkey", "r_name")
    buyers = customer.join(places, customer["c_nationkey"] == places["n_nationkey"], "left")
    return (
        sold.join(orders, sold["l_orderkey"] == orders["o_orderkey"], "left")
        .join(buyers, orders["o_custkey"] == buyers["c_custkey"], "left")
        .groupBy(
            F.trunc("o_orderdate", "month").alias("month"), F.col("r_name").alias("region"),
            F.col("c_mktsegment").alias("segment"),
        )
        .agg(F.sum("lines").alias("lines"), F.count("l_orderkey").alias("orders"), F.sum("revenue").alias("revenue"))
    )


def sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly sales mart, stored as the catalog table ``sales_mart``."""
    tables = [read_table(spark, data_dir, t) for t in ("lineitem", "orders", "customer", "nation", "region")]
    write_table(sales_by_month(*tables), "sales_mart", "overwrite", location=new_job_dir(spark, "sales_mart"))
    return spark.table("sales_mart")


def exported_statements(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export every submitted statement as CSV files; returns the rows read back from them."""
    register_tables(spark, data_dir, ("job_runs",))
    path = out_dir or new_job_dir(spark, "submitted_statements")
    result = run_sql(spark, SUBMITTED_SQL)
    write_csv(result, path)
    return read_csv(spark, path, result.schema)
