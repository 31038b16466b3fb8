"""The job runners on the shared order and event tables.

Each job drives one runner (a bound SQL statement, a scan, a limit, a user
function, a table write, a statement list, a word count, a time slice) over
catalog tables, the way a user of the submission client runs their own
queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.operators.sampling import limit_rows
from runlens.operators.slices import time_slice
from runlens.operators.sql import run_job, run_script, run_sql, run_workflow
from runlens.operators.wordcount import word_count
from runlens.operators.writes import write_table
from runlens.session import new_job_dir
from runlens.sources.tables import read_table, register_tables, scan

ORDER_TABLES = ("orders", "customer", "nation", "events", "documents")

# Orders in one status per customer nation; :status is bound at run time.
ORDERS_PER_NATION_SQL = """SELECT n.n_name AS nation, count(*) AS orders
FROM orders o
JOIN customer c ON c.c_custkey = o.o_custkey
JOIN nation n ON n.n_nationkey = c.c_nationkey
WHERE o.o_orderstatus = :status
GROUP BY n.n_name"""

# A view of the error events, then events per user from it.
ERROR_EVENTS_SCRIPT = (
    "CREATE OR REPLACE TEMPORARY VIEW error_events AS SELECT * FROM events WHERE event_type = 'error'",
    "SELECT user_id, count(*) AS events FROM error_events GROUP BY user_id",
)


def orders_per_nation(spark: SparkSession, data_dir: str, status: str = "F") -> DataFrame:
    """One SQL statement with a bound value over three catalog tables."""
    register_tables(spark, data_dir, ("orders", "customer", "nation"))
    return run_sql(spark, ORDERS_PER_NATION_SQL, {"status": status})


def nation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All columns of a catalog table."""
    register_tables(spark, data_dir, ("nation",))
    return scan(spark, "nation")


def first_orders(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` orders by order key: a repeatable limit."""
    register_tables(spark, data_dir, ("orders",))
    return limit_rows(scan(spark, "orders"), n, order_by=[F.col("o_orderkey")])


def orders_by_segment(orders: DataFrame, customer: DataFrame) -> DataFrame:
    """A user function: orders per market segment of the ordering customer."""
    return (
        orders.join(customer, orders.o_custkey == customer.c_custkey)
        .groupBy("c_mktsegment")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def orders_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a user PySpark function over two catalog tables."""
    register_tables(spark, data_dir, ("orders", "customer"))
    return run_job(spark, orders_by_segment, {"orders": "orders", "customer": "customer"})


def orders_partition_rewrite(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store orders partitioned by status, overwrite the ``F`` partition with
    its own rows (columns given in another order), and read the table back."""
    path = out_dir or new_job_dir(spark, "orders_by_status")
    orders = read_table(spark, data_dir, "orders")
    write_table(orders, path, "create", partition_by=["o_orderstatus"])
    again = orders.where(F.col("o_orderstatus") == "F").select(*reversed(orders.columns))
    write_table(again, path, "overwrite_partitions", partition_by=["o_orderstatus"])
    cols = [c for c in orders.columns if c != "o_orderstatus"]
    return spark.read.schema(orders.select(*cols, "o_orderstatus").schema).parquet(path)


def error_events_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two statements in one session; the last one's rows are the result."""
    register_tables(spark, data_dir, ("events",))
    return run_script(spark, ERROR_EVENTS_SCRIPT)


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over every document text."""
    return word_count(read_table(spark, data_dir, "documents"), "text")


def events_in_slice(
    spark: SparkSession, data_dir: str, schedule_time: str = "2024-01-15 00:00:00", offset_hour: int = 24
) -> DataFrame:
    """The events one daily scheduled run processes."""
    return time_slice(read_table(spark, data_dir, "events"), "ts", schedule_time, offset_hour)


DAILY_ORDERS_SQL = """SELECT CAST(o_orderdate AS DATE) AS order_day, count(*) AS orders, sum(o_totalprice) AS revenue
FROM orders
GROUP BY 1"""


def orders_by_month(daily_orders: DataFrame) -> DataFrame:
    """A user function: daily totals summed by month."""
    return daily_orders.groupBy(F.trunc("order_day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")
    )


def daily_orders_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled two-task workflow: a SQL task stores daily totals as the
    catalog table ``daily_orders``, and a script task sums that table by month.

    Raises with the name of the failed task if one fails.
    """
    register_tables(spark, data_dir, ("orders",))

    def store_days() -> DataFrame:
        days = run_sql(spark, DAILY_ORDERS_SQL)
        write_table(days, "daily_orders", "overwrite", location=new_job_dir(spark, "daily_orders"))
        return spark.table("daily_orders")

    outcome = run_workflow([
        ("SQL task", store_days),
        ("Script task", lambda: run_job(spark, orders_by_month, {"daily_orders": "daily_orders"})),
    ])
    if not outcome.success:
        raise RuntimeError(f"{outcome.details['task']} FAILED: {outcome.error}")
    return outcome.result
