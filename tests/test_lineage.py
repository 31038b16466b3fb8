"""Table lineage of SQL texts."""

from pyspark.sql import functions as F

from runlens.plans.lineage import table_references

CASES = [
    ("SELECT * FROM lake.orders o JOIN Lake.Users u ON o.id = u.id", {("lake.orders", "read"), ("lake.users", "read")}),
    ("INSERT OVERWRITE TABLE mart.daily PARTITION (dt='x')\nSELECT a FROM lake.`events-v2` -- FROM ignored.t",
     {("mart.daily", "write"), ("lake.events-v2", "read")}),
    ("WITH recent AS (SELECT * FROM lake.clicks) SELECT * FROM recent", {("lake.clicks", "read")}),
    ("CREATE TABLE IF NOT EXISTS mart.x_bak AS SELECT * FROM mart.x; DELETE FROM mart.tmp WHERE a = 1",
     {("mart.x_bak", "write"), ("mart.x", "read"), ("mart.tmp", "write")}),
    ("MERGE INTO t USING s ON t.k = s.k WHEN MATCHED THEN UPDATE SET v = s.v", {("t", "write"), ("s", "read")}),
    ("SELECT * FROM a x, lake.b AS y, c WHERE x.k = y.k ORDER BY 1, 2", {("a", "read"), ("lake.b", "read"), ("c", "read")}),
    ("SELECT 'x FROM hidden' FROM a", {("a", "read")}),
    ("CREATE TABLE t USING parquet AS SELECT * FROM a JOIN b USING (k)", {("t", "write"), ("a", "read"), ("b", "read")}),
    ("SELECT 1 /* FROM not_a_table */", set()),
    ("SELECT * FROM (SELECT * FROM ods.订单明细) q", {("ods.订单明细", "read")}),
]


def test_table_references(spark):
    df = spark.createDataFrame([(i, sql) for i, (sql, _) in enumerate(CASES)], "i int, sql string")
    got = {r.i: {(x.table_name, x.access) for x in r.refs} for r in df.select("i", table_references(F.col("sql")).alias("refs")).collect()}
    for i, (sql, expected) in enumerate(CASES):
        assert got[i] == expected, sql
