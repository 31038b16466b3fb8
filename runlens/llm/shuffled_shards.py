"""Write a corpus as shuffled shards in two passes.

The first pass scatters records over buckets that fit in memory, by seeded
hashes.  The second shuffles each bucket (Fisher-Yates, Spark's ``shuffle``)
and writes it into the folder of its shard, ``shard=<number>``.  The same files
read with the same settings and seed give the same order.  A record's shard depends on its key and the number of shards
alone: going from n to n + 1 shards, a record either stays or moves to the
new shard, each with the chance that keeps shards even.

Rows: a null key is a key like any other.  Repeated rows share a shard but
scatter over its buckets.  A null text has no bytes.  An empty table gives an
empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runlens.llm.storage import stored
from runlens.session import new_job_dir


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The last j below ``shards`` at which the key draws a number under 1 / (j + 1)."""
    draw = lambda j: F.pmod(F.xxhash64(key, j, F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(shards - 1)), F.lit(0),
        lambda last, j: F.when(draw(j) * (j + 1) < 1, j).otherwise(last),
    )


def write_shards(
    docs: DataFrame, shards: int, size: Column, key_col: str = "doc_id", bucket_bytes: int = 16 << 20, seed: int = 0
) -> DataFrame:
    """The written table: ``shard``, ``bucket``, ``place`` in the bucket, ``record``.

    ``size`` is a record's bytes; buckets hold about ``bucket_bytes`` each.
    """
    spark = docs.sparkSession
    dealt = docs.select(
        shard_of(F.col(key_col), shards, seed).alias("shard"), F.monotonically_increasing_id().alias("number"),
        F.struct(*[F.col(c) for c in docs.columns]).alias("record"),
    )
    # A frequent key fills its shard with more bytes than others have, so each has its own number of buckets.
    filled = docs.groupBy(shard_of(F.col(key_col), shards, seed).alias("shard")).agg(F.sum(size).alias("bytes")).collect()
    buckets = [1] * shards
    for row in filled:
        buckets[row["shard"]] = max(1, math.ceil((row["bytes"] or 0) / bucket_bytes))
    there = F.get(F.array(*map(F.lit, buckets)), F.col("shard"))
    scatter = F.pmod(F.xxhash64("number", F.lit(seed)), there.cast("long")).cast("int")
    read_order = lambda a, b: F.when(a["number"] < b["number"], -1).otherwise(1)
    records = F.array_sort(F.collect_list(F.struct("number", "record")), read_order)
    shuffled = dealt.groupBy("shard", scatter.alias("bucket")).agg(F.shuffle(records, seed).alias("records"))
    written = shuffled.select("shard", "bucket", F.posexplode("records").alias("place", "numbered")).select(
        "shard", "bucket", "place", "numbered.record"
    )
    path = new_job_dir(spark, "shuffled-shards")
    written.write.partitionBy("shard").option("compression", "zstd").parquet(path)
    return spark.read.schema(written.schema).parquet(path)


def slots(written: DataFrame) -> DataFrame:
    """``written`` with ``slot``: the place in the whole shard, gapless from 0.

    A shard's buckets follow one another; only one row per bucket is summed up.
    """
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = stored(  # so that Spark knows its size when it plans the join
        written.groupBy("shard", "bucket").count().select(
            "shard", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")
        ),
        "bucket-starts",
    )
    return written.join(before, ["shard", "bucket"]).withColumn("slot", F.col("before") + F.col("place")).drop("before")
