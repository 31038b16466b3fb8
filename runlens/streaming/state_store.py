"""Starting streams whose state lies in RocksDB, on the executors' disks."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_with_rocksdb(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream; others of the session keep their own kind of state."""
    usual = spark.conf.get(PROVIDER)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(PROVIDER, usual)
