"""Session helpers: where jobs keep their output and checkpoints.

Jobs that write tables or cut lineage need a folder every executor can
reach.  That folder is the one the cluster names in ``spark.checkpoint.dir``;
it is read from the session, never invented here.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when neither the SQL conf nor the SparkContext names one, since a
    machine-local fallback would break on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job output"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make the SparkContext use the configured checkpoint folder and return it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/runlens/{job}/{stamp}-{uuid.uuid4().hex[:10]}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Run a block with other session settings; afterwards they are as before."""
    usual = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in usual.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def session_with(spark: SparkSession, values: dict[str, str]) -> SparkSession:
    """A session with the settings of ``spark`` and ``values``, for what outlasts a
    block: a stream lists its files by the settings that its session has then."""
    own = spark.newSession()
    for name, value in {**spark.conf.getAll, **values}.items():
        if own.conf.isModifiable(name):
            own.conf.set(name, value)
    return own


# For folders of many small files.  Opening one costs about as much as reading 64 KB;
# with Spark's own figure, meant for large files, a task takes some 30 of them.  Folders
# are listed by a few tasks, not one each, and no file is asked for the places of its blocks.
SMALL_FILES = {
    "spark.sql.files.openCostInBytes": str(64 << 10),
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    "spark.sql.sources.ignoreDataLocality": "true",
}
