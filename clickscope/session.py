"""Session-level helpers: where jobs may write, and per-session settings.

Jobs that write intermediate or output tables put them below the shared folder the
cluster names in ``spark.checkpoint.dir``. On a cluster that folder is on shared
storage, so a lost executor or a restarted driver finds the files again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder configured for checkpoints, without a trailing slash.

    Reads ``spark.checkpoint.dir`` from the session, falling back to the folder set
    with ``SparkContext.setCheckpointDir``. Raises if neither is set, because a
    machine-local temporary folder is not safe on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared folder configured: set spark.checkpoint.dir "
            "(or call SparkContext.setCheckpointDir) before running jobs that write"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/clickscope/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` use the configured shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))


def materialize(df, name: str):
    """Write ``df`` as Parquet below the checkpoint root and return it read back.

    Cuts a long lineage (for example the feature windows) before a job reads the
    table several times: a lost executor then rereads files instead of recomputing
    the whole plan.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give the session's setting ``name`` another value within the block.

    Threads that do so side by side need the same block around them all.
    """
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def small_file_splits(spark: SparkSession):
    """Within the block, each task reads at most 32 MB of files.

    For jobs that hold their input in memory, where rows take many times their space in files.
    """
    return setting(spark, "spark.sql.files.maxPartitionBytes", "32m")
