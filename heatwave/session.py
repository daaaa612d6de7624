"""Session settings and shared work folders."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job here relies on: UTC so that epoch seconds and
# timestamps convert without a local offset, adaptive execution so that
# shuffles are coalesced and skewed partitions split at run time, and small
# file splits, as a task holds what it sends to a large shuffle in memory: a
# reading takes 9 bytes on disk but over 100 there.
RECOMMENDED_CONF = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings in ``RECOMMENDED_CONF`` to a live session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Streaming checkpoints and tables written to cut lineage go below it, so
    they survive the loss of any executor.  The folder is read from the
    session; jobs never invent a machine-local one.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; streaming jobs and lineage cuts "
            "need a shared folder (set it on the session or call "
            "spark.sparkContext.setCheckpointDir)"
        )
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the session's checkpoint folder: a reliable
    copy that cuts lineage, so later consumers neither recompute it nor lose
    it with an executor.  Applies ``spark.checkpoint.dir`` to the context
    first when only the session setting names it, and raises an error if
    nothing names a folder."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Remove each query's shuffle files as soon as it ends.  For loops that run
    many small queries and keep their results in the checkpoint folder: their
    files would otherwise stay until the driver next collects garbage.  Start no
    frame twice inside, as its stages would run again."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in its file system."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the checkpoint root and read back, so
    that later steps neither recompute it nor lose it with an executor.  Unlike
    a checkpoint it is computed once, and later steps read only the columns
    they use."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
