"""Session helpers.

``checkpoint_dir`` reads the cluster's shared checkpoint folder from the
session; jobs that cut lineage call ``materialize`` (or
``ensure_checkpoint_dir`` first) so that ``DataFrame.checkpoint()`` writes
there.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    return sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``spark.checkpoint.dir`` the RDD checkpoint folder; it must be set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder, computing it once, and read it from there.

    An eager checkpoint runs the plan once to count it and again to write the
    files.  Persisting first lets the writing pass read the cached blocks
    (blocks lost with an executor are recomputed from the lineage); the cache
    is released as soon as the files exist, and the returned frame's lineage
    starts at them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
