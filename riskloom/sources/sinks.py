"""Writers for feature tables, prediction files and job outputs.

Output folders come from the caller.  When a job needs a default location it
asks ``output_root``: the ``riskloom.output.dir`` session setting, else a
folder under the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import checkpoint_dir

OUTPUT_CONF = "riskloom.output.dir"


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_CONF, None)
    if root:
        return root
    ckpt = checkpoint_dir(spark)
    if not ckpt:
        raise RuntimeError(
            f"set {OUTPUT_CONF} or spark.checkpoint.dir to a shared folder for job outputs")
    return os.path.join(ckpt, "riskloom-output")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the output root."""
    return os.path.join(output_root(spark), job, uuid.uuid4().hex)


def write_parquet(df: DataFrame, path: str) -> str:
    """Write a table, replacing any earlier output at that path."""
    df.write.mode("overwrite").parquet(path)
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """Write a CSV folder with a header line in every part file; white space around values is kept."""
    (df.write.mode("overwrite").option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))
    return path

