"""Continuous loading of default labels delivered as CSV files.

Each batch of files adds the number of label lines by customer and target to a
table of counts, under a folder named by the batch: a batch that is replayed after
a failure replaces its own counts.  The label table and the customers with
conflicting targets follow from these counts, so the order of files doesn't matter.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.plans.ingest import parse_label_lines
from riskloom.sources.sinks import write_parquet
from riskloom.sources.tables import read_stored

COUNT_SCHEMA = "customer_ID string, target int, n_lines bigint, batch_id bigint"


def store_lines(lines: DataFrame, batch_id: int, folder: str) -> None:
    """Write the label counts and the malformed lines of one batch of (file_name, line)."""
    labels, malformed = parse_label_lines(lines)
    counts = labels.groupBy("customer_ID", "target").agg(F.count("*").alias("n_lines"))
    write_parquet(counts, os.path.join(folder, "counts", f"batch_id={batch_id}"))
    write_parquet(malformed, os.path.join(folder, "malformed", f"batch_id={batch_id}"))


def start_label_ingest(spark: SparkSession, source_dir: str, folder: str, files_per_batch: int = 100,
                       available_now: bool = True) -> StreamingQuery:
    """Load label files from ``source_dir`` and its subfolders as they arrive; progress is kept under ``folder``."""
    lines = (spark.readStream.schema("line string").option("maxFilesPerTrigger", files_per_batch)
             .option("recursiveFileLookup", True).text(source_dir).select(F.col("_metadata.file_path").alias("file_name"), "line"))
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    return (lines.writeStream.foreachBatch(lambda batch, number: store_lines(batch, number, folder))
            .option("checkpointLocation", os.path.join(folder, "checkpoint")).trigger(**trigger).start())


def write_label_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write one label for each customer whose lines agree, and the other customers apart, from all lines so far."""
    counts = read_stored(spark, os.path.join(folder, "counts"), COUNT_SCHEMA)
    customers = counts.groupBy("customer_ID").agg(F.min("target").alias("target"), F.max("target").alias("other"),
                                                  F.sum("n_lines").alias("n_lines"))
    write_parquet(customers.where("target != other").select("customer_ID", "n_lines"), os.path.join(folder, "conflicts"))
    path = write_parquet(customers.where("target = other").drop("other"), os.path.join(folder, "labels"))
    return spark.read.parquet(path)
