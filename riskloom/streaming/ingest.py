"""Continuous statement ingest with Structured Streaming.

Two streaming queries read the arriving extract files with the declared
schema: one appends every invalid row, with its reason, to the quarantine;
the other appends each distinct valid row (NaN read as missing) to the clean
statement table.  Re-deliveries are removed by streaming de-duplication on
(statement_id, loaded_at), whose state lives in the query checkpoint, so a
copy arriving in a later batch is still dropped.  Both sinks are Parquet file
sinks, which commit each batch exactly once through their checkpoints: a
restarted query resumes where it stopped, losing and repeating nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.quality import quarantined_statements, statement_reason, with_nan_null
from riskloom.spec import card_statement_schema


def start_statement_ingest(spark: SparkSession, source_dir: str, clean_path: str, quarantine_path: str,
                           checkpoint_root: str, files_per_batch: int = 1,
                           available_now: bool = True) -> list[StreamingQuery]:
    """Start the clean and quarantine streams; returns both queries."""
    raw = (spark.readStream.schema(card_statement_schema())
           .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}

    clean = with_nan_null(raw.where(statement_reason().isNull())).dropDuplicates(["statement_id", "loaded_at"])
    q_clean = (clean.writeStream.format("parquet").outputMode("append")
               .option("checkpointLocation", os.path.join(checkpoint_root, "clean"))
               .trigger(**trigger).start(clean_path))

    bad = quarantined_statements(raw)
    q_bad = (bad.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", os.path.join(checkpoint_root, "quarantine"))
             .trigger(**trigger).start(quarantine_path))
    return [q_clean, q_bad]


def run_statement_ingest(spark: SparkSession, source_dir: str, clean_path: str, quarantine_path: str,
                         checkpoint_root: str, files_per_batch: int = 1) -> None:
    """Process everything that has arrived, then stop."""
    for q in start_statement_ingest(spark, source_dir, clean_path, quarantine_path, checkpoint_root,
                                    files_per_batch, available_now=True):
        q.awaitTermination()
