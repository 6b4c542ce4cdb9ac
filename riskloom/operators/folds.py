"""Stratified, seeded k-fold assignment.

Within each target value the rows are ordered by a seeded hash of their
content (entity key and target, with those as tie-breakers) and dealt out
round-robin: fold = (position - 1) mod k.  Fold sizes per target therefore
differ by at most one, and the assignment depends only on seed, k and row
content.  Positions come from the bucketed global ranking, so a target class
holding most rows is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from riskloom.operators.ranking import ranked_running_totals


def assign_folds(rows: DataFrame, k: int = 2, seed: int = 42, key: str = "customer_ID",
                 label: str = "target", rows_per_bucket: int | None = None) -> DataFrame:
    if k < 2:
        raise ValueError("k must be at least 2")
    h = F.xxhash64(F.lit(seed), F.col(key), F.col(label))
    keyed = rows.withColumn("_shuffle", h)
    r = ranked_running_totals(keyed, [label], [F.col("_shuffle"), F.col(key), F.col(label)],
                              {}, rows_per_bucket=rows_per_bucket)
    return r.withColumn("fold", F.pmod(F.col("rank") - 1, F.lit(k)).cast("int")).drop("_shuffle", "rank", "group_rows")
