"""Exact running totals over a global order, without a single-task window.

A running sum "in score order over the whole group" is the heart of the
weighted Gini and top-fraction metrics.  Written as a window with no (or a
very coarse) partition key it would move every row of a group into one task.
Instead:

1. ``repartitionByRange`` over (group, order keys): Spark samples the keys and
   cuts the rows into contiguous, balanced ranges, so even a score shared by
   a large share of the rows is split (the order keys include the entity key
   as tie-breaker).  The range index (``spark_partition_id``) is the bucket;
   the bucketed rows are checkpointed to the shared checkpoint folder, which
   fixes the bucket of every row and cuts the lineage.
2. Each bucket is sorted where it is and gets its own running sums on the way, so
   the rows are shuffled only once.
3. Per (group, bucket) totals are aggregated (a table of at most buckets +
   groups rows) and turned into offsets with a small window; that table is
   broadcast back and makes the sums global.  Its size is bounded by the bucket
   count we chose, not by the data.

Rows should be narrow, as they are sorted and pass through Arrow.
The result is exact and does not depend on input order or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from riskloom.session import ensure_checkpoint_dir, materialize, shuffle_partitions


def _running_sums(rows: DataFrame, group_cols: list[str], values: dict[str, str]) -> DataFrame:
    """Add ``name``, the running sum of whole numbers ``value`` within each run of equal groups of a partition, for all ``values``."""
    places = [rows.columns.index(c) for c in group_cols]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, sums = None, dict.fromkeys(values, 0)  # those of the last row so far
        for batch in batches:
            if not batch.num_rows:
                continue
            new = np.zeros(batch.num_rows, bool)
            for place in places:
                codes = batch.column(place).dictionary_encode().indices.fill_null(-1).to_numpy()
                new[1:] |= codes[1:] != codes[:-1]
            first, last = ([batch.column(place)[row].as_py() for place in places] for row in (0, batch.num_rows - 1))
            new[0] = first != group
            starts, run, found = np.flatnonzero(new), np.cumsum(new), []
            for name, value in values.items():
                x = batch[value].fill_null(0).to_numpy()
                total = np.cumsum(x)
                total += np.append(sums[name], x[starts] - total[starts])[run]
                sums[name] = total[-1]
                found.append(pa.array(total))
            group = last
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], [*batch.schema.names, *values])

    return rows.mapInArrow(add, T.StructType([*rows.schema.fields, *[T.StructField(name, T.LongType()) for name in values]]))


def ranked_running_totals(df: DataFrame, group_cols: list[str], order_by: list[Column],
                          values: dict[str, Column], rows_per_bucket: int | None = None) -> DataFrame:
    """Add ``rank`` (1-based within group) and inclusive running sums.

    For every ``name`` in ``values`` the output has ``cum_<name>`` (running
    sum in ``order_by`` order within the group, current row included) and
    ``total_<name>`` (group total); ``group_rows`` is the group's row count.
    ``order_by`` must be a total order within each group; values are whole numbers.  The bucket count is
    the session's shuffle partition count (sized for the data by whoever runs
    the job), or ``ceil(rows / rows_per_bucket)`` when that is given.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    vals = {k: f"_val_{k}" for k in values}
    keyed = df.select("*", F.lit(1).cast("long").alias("_one"), *[v.cast("long").alias(vals[k]) for k, v in values.items()])

    if rows_per_bucket is None:
        n_buckets = max(1, shuffle_partitions(spark))
    else:
        n_buckets = max(1, math.ceil(keyed.count() / max(1, rows_per_bucket)))
    groups = [F.col(g) for g in group_cols]
    ranged = (keyed.repartitionByRange(n_buckets, *groups, *order_by).sortWithinPartitions(*groups, *order_by)
              .withColumn("_bucket", F.spark_partition_id()))
    local = materialize(_running_sums(ranged, group_cols, {"_lrank": "_one"} | {f"_lcum_{k}": vals[k] for k in values}))

    part = [*group_cols, "_bucket"]
    totals = local.groupBy(*part).agg(F.count(F.lit(1)).alias("_b_n"),
                                      *[F.sum(vals[k]).alias(f"_b_{k}") for k in values])
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    cols = ["_b_n"] + [f"_b_{k}" for k in values]
    offsets = totals.select(
        *part,
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"_off{c[2:]}") for c in cols],
        *[F.sum(c).over(whole).alias(f"_tot{c[2:]}") for c in cols],
    )

    # One row per (group, bucket): bounded by the bucket count, safe to broadcast.
    # Group keys may be null (e.g. a pooled row), so match them null-safely.
    offs = offsets.select(*[F.col(c).alias(f"_o_{c}") for c in part],
                          *[c for c in offsets.columns if c not in part])
    cond = [local[c].eqNullSafe(offs[f"_o_{c}"]) for c in part]
    out = local.join(F.broadcast(offs), cond, "inner")
    return out.select(
        *[local[c] for c in df.columns],
        (F.col("_off_n") + F.col("_lrank")).cast("long").alias("rank"),
        *[(F.col(f"_off_{k}") + F.col(f"_lcum_{k}")).alias(f"cum_{k}") for k in values],
        *[F.col(f"_tot_{k}").alias(f"total_{k}") for k in values],
        F.col("_tot_n").cast("long").alias("group_rows"),
    )
