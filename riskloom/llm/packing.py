"""Packing documents into training sequences by sums of squares.

A document goes to the open sequence for which the squared counts of open
sequences, taken over all remaining gaps, become smallest.  That keeps gaps of
many sizes open, so later documents find one that they fill exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from riskloom.llm.shared import slices, staged
from riskloom.llm.text_encoder import ENCODED_DOCUMENTS, shared_encoder

#: Pieces that one task packs together; what it leaves open is packed again with the rest of other tasks.
GROUP_ROWS = 4096


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each length; the longest are placed first."""
    open_by_gap = np.zeros(capacity + 1, np.int64)
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset, made = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        # moving one sequence from gap g to g - size changes the sum of squares by 2 (n[g - size] - n[g]) + 2
        change = 2 * (open_by_gap[:capacity + 1 - size] - open_by_gap[size:]) + 2
        change[open_by_gap[size:] == 0] = np.iinfo(np.int64).max
        if open_by_gap[size]:
            change[0] = 1 - 2 * open_by_gap[size]  # a full sequence leaves the sum
        change[capacity - size] = 2 * open_by_gap[capacity - size] + 1 if size < capacity else 0  # a new sequence
        gap = int(change.argmin()) + size
        if gap == capacity:
            sequence[i], made = made, made + 1
        else:
            sequence[i] = waiting[gap].pop()
            open_by_gap[gap] -= 1
        offset[i] = capacity - gap
        if gap > size:
            open_by_gap[gap - size] += 1
            waiting[gap - size].append(int(sequence[i]))
    return sequence, offset


def token_pieces(docs: DataFrame, definition: str, end_id: int, capacity: int, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """(key, piece, start, length, ids) of every text (null: empty) with ``end_id`` after it.

    Only texts of more than ``capacity`` ids are cut, into pieces of that many;
    ``ids`` holds little-endian unsigned 32-bit integers.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = shared_encoder(definition), np.array([end_id], np.uint32).tobytes()
        for batch in slices(batches, ENCODED_DOCUMENTS):
            rows = [(key, at, coded[4 * at:4 * (at + capacity)])
                    for key, ids in zip(batch["id"].to_pylist(), encoder(batch["text"]))
                    for coded in [ids + end] for at in range(0, len(coded) // 4, capacity)]
            keys, starts, ids = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_pydict({
                "id": pa.array(keys, pa.int64()), "piece": pa.array([s // capacity for s in starts], pa.int32()),
                "start": pa.array(starts, pa.int64()), "length": pa.array([len(x) // 4 for x in ids], pa.int64()),
                "ids": pa.array(ids, pa.binary())})

    return (docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
            .mapInArrow(encode, "id long, piece int, start long, length long, ids binary").withColumnRenamed("id", key))


def pack(pieces: DataFrame, capacity: int, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: sequences of at most ``capacity`` without gaps inside.

    Needs a column ``length`` of 1 to ``capacity`` and replaces columns named
    as its own.  Pieces are dealt at random into groups that pack on their own,
    longest first.  Sequences that a group leaves open are then packed once
    more, whole, with those of other groups, so few stay open at any size.
    """
    pieces = staged(pieces.drop("sequence_id", "offset").withColumn("piece_row", F.monotonically_increasing_id()),
                    "packing_pieces")

    def packed(rows: DataFrame, name: str) -> DataFrame:
        """(row, name_group, name_sequence, name_offset) for ``rows`` (row, length)."""
        groups = max(1, -(-rows.count() // group_rows))

        def fill(table: pa.Table) -> pa.Table:
            sequence, offset = place(table["length"].to_numpy(), capacity)
            return pa.table({"row": table["row"], "length": table["length"], f"{name}": pa.array(
                table["group"].to_numpy() * (1 << 32) + sequence), f"{name}_offset": offset})

        return staged(rows.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups))).groupBy("group")
                      .applyInArrow(fill, f"row long, length long, {name} long, {name}_offset long"), "packing_places")

    first = packed(pieces.select(F.col("piece_row").alias("row"), "length"), "first")
    filled = first.groupBy("first").agg(F.sum("length").alias("length"))
    again = packed(filled.where(F.col("length") < capacity).select(F.col("first").alias("row"), "length"), "second")
    moved = again.select(F.col("row").alias("first"), "second", "second_offset")
    places = (first.join(moved, "first", "left")
              .select(F.col("row").alias("piece_row"),
                      # sequences of the second pass get numbers of their own below zero
                      F.coalesce(-1 - F.col("second"), "first").alias("sequence_id"),
                      (F.col("first_offset") + F.coalesce("second_offset", F.lit(0))).alias("offset")))
    return pieces.join(places, "piece_row").drop("piece_row")
