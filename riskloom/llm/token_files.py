"""Token ids in word-aligned binary blocks.

A 64-bit word holds a 4-bit selector and 60 bits of data.  The selector says how
many ids share the data and how wide each is, so small ids take less room.  Ids
of 15 bits or more are escapes: their slot is all ones and the id follows in the
block's list of escapes, which keeps at least four ids in every word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from riskloom.llm.shared import slices
from riskloom.llm.text_encoder import ENCODED_DOCUMENTS, shared_encoder

#: Ids in a word and bits of each, by selector.
LAYOUTS = [(4, 15), (5, 12), (6, 10), (7, 8), (8, 7), (10, 6), (12, 5), (15, 4), (20, 3), (30, 2), (60, 1)]
COUNTS = np.array([n for n, _ in LAYOUTS])
ESCAPE = (1 << 15) - 1
BITS = np.array([x.bit_length() for x in range(ESCAPE + 1)], np.uint8)
#: Documents of one block.
BLOCK_DOCUMENTS = 250
BLOCK_SCHEMA = ("shard int, start long, doc_ids array<long>, lengths array<int>, n_ids long, "
                "words binary, escapes binary")


def pack_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(words, escapes) of unsigned ids."""
    slots = np.minimum(ids, ESCAPE).astype(np.uint16)
    padded = np.concatenate([slots, np.zeros(64, np.uint16)])
    widest = {1: BITS[padded]}  # of so many ids from each place on
    for n in (2, 4, 8, 16, 32):
        half = widest[n // 2]
        widest[n] = np.maximum(half, np.concatenate([half[n // 2:], np.zeros(n // 2, np.uint8)]))
    choice = np.zeros(len(ids), np.uint8)
    for selector, (n, bits) in enumerate(LAYOUTS):
        part = 1 << (n.bit_length() - 1)
        most = np.maximum(widest[part][:len(ids)], np.concatenate([widest[part][n - part:], np.zeros(n - part, np.uint8)])[:len(ids)])
        np.maximum(choice, (most <= bits) * np.uint8(selector), out=choice)
    steps, starts, at = COUNTS[choice].tolist(), [], 0
    while at < len(steps):
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, np.int64)
    selectors = choice[starts]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector, (n, bits) in enumerate(LAYOUTS):
        own = np.flatnonzero(selectors == selector)
        data = padded[starts[own][:, None] + np.arange(n)].astype(np.uint64)
        words[own] |= np.bitwise_or.reduce(data << (np.arange(n) * bits).astype(np.uint64), axis=1)
    return words, ids[ids >= ESCAPE].astype(np.uint32)


def unpack_ids(words: np.ndarray, escapes: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` ids of a block."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[selectors])
    out = np.zeros(ends[-1] if len(ends) else 0, np.uint32)
    for selector, (n, bits) in enumerate(LAYOUTS):
        own = np.flatnonzero(selectors == selector)
        data = words[own][:, None] >> (np.arange(n) * bits).astype(np.uint64) & np.uint64((1 << bits) - 1)
        out[(ends[own] - n)[:, None] + np.arange(n)] = data
    out = out[:count]
    out[out == ESCAPE] = escapes
    return out


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int, key: str = "doc_id",
                      text: str = "text") -> None:
    """Write the ids of all texts in ascending order of ``key``, each text followed by ``end_id``.

    A null text counts as empty and gives the end id alone.  Rows with equal
    keys are kept and ordered by text; null keys come first.  ``path`` becomes a
    Parquet folder with one row for each block of documents, written by Spark so
    that any shared storage serves and a lost task leaves nothing behind.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, start = shared_encoder(definition), np.array([end_id], np.uint32).tobytes(), 0
        for batch in slices(batches, ENCODED_DOCUMENTS):
            keys, texts = batch["id"].to_pylist(), [x + end for x in encoder(batch["text"])]
            for at in range(0, len(texts), BLOCK_DOCUMENTS):
                coded = texts[at:at + BLOCK_DOCUMENTS]
                ids = np.frombuffer(b"".join(coded), np.uint32)
                words, escapes = pack_ids(ids)
                yield pa.RecordBatch.from_pylist([{
                    "shard": TaskContext.get().partitionId(), "start": start, "doc_ids": keys[at:at + BLOCK_DOCUMENTS],
                    "lengths": [len(x) // 4 for x in coded], "n_ids": len(ids),
                    "words": words.astype("<u8").tobytes(), "escapes": escapes.astype("<u4").tobytes()}], schema=schema)
                start += len(ids)

    schema = pa.schema([("shard", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int32())), ("n_ids", pa.int64()), ("words", pa.binary()),
                        ("escapes", pa.binary())])
    (docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id", "text")
     .mapInArrow(encode, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path))


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """(key, start, ids) of every document: its ids as little-endian unsigned 32-bit integers, and how many precede them.

    Only the totals of the shards are added up in one place, one row for each
    task that wrote the files.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 8):
            for block in batch.to_pylist():
                ids = unpack_ids(np.frombuffer(block["words"], "<u8"), np.frombuffer(block["escapes"], "<u4"),
                                 block["n_ids"]).astype("<u4").tobytes()
                ends = np.cumsum([0, *block["lengths"]])
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([block["shard"]] * (len(ends) - 1), pa.int32()),
                    "id": pa.array(block["doc_ids"], pa.int64()), "first": pa.array(ends[:-1] + block["start"], pa.int64()),
                    "ids": pa.array([ids[4 * a:4 * b] for a, b in zip(ends, ends[1:])], pa.binary())})

    blocks = spark.read.parquet(path)
    totals = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = totals.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    return (blocks.mapInArrow(decode, "shard int, id long, first long, ids binary")
            .join(F.broadcast(before), "shard")
            .select(F.col("id").alias(key), (F.col("before") + F.col("first")).alias("start"), "ids"))
