"""Near-duplicate documents by SimHash fingerprints and one-wildcard signatures.

Fingerprints of up to three different bits share, in one of their two halves,
all bits but one.  So each half is indexed 32 times, each time without one of
its bits, equal signatures are brought together and the distance is verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from riskloom.llm.components import connected_components, deal_into_cells, local_roots
from riskloom.llm.shared import staged, words_of

#: Longest run of equal signatures that is compared where it is read; longer runs are dealt into cells.
RUN_ROWS = 2048


def fingerprint(text: str | None, shingle: int, seed: int = 42) -> int:
    """The majority of each bit over the XXH64 hashes of all word shingles; zero for a text without words."""
    words = words_of(text)
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], seed) for a, b in zip([0, *ends], ends[size - 1:])], np.uint64)
    ones = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    bits = ones.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, shingle: int, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each whole text as a long."""
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, shingle) for t in texts.to_pylist()], pa.int64())

    return docs.withColumn(name, arrow_udf(hashed, "long")(F.col(text)).alias(name))


def differing_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))  # of signed numbers, numpy counts the bits of the absolute value


def close_in_runs(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints with equal keys; ``keys`` are sorted."""
    at, a, b, step = np.arange(len(keys)), [], [], 0
    while len(at):
        step += 1
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
        near = at[differing_bits(prints[at], prints[at + step]) <= distance]
        a.append(prints[near])
        b.append(prints[near + step])
    return np.concatenate(a or [prints[:0]]), np.concatenate(b or [prints[:0]])


def link_fingerprints(prints: DataFrame, distance: int = 3, run_rows: int = RUN_ROWS) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints (column ``f``) connected by at most ``distance`` <= 3 bits."""
    if not 0 <= distance <= 3:
        raise ValueError("two halves with one wildcard each find distances of up to three bits")
    place = F.explode(F.expr("sequence(0L, 63L)"))
    signature = F.expr("shiftleft(bit, 32) | (shiftrightunsigned(f, IF(bit < 32, 0, 32)) & 4294967295L"
                       " & ~shiftleft(1L, CAST(bit % 32 AS INT)))")
    signed = (prints.select("f", place.alias("bit")).select("f", signature.alias("key"))
              .repartition("key").sortWithinPartitions("key"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows (a, b, null) are links; (f, null, key) are left for cells as too many share the key."""
        def out(a, b=None, key=None):
            empty = lambda: pa.nulls(len(a), pa.int64())
            return pa.RecordBatch.from_pydict({"a": pa.array(a), "b": empty() if b is None else pa.array(b),
                                               "key": empty() if key is None else pa.array(key)})

        keys = rest = np.empty(0, np.int64)
        many = None  # the key of a long run that goes on
        for batch in _with_end(batches):
            if batch is not None:
                keys = np.concatenate([keys, batch["key"].to_numpy()])
                rest = np.concatenate([rest, batch["f"].to_numpy()])
            if not len(keys):
                continue
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            sizes = np.diff(np.r_[starts, len(keys)])
            large = (sizes > run_rows) | (keys[starts] == many if many is not None else False)
            whole = len(keys) if batch is None or large[-1] else starts[-1]  # the last run may go on
            many = keys[-1] if large[-1] else None
            far = np.repeat(large, sizes)[:whole]
            if far.any():
                yield out(rest[:whole][far], key=keys[:whole][far])
            a, b = close_in_runs(keys[:whole][~far], rest[:whole][~far], distance)
            if len(a):
                yield out(*local_roots(a, b))
            keys, rest = keys[whole:], rest[whole:]

    found = staged(signed.mapInArrow(compare, "a long, b long, key long"), "fingerprint_links")

    def compare_cell(table: pa.Table) -> pa.Table:
        tile, f = table["tile"].to_numpy(), table["a"].to_numpy()
        one, two = f[tile == table["low"][0].as_py()], f[tile == table["high"][0].as_py()]
        i, j = np.nonzero(differing_bits(one[:, None], two[None, :]) <= distance)
        nodes, roots = local_roots(one[i], two[j])
        return pa.table({"a": nodes, "b": roots})

    cells = (deal_into_cells(found.where("b IS NULL").select("a", "key"), ["key"], "a", run_rows)
             .groupBy("key", "low", "high").applyInArrow(compare_cell, "a long, b long"))
    return found.where("b IS NOT NULL").select("a", "b").unionByName(cells)


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def group_documents(docs: DataFrame, shingle: int = 3, distance: int = 3, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(key, fingerprint, component_id) for every row of ``docs``.

    Documents link if their fingerprints differ in at most ``distance`` bits;
    the component is the smallest key reachable.  Null, empty and white texts
    have fingerprint zero and link like any other; null keys stay, and name a
    component only if it has no other.  Copies share one fingerprint, so only
    distinct fingerprints are compared.
    """
    prints = staged(fingerprints(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), shingle, name="f")
                    .select("id", "f"), "fingerprints")
    distinct = staged(prints.groupBy("f").agg(F.min("id").alias("first")), "distinct_fingerprints")
    roots = connected_components(link_fingerprints(distinct, distance)).withColumnRenamed("node", "f")
    joined = distinct.join(roots, "f", "left").select("f", "first", F.coalesce("component", "f").alias("root"))
    smallest = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = joined.join(smallest, "root").select("f", "component_id")
    return prints.join(classes, "f").select(F.col("id").alias(key), F.col("f").alias("fingerprint"), "component_id")
