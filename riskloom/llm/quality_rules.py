"""Text quality: rules on repetition and length, and a likelihood ratio of hashed byte n-grams.

Two multinomials over hashed 3-byte sequences are compared: one of documents
that people marked as good, one of the whole corpus.  The mean logarithm of
their ratio over a document says whether it looks more like the first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from riskloom.llm.shared import slices, sums_by_document, words_of

BUCKETS = 1 << 16
#: Documents whose mean log ratio is below this are dropped.
LEAST_RATIO = -0.4
WHITE = b" \t\n\x0b\x0c\r"
RULES = ("struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, n_repeat_words: bigint, "
         "mean_ratio: double>")


def buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every 3-byte sequence of each text, and how many each text has."""
    data = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint32)
    lengths = np.array([len(t) for t in texts], np.int64)
    grams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761) >> np.uint32(16)
    inside = np.ones(len(grams), bool)
    ends = np.cumsum(lengths)
    for back in (2, 1):  # sequences that run into the next text
        at = ends[:-1][lengths[:-1] >= back] - back
        inside[at[at < len(grams)]] = False
    return grams[inside], np.maximum(lengths - 2, 0)


def fit_ratio(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text") -> np.ndarray:
    """Log ratio of each bucket between the documents named in ``trusted`` (a bounded table) and all of ``docs``.

    Every document counts.  Each task sends one total for each bucket, so the
    Spark driver gets a table of fixed size.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole, good = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in slices(batches):
            texts = [(t or "").encode("utf-8", "replace") for t in batch["text"].to_pylist()]
            whole += np.bincount(buckets(texts)[0], minlength=BUCKETS)
            own = [t for t, x in zip(texts, batch["trusted"].to_pylist()) if x]
            if own:
                good += np.bincount(buckets(own)[0], minlength=BUCKETS)
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(BUCKETS), "whole": whole, "good": good})

    marked = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(
        F.broadcast(trusted.select(F.col(key).alias("key"), F.lit(True).alias("trusted")).distinct()), "key", "left")
    counts = (marked.select("text", "trusted").mapInArrow(count, "bucket long, whole long, good long")
              .groupBy("bucket").agg(F.sum("whole").alias("whole"), F.sum("good").alias("good")).toPandas())
    whole, good = np.full(BUCKETS, 0.5), np.full(BUCKETS, 0.5)
    whole[counts["bucket"]] += counts["whole"]
    good[counts["bucket"]] += counts["good"]
    return np.log(good / good.sum()) - np.log(whole / whole.sum())


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words that lie in a run of ``window`` words found at least twice; runs are compared by 64-bit hashes."""
    if len(words) <= window:
        return 0
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    runs = np.zeros(len(words) - window + 1, np.uint64)
    for k in range(window):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + (hashes[k:k + len(runs)] ^ hashes[k:k + len(runs)] >> np.uint64(29))
    order = np.argsort(runs, kind="stable")
    equal = runs[order][1:] == runs[order][:-1]
    found = np.zeros(len(runs), np.int64)
    found[order[1:][equal]] = found[order[:-1][equal]] = 1
    ends = np.cumsum(np.r_[found, np.zeros(window - 1, np.int64)])
    return int(np.count_nonzero(ends - np.r_[np.zeros(window, np.int64), ends[:-window]]))


def rules(text: str | None) -> tuple[int, int, int, int, int]:
    """(words, characters in words, symbols, repeated lines, words in repeated runs)."""
    text = text or ""
    data, words = text.encode("utf-8", "replace"), words_of(text)
    lines = [x for x in data.split(b"\n") if x.strip(WHITE)]
    # lower case would join runs that differ in case, so words are cut again as written
    return (len(words), len(text) - (len(data) - len(data.translate(None, WHITE))),
            len(data) - len(data.translate(None, b"#*$%&|<>")), len(lines) - len(set(lines)), repeated_words(data.split()))


def judge_quality(docs: DataFrame, ratio: np.ndarray, text: str = "text", name: str = "quality",
                  least_ratio: float = LEAST_RATIO) -> DataFrame:
    """``docs`` with a struct of rule counts, the mean log ratio, ``base_failed`` and ``kept``.

    A document fails the rules with fewer than 10 words, or if over a fifth of
    its words lie in repeated runs of five.  Null texts have no words and fail;
    texts under three bytes have a ratio of zero.
    """
    def judge(texts: pa.Array) -> pa.Array:
        rows, ratios = [], []
        for at in range(0, len(texts), 500):
            part = texts[at:at + 500].to_pylist()
            grams, lengths = buckets([(t or "").encode("utf-8", "replace") for t in part])
            ratios.append(sums_by_document(ratio[grams], lengths) / np.maximum(lengths, 1))
            rows += map(rules, part)
        columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [()] * 5)]
        return pa.StructArray.from_arrays([*columns, pa.array(np.concatenate(ratios or [np.zeros(0)]))],
                                          ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "mean_ratio"])

    found = F.col(name)
    failed = (found.n_words < 10) | (100 * found.n_repeat_words > 20 * found.n_words)
    return (docs.withColumn(name, arrow_udf(judge, RULES).asNondeterministic()(F.col(text)))
            .withColumn(name, found.withField("base_failed", failed)
                        .withField("kept", ~failed & (found.mean_ratio >= least_ratio))))
