"""Mixing sources of documents to target weights by fitting word budgets.

Every source gets a budget of words.  A source that is smaller than its budget
is taken whole as often as it fits.  For the rest of the budget, documents are
counted by their exact number of words: most of it is taken evenly over all
lengths, and a bounded knapsack over the remaining documents fills the last
words as closely as the lengths allow.  Which documents of a length are taken
follows from a seeded hash of their id, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from riskloom.llm.shared import staged
from riskloom.operators.ranking import ranked_running_totals

#: Words that the knapsack fills at most; longer budgets are taken evenly first.
KNAPSACK_WORDS = 1 << 20


def count_words(text: str) -> Column:
    """Words between ASCII white space; null counts as empty."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int], most: int) -> DataFrame:
    """(source, source_size, target) for ``sizes`` (source, source_size).

    Sources in code point order, null last, take the weights in turn and share
    the sum of all sizes by them.  No target is over ``most`` times its
    source; what that leaves over is shared by the others in the same way.
    """
    ordered = ranked_running_totals(sizes.withColumn("all", F.lit(0)), ["all"], [F.col("source").asc_nulls_last()], {})
    turns = F.array(*map(F.lit, weights))
    weighted = ordered.select("all", "source", "source_size", (F.col("source_size") * most).alias("limit"),
                              F.element_at(turns, (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int"))
                              .cast("long").alias("weight"))
    # Sources reach their limit in the order of limit / weight, as the words for each unit of weight rise.
    filled = ranked_running_totals(weighted, ["all"], [F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()],
                                   {"limit": F.col("limit"), "weight": F.col("weight"), "size": F.col("source_size")})
    reached = (F.col("cum_limit") * F.col("weight") + F.col("limit") * (F.col("total_weight") - F.col("cum_weight"))
               <= F.col("total_size") * F.col("weight"))
    filled = filled.withColumn("reached", reached)
    rest = filled.agg(F.first("total_size") - F.coalesce(F.sum(F.when(F.col("reached"), F.col("limit"))), F.lit(0)),
                      F.sum(F.when(~F.col("reached"), F.col("weight")))).first()
    share = F.lit(float(rest[0] or 0)) * F.col("weight") / F.lit(float(rest[1] or 1))
    return filled.select("source", "source_size",
                         F.when(F.col("reached"), F.col("limit").cast("double")).otherwise(share).alias("target"))


def taken_evenly(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take, in the same proportion everywhere, for at most ``budget`` words."""
    before = np.concatenate([[0], np.cumsum(counts)])

    def take(share: float) -> np.ndarray:
        return np.diff(np.floor(before * share).astype(np.int64))

    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if (take(middle) * sizes).sum() <= budget else (low, middle)
    return take(low)


def nearest_sum(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size bring their words nearest to ``budget``: a bounded knapsack.

    Counts are split into powers of two, and every sum remembers the part that
    reached it first.  Of two equally near sums the smaller one is taken.
    """
    taken, parts = np.zeros(len(sizes), np.int64), []
    by = np.full(2 * budget + 1, -1, np.int32)  # a sum over twice the budget is further away than no document
    reached = np.zeros(2 * budget + 1, bool)
    reached[0] = True
    for i in np.argsort(-sizes, kind="stable").tolist():
        left, part = min(int(counts[i]), 2 * budget // int(sizes[i])), 1
        while left and not reached[budget]:
            n = min(part, left)
            left, part, words = left - n, 2 * part, n * int(sizes[i])
            new = np.flatnonzero(reached[:-words] & ~reached[words:]) + words
            reached[new], by[new] = True, len(parts)
            parts.append((i, n, words))
    sums = np.flatnonzero(reached)
    at = int(sums[np.abs(sums - budget).argmin()])
    while at:
        i, n, words = parts[by[at]]
        taken[i] += n
        at -= words
    return taken


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int, knapsack: int = KNAPSACK_WORDS) -> np.ndarray:
    """How many of the ``counts`` documents of each size (over 0) to take for about ``budget`` words."""
    if budget <= 0 or not len(sizes):
        return np.zeros(len(sizes), np.int64)
    room = min(budget, knapsack, max(budget // 8, int(sizes.max())))
    taken = taken_evenly(sizes, counts, budget - room)
    left = budget - int((taken * sizes).sum())
    for i in np.argsort(-sizes, kind="stable").tolist():  # only where the longest documents exceed the knapsack
        if left <= knapsack:
            break
        more = min(int(counts[i] - taken[i]), left // int(sizes[i]), -(-(left - knapsack) // int(sizes[i])))
        taken[i] += more
        left -= more * int(sizes[i])
    if left <= knapsack:
        taken += nearest_sum(sizes, counts - taken, left)
    return taken


def _fit_source(table: pa.Table) -> pa.Table:
    table = table.sort_by("size")
    sizes, counts = table["size"].to_numpy(), table["documents"].to_numpy()
    whole, target = table["source_size"][0].as_py(), table["target"][0].as_py()
    passes = int(target // whole) if whole else 0
    extra, some = np.zeros(len(sizes), np.int64), sizes > 0
    extra[some] = fit_budget(sizes[some], counts[some], round(target - passes * whole))
    return pa.table({"source": table["source"], "size": table["size"], "source_size": table["source_size"],
                     "target": table["target"], "passes": pa.array([passes] * len(sizes), pa.int64()), "extra": extra,
                     "shorter": np.cumsum(counts) - counts})


def mix_sources(docs: DataFrame, weights: Sequence[int], most: int = 3, seed: int = 42, key: str = "doc_id",
                text: str = "text", source: str = "source") -> DataFrame:
    """(key, size, source_size, target, times, taken) for every row of ``docs``.

    ``times`` is how often the mix takes the document, 0 to ``most``, and
    ``taken`` the words that makes.  Null texts and texts without words have
    size 0; null is a source of its own; an empty table gives an empty mix.
    Rows with equal ids are told apart only if their sizes differ.
    """
    sized = staged(docs.select(F.col(key).alias("id"), F.col(source).alias("source"), count_words(text).alias("size")),
                   "source_mix_sizes")
    lengths = sized.groupBy("source", "size").agg(F.count("*").alias("documents"))
    sizes = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
    targets = source_targets(sizes, weights, most).withColumnRenamed("source", "of")
    # One row for each length: a source's group grows with its longest document, not with its number of documents.
    fitted = (lengths.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of").groupBy("source")
              .applyInArrow(_fit_source, "source string, size long, source_size long, target double, passes long, extra long, "
                              "shorter long"))
    fitted = staged(fitted, "source_mix_lengths").withColumnsRenamed({"source": "of", "size": "length"})
    ranked = ranked_running_totals(sized, ["source"], [F.col("size"), F.xxhash64(F.lit(seed), "id"), F.col("id")], {})
    chosen = ranked.join(fitted, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("length")))
    times = F.col("passes") + (F.col("rank") - F.col("shorter") <= F.col("extra")).cast("long")
    return chosen.select(F.col("id").alias(key), "size", "source_size", "target", times.alias("times"),
                         (times * F.col("size")).alias("taken"))
