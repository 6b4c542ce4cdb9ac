"""Boosted trees and forests for binary log loss, all folds trained together.

* ``gbdt``: each round adds a tree fitted to the gradients of the current margin.
* ``dart``: the same with dropout (Rashmi and Gilad-Bachrach, 2015): before each
  round a seeded random set of k earlier trees is left out of the margin;
  afterwards the new tree is scaled by 1 / (k + 1) and the dropped trees by
  k / (k + 1).
* ``rf``: trees grown independently from the base margin; their mean counts.

Every tree sees its own fifth of the features and half of the training rows,
drawn by a seeded hash of the row.  The rows stay on the executors as blocks of
binned features.  A round is one Spark job for small data, and a few more where
nodes are too large for one task; a model for each fold grows in the same jobs.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, functions as F

from riskloom.functions.scalar import quote
from riskloom.operators.binning import Binning
from riskloom.operators.ensemble import NODES, Ensemble, tree_nodes
from riskloom.operators.trees import ROWS, Limits, Router, Tree, grow_trees
from riskloom.session import materialize

BOOSTING_TYPES = ("gbdt", "dart", "rf")
#: Trees of a forest that grow in the same jobs.
FOREST_BATCH = 10
#: Trees whose part of the margin is computed anew in each round, before margins are written.
UNWRITTEN_TREES = 64


@dataclass
class BoostParams:
    """Learner settings; the defaults are the model's standard configuration."""

    boosting_type: str = "dart"
    rounds: int = 10500
    learning_rate: float = 0.01
    max_leaves: int = 100
    feature_fraction: float = 0.2
    bagging_fraction: float = 0.5
    bagging_freq: int = 10
    lambda_l2: float = 2.0
    min_data_in_leaf: int = 40
    drop_rate: float = 0.1
    skip_drop: float = 0.5
    max_drop: int = 50
    seed: int = 42

    def __post_init__(self):
        bt = (self.boosting_type or "").strip().lower()
        if bt not in BOOSTING_TYPES:
            raise ValueError(f"unknown boosting type {self.boosting_type!r}; use one of {BOOSTING_TYPES}")
        self.boosting_type = bt
        if self.rounds < 1:
            raise ValueError("rounds must be at least 1")


def in_bag(rows: np.ndarray, seed: int, fraction: float) -> np.ndarray:
    """Whether each row, given by a 64-bit hash, is drawn; other seeds draw independently."""
    with np.errstate(over="ignore"):
        x = rows + np.uint64(seed % (1 << 64)) * np.uint64(0x9E3779B97F4A7C15)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return (x ^ (x >> np.uint64(31))) < np.uint64(min(fraction * 2.0 ** 64, 2.0 ** 64 - 2048))


@dataclass
class FoldModel:
    """One fold's trees while they are trained; ``written`` are the weights that the stored margins have."""

    base: float
    trees: list[Tree] = field(default_factory=list)
    places: list[list[int]] = field(default_factory=list)
    weights: list[float] = field(default_factory=list)
    written: list[float] = field(default_factory=list)

    def difference(self, weights: list[float], l2: float) -> list[tuple[Router, list[int], np.ndarray]]:
        """What brings stored margins to ``weights``: (tree, features, node values) for each tree that changed."""
        old = self.written + [0.0] * (len(weights) - len(self.written))
        return [(Router(t.feature, t.left_bins, t.left, t.right), places, (new - before) * t.values(l2))
                for t, places, new, before in zip(self.trees, self.places, weights, old) if new != before]


def _added(bins: np.ndarray, changes: list[tuple[Router, list[int], np.ndarray]]) -> np.ndarray:
    total = np.zeros(len(bins))
    for router, places, values in changes:
        total += values[router(bins[:, places])]
    return total


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


BLOCKS = "keys array<string>, target binary, fold binary, hash binary, bins binary, margin binary"


class Training:
    """Rows of a folded table (key, label, fold, features), and a model for every fold that learns from the others."""

    def __init__(self, table: DataFrame, binning: Binning, params: BoostParams, k: int, key: str, label: str):
        self.binning, self.params, self.k, self.key, self.label = binning, params, k, key, label
        self.rng = [random.Random(params.seed + i) for i in range(k)]
        counts = {(r["fold"], r[label]): r["count"] for r in table.groupBy("fold", label).count().collect()}
        self.models, self.rows = [], 0
        for i in range(k):
            learned = {y: sum(n for (fold, of), n in counts.items() if fold != i and of == y) for y in (0, 1)}
            self.rows = max(self.rows, sum(learned.values()))
            share = min(max(learned[1] / max(sum(learned.values()), 1), 1e-6), 1 - 1e-6)
            self.models.append(FoldModel(math.log(share / (1 - share))))

        def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    keys, target, fold, hashed, *columns = batch.columns
                    parts = [target.to_numpy().astype(np.uint8), fold.to_numpy().astype(np.int32), hashed.to_numpy(),
                             binning.matrix(batch.num_rows, columns), np.repeat([[m.base] for m in self.models], batch.num_rows, 1)]
                    yield pa.RecordBatch.from_arrays([pa.array([keys.to_pylist()], pa.list_(pa.string())),
                                                      *[pa.array([x.tobytes()], pa.binary()) for x in parts]],
                                                     ["keys", "target", "fold", "hash", "bins", "margin"])

        columns = [F.col(key).cast("string"), label, "fold", F.xxhash64(key, label), *[F.col(quote(c)) for c in binning.features]]
        self.blocks = materialize(table.select(*columns).toDF(*[f"c{i}" for i in range(len(columns))]).mapInArrow(block, BLOCKS)) \
            .persist(StorageLevel.MEMORY_AND_DISK)

    def close(self) -> None:
        self.blocks.unpersist()

    def _each_block(self, work: Callable[..., Iterator[dict]], kind: str) -> DataFrame:
        """Rows that ``work`` makes of each block (keys, target, fold, hash, bins, margin)."""
        k, features = self.k, len(self.binning.features)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    raw = [np.frombuffer(batch[c][row].as_buffer(), number) for c, number in (
                        ("target", np.uint8), ("fold", np.int32), ("hash", np.uint64), ("bins", np.uint8), ("margin", np.float64))]
                    yield from work(batch["keys"][row], *raw[:3], raw[3].reshape(-1, features), raw[4].reshape(k, -1))

        return self.blocks.mapInArrow(run, kind)

    # --- growing -----------------------------------------------------------------------------

    def grow(self, wanted: list[tuple[int, int, list[float]]]) -> None:
        """Add a tree for each (fold, number, weights of earlier trees) of ``wanted``; weights are set by the caller."""
        p, n_features = self.params, len(self.binning.features)
        size = max(1, round(p.feature_fraction * n_features))
        plan = []
        for fold, number, weights in wanted:
            places = sorted(random.Random(f"{p.seed} {fold} {number}").sample(range(n_features), size))
            draw = number if p.boosting_type == "rf" else number // max(1, p.bagging_freq)
            bag = random.Random(f"{p.seed} {fold} bag {draw}").getrandbits(63)
            plan.append((fold, places, bag, self.models[fold].difference(weights, p.lambda_l2)))

        def rows(keys, target, fold, hashed, bins, margin) -> Iterator[pa.RecordBatch]:
            for number, (own, places, bag, changes) in enumerate(plan):
                at = np.flatnonzero((fold != own) & in_bag(hashed, bag, p.bagging_fraction))
                if len(at):
                    some = bins[at]
                    chance = _sigmoid(margin[own, at] + _added(some, changes))
                    parts = (np.ascontiguousarray(some[:, places].T), chance - target[at], np.maximum(chance * (1 - chance), 1e-16))
                    yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), *[pa.array([x.tobytes()], pa.binary()) for x in parts]],
                                                     ["tree", "bins", "g", "h"])

        codes = np.array([f in self.binning.categorical for f in self.binning.features])
        grown = grow_trees(self._each_block(rows, ROWS), [codes[places] for _, places, _, _ in plan],
                           Limits(p.max_leaves, p.min_data_in_leaf, p.lambda_l2), self.rows)
        for (fold, places, _, _), tree in zip(plan, grown):
            self.models[fold].trees.append(tree)
            self.models[fold].places.append(places)

    def dropped(self, fold: int) -> list[int]:
        """Earlier trees that the next round leaves out; in long runs about ``max_drop`` trees of all ages."""
        p, n, rng = self.params, len(self.models[fold].trees), self.rng[fold]
        if p.boosting_type != "dart" or n == 0 or rng.random() < p.skip_drop:
            return []
        rate = min(p.drop_rate, p.max_drop / n)
        return [i for i in range(n) if rng.random() < rate]

    def boost(self, number: int, folds: list[int]) -> None:
        """One more round for the given folds."""
        left_out = {fold: self.dropped(fold) for fold in folds}
        self.grow([(fold, number, [0.0 if i in set(left_out[fold]) else w for i, w in enumerate(self.models[fold].weights)])
                   for fold in folds])
        for fold, dropped in left_out.items():
            weights, k = self.models[fold].weights, len(dropped)
            for i in dropped:
                weights[i] *= k / (k + 1)
            weights.append(self.params.learning_rate / (k + 1))

    def forest(self) -> None:
        """All trees of a forest for every fold, some at a time."""
        rounds = self.params.rounds
        for start in range(0, rounds, FOREST_BATCH):
            self.grow([(fold, number, []) for number in range(start, min(start + FOREST_BATCH, rounds)) for fold in range(self.k)])
        for m in self.models:
            m.weights = [1 / rounds] * rounds

    def write_margins(self) -> None:
        """Store the margins of all trees so far with the blocks, if many trees have changed since the last time."""
        if max(len(m.difference(m.weights, self.params.lambda_l2)) for m in self.models) <= UNWRITTEN_TREES:
            return
        changes = [m.difference(m.weights, self.params.lambda_l2) for m in self.models]

        def update(keys, target, fold, hashed, bins, margin) -> Iterator[pa.RecordBatch]:
            new = np.stack([old + _added(bins, change) for old, change in zip(margin, changes)])
            yield pa.RecordBatch.from_arrays([pa.array([keys.as_py()], pa.list_(pa.string())), *[
                pa.array([np.ascontiguousarray(x).tobytes()], pa.binary()) for x in (target, fold, hashed, bins, new)]],
                ["keys", "target", "fold", "hash", "bins", "margin"])

        blocks = materialize(self._each_block(update, BLOCKS)).persist(StorageLevel.MEMORY_AND_DISK)
        self.blocks.unpersist()
        self.blocks = blocks
        for m in self.models:
            m.written = list(m.weights)

    # --- results -----------------------------------------------------------------------------

    def _steps(self, rounds: list[int]) -> dict[int, list]:
        """For each fold, what each of ``rounds`` rounds adds to the margin of the one before, without dropout."""
        if any(len(m.written) > min(rounds) for m in self.models):
            raise ValueError("the margins of these rounds have been written over")
        found = {}
        for i, m in enumerate(self.models):
            each = [m.difference(m.weights[:r], self.params.lambda_l2) for r in rounds]
            found[i] = [change[len(before):] for before, change in zip([[], *each], each)]
        return found

    def staged(self, rounds: list[int], splits: list[str]) -> DataFrame:
        """(fold, split, round, key, label, prediction) after each of ``rounds`` rounds."""
        steps, names = self._steps(rounds), ["fold", "split", "round", self.key, self.label, "prediction"]

        def rows(keys, target, fold, hashed, bins, margin) -> Iterator[pa.RecordBatch]:
            for i, split in ((i, split) for i in steps for split in splits):
                own = np.flatnonzero((fold == i) == (split == "valid"))
                total, of, n = margin[i, own], keys.values.take(pa.array(own)), len(own)
                for number, change in zip(rounds, steps[i]):
                    total = total + _added(bins[own], change)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([i] * n, pa.int32()), pa.array([split] * n, pa.string()), pa.array([number] * n, pa.int32()),
                         of, pa.array(target[own].astype(np.int32)), pa.array(_sigmoid(total))], names)

        return self._each_block(rows, f"fold int, split string, round int, {self.key} string, {self.label} int, prediction double")

    def losses(self, rounds: list[int]) -> dict[tuple[int, int], float]:
        """Mean log loss of the held-out rows by (fold, round), added up within the blocks."""
        steps = self._steps(rounds)

        def rows(keys, target, fold, hashed, bins, margin) -> Iterator[pa.RecordBatch]:
            for i, changes in steps.items():
                own, sums = np.flatnonzero(fold == i), []
                total = margin[i, own]
                for change in changes:
                    total = total + _added(bins[own], change)
                    sums.append(np.logaddexp(0, np.where(target[own] == 1, -total, total)).sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i] * len(rounds), pa.int32()), pa.array(rounds, pa.int32()), pa.array(sums, pa.float64()),
                     pa.array([len(own)] * len(rounds), pa.int64())], ["fold", "round", "loss", "n"])

        summed = self._each_block(rows, "fold int, round int, loss double, n long").groupBy("fold", "round")
        return {(r["fold"], r["round"]): r["loss"] / r["n"]
                for r in summed.agg(F.sum("loss").alias("loss"), F.sum("n").alias("n")).where("n > 0").collect()}

    def ensemble(self, fold: int, rounds: int | None = None) -> Ensemble:
        """The fold's model, or its first ``rounds`` trees."""
        m, rows = self.models[fold], []
        for number, (tree, places, weight) in enumerate(list(zip(m.trees, m.places, m.weights))[:rounds]):
            values = weight * tree.values(self.params.lambda_l2) + (m.base if number == 0 else 0.0)
            rows += tree_nodes(number, tree, places, self.binning, values)
        columns = [pa.array(column, kind.type) for column, kind in zip(zip(*rows), NODES)]
        return Ensemble(pa.Table.from_arrays(columns, schema=NODES), self.binning.features, self.params.boosting_type)
