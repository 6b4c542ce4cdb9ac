"""Tree growing against plain search, and growing by histograms against growing in one task."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from riskloom.operators import trees as T
from riskloom.operators.binning import Binning, condensed, fit_binning

CODES = np.array([False, False, True])


def invented_rows(n, seed=0):
    """(bins, g, h) of made-up rows: missing values in the second feature, few codes in the third."""
    draw = np.random.default_rng(seed)
    bins = np.stack([draw.integers(0, 20, n), draw.integers(0, 9, n), draw.integers(0, 5, n)]).astype(np.uint8)
    bins[1, draw.random(n) < 0.3] = T.OTHER
    g = np.sin(bins[0]) + (bins[1] == T.OTHER) + np.array([1, -1, 2, -2, 0])[bins[2]] + draw.normal(0, 0.1, n)
    return bins, g, draw.uniform(0.1, 0.25, n)


def gain(g, h, left, l2):
    part = lambda at: g[at].sum() ** 2 / (h[at].sum() + l2)
    return (part(left) + part(~left) - part(np.ones(len(g), bool))) / 2


def test_best_split_is_the_best_of_all():
    limits = T.Limits(rows=5, l2=0.5)
    for seed in range(20):
        bins, g, h = invented_rows(60, seed)
        found = T.best_split(T.histogram(bins, g, h), CODES, limits)
        options = []
        for f in (0, 1):
            for b in range(T.OTHER):
                options += [bins[f] <= b, (bins[f] <= b) | (bins[f] == T.OTHER)]
        options += [np.isin(bins[2], codes) for k in range(1, 5) for codes in combinations(range(5), k)]
        best = max(gain(g, h, left, 0.5) for left in options if min(left.sum(), (~left).sum()) >= 5)
        left = (found.left_bins >> bins[found.feature].astype(object) & 1).astype(bool)
        assert found.gain == pytest.approx(gain(g, h, left, 0.5))
        assert found.gain >= best * 0.97  # codes are searched in the order of their steps, which L2 can shift a little
        assert found.left == pytest.approx([left.sum(), g[left].sum(), h[left].sum()])


def test_too_few_rows_are_not_split():
    bins, g, h = invented_rows(79)
    assert T.best_split(T.histogram(bins, g, h), CODES, T.Limits(rows=40)) is None
    assert T.grow_here(bins, g, h, CODES, T.Limits(rows=40)).feature == [T.LEAF]


def same_tree(a, b):
    assert (a.feature, a.left_bins, a.left, a.right) == (b.feature, b.left_bins, b.left, b.right)
    assert np.array(a.sums) == pytest.approx(np.array(b.sums))


@pytest.mark.parametrize("leaves", [6, 100])
def test_jobs_grow_the_same_trees_as_one_task(spark, leaves):
    limits, data, rows = T.Limits(leaves=leaves, rows=20), [invented_rows(3000, s) for s in (1, 2)], []
    for t, (bins, g, h) in enumerate(data):
        for at in np.array_split(np.arange(3000), 7):
            rows.append((t, np.ascontiguousarray(bins[:, at]).tobytes(), g[at].tobytes(), h[at].tobytes()))
    frame = spark.createDataFrame(rows, T.ROWS).repartition(5)
    want = [T.grow_here(*d, CODES, limits).best_first(leaves) for d in data]
    assert max(len(t.sums) for t in want) == 2 * leaves - 1 or leaves == 100
    for local_rows in (10_000, 700, 0):  # all in one task, large nodes by histograms, everything by histograms
        for tree, expected in zip(T.grow_trees(frame, [CODES, CODES], limits, 3000, local_rows), want, strict=True):
            same_tree(tree, expected)


def test_trees_without_rows_are_leaves(spark):
    frame = spark.createDataFrame([], T.ROWS)
    for local_rows in (0, 100):
        assert [t.feature for t in T.grow_trees(frame, [CODES], T.Limits(), 50, local_rows)] == [[T.LEAF]]


def test_router_follows_the_splits():
    bins, g, h = invented_rows(2000)
    tree = T.grow_here(bins, g, h, CODES, T.Limits(rows=20))
    leaf = T.Router(tree.feature, tree.left_bins, tree.left, tree.right)(bins.T)
    for node, n in zip(*np.unique(leaf, return_counts=True)):
        assert tree.feature[node] == T.LEAF and tree.sums[node][0] == n


def test_binning_of_odd_values(spark):
    rows = [(float(i % 7) if i % 5 else None, i % 3) for i in range(100)] + [(float("nan"), -1), (float("inf"), None)]
    binning = fit_binning(spark.createDataFrame(rows, "x double, c int").repartition(4), ["x", "c"], {"c"})
    assert binning.bounds[0].tolist() == [0, 1, 2, 3, 4, 5] and binning.bounds[1].tolist() == [0, 1, 2]
    x = pa.array([None, float("nan"), -5.0, 0.0, 0.5, 6.0, float("inf"), float("-inf")])
    assert binning.column(0, x).tolist() == [T.OTHER, T.OTHER, 0, 0, 1, 6, 6, 0]
    assert binning.column(1, pa.array([0, 2, 7, -1, None], pa.int32())).tolist() == [0, 2, T.OTHER, T.OTHER, T.OTHER]


def test_rare_codes_share_a_bin(spark):
    rows = [(c,) for c in range(200) for _ in range(3 if c >= 140 else 1)]
    binning = fit_binning(spark.createDataFrame(rows, "c int"), ["c"], {"c"})
    assert len(binning.bounds[0]) == T.OTHER and set(range(140, 200)) <= set(binning.bounds[0])


def test_condensed_values_keep_their_ranks():
    x = np.random.default_rng(1).normal(size=100_000)
    values, counts = np.empty(0), np.empty(0, np.int64)
    for part in np.array_split(x, 50):
        values, counts = condensed(np.concatenate([values, part]), np.concatenate([counts, np.ones(len(part), np.int64)]), 1024)
    assert counts.sum() == len(x) and len(values) <= 1024
    ranks = np.searchsorted(np.sort(x), values, "right")
    assert np.abs(ranks - np.cumsum(counts)).max() < 0.01 * len(x)
    assert isinstance(Binning(["x"], set(), [values]), Binning)
