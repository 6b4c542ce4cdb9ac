"""Shapley values of tree ensembles: what each feature adds to a row's log-odds.

Only some features count as known at a time; at a split on an unknown feature
both sides are averaged by their training rows.  A feature's value is the mean
rise when it joins the known ones, over all orders.  For one leaf that mean is the
integral of a product with one factor for each feature on its path, a polynomial
that a few Gauss-Legendre points integrate exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F
from pyspark.sql.functions import arrow_udf

from riskloom.functions.scalar import quote
from riskloom.operators.ensemble import Ensemble
from riskloom.operators.trees import BINS

ALL_BINS = (1 << BINS) - 1


@dataclass
class Path:
    """A leaf: its value and, for each feature on the way, the bins that lead to it and the share of rows that went along."""

    value: float
    features: list[int]
    bins: list[int]
    shares: list[float]


def paths(model: Ensemble) -> list[Path]:
    """The leaves of all trees."""
    rows, found, start = model.nodes["n_rows"].to_pylist(), [], 0
    for router, values in zip(model.routers, model.values):
        open_nodes = [(0, {})]
        while open_nodes:
            node, way = open_nodes.pop()
            right, left = router.side[node].tolist()
            if left == node:
                found.append(Path(float(values[node]), list(way), *([list(x) for x in zip(*way.values())] or [[], []])))
                continue
            feature, mask = int(router.feature[node]), int(router.left_bins[node])
            for side, allowed in ((left, mask), (right, ALL_BINS ^ mask)):
                bins, share = way.get(feature, (ALL_BINS, 1.0))
                open_nodes.append((side, way | {feature: (bins & allowed, share * rows[start + side] / rows[start + node])}))
        start += len(values)
    return found


def base_value(leaves: list[Path]) -> float:
    """The log-odds when no feature is known."""
    return float(sum(leaf.value * np.prod(leaf.shares) for leaf in leaves))


def shapley(leaves: list[Path], bins: np.ndarray) -> np.ndarray:
    """(rows, features) of contributions for ``bins`` (rows, features); with the base value they add up to the log-odds."""
    total = np.zeros(bins.shape)
    for leaf in leaves:
        if not leaf.features:
            continue
        fits = np.array(leaf.bins, np.uint64) >> bins[:, leaf.features].astype(np.uint64) & np.uint64(1)
        known, shares, mean = fits.astype(np.float64), np.array(leaf.shares), 0.0
        points, weights = np.polynomial.legendre.leggauss((len(shares) + 1) // 2)
        for t, weight in zip((points + 1) / 2, weights / 2):
            factor = t * known + (1 - t) * shares  # over 0, as every side has rows
            mean = mean + weight * factor.prod(1, keepdims=True) / factor
        total[:, leaf.features] += leaf.value * (known - shares) * mean
    return total


def contributions(model: Ensemble) -> Column:
    """An array with the contribution of each of the model's features, in their order, from the feature columns."""
    leaves, places = paths(model), [model.features.index(f) for f in model.used]

    def explain(rows: pa.Array) -> pa.Array:
        bins = model.binning.matrix(len(rows), [rows.field(i) for i in range(1, rows.type.num_fields)])
        values = np.zeros((len(rows), len(model.features)))
        values[:, places] = shapley(leaves, bins)
        offsets = np.arange(len(rows) + 1, dtype=np.int32) * len(model.features)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))

    used = [F.col(quote(c)).cast("double").alias(f"f{i}") for i, c in enumerate(model.used)]
    return arrow_udf(explain, "array<double>")(F.struct(F.lit(0).alias("row"), *used))
