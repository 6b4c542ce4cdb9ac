"""Fitted tree ensembles: a table of nodes, and one vectorised pass to score with it.

The table has a row for each node and is all that a model consists of, so it can
be audited, stored as Parquet and scored elsewhere.  A row's log-odds are the sum
of the leaf values it reaches.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from riskloom.functions.scalar import quote
from riskloom.operators.binning import Binning
from riskloom.operators.trees import LEAF, OTHER, Router, Tree

NODE_SCHEMA = ("tree int, node int, n_rows bigint, feature string, gain double, left_child int, right_child int, "
               "threshold double, missing_left boolean, codes array<int>, value double")
NODES = pa.schema([("tree", pa.int32()), ("node", pa.int32()), ("n_rows", pa.int64()), ("feature", pa.string()), ("gain", pa.float64()),
                   ("left_child", pa.int32()), ("right_child", pa.int32()), ("threshold", pa.float64()), ("missing_left", pa.bool_()),
                   ("codes", pa.list_(pa.int32())), ("value", pa.float64())])


def tree_nodes(number: int, tree: Tree, places: Sequence[int], binning: Binning, values: np.ndarray) -> list[tuple]:
    """Rows of ``NODE_SCHEMA``; ``places`` are the tree's features in ``binning``, ``values`` the nodes' scaled values."""
    rows = []
    for node, feature in enumerate(tree.feature):
        n = round(tree.sums[node][0])
        if feature == LEAF:
            rows.append((number, node, n, None, None, None, None, None, None, None, float(values[node])))
            continue
        place = places[feature]
        name, bounds = binning.features[place], binning.bounds[place]
        left = [b for b in range(OTHER) if tree.left_bins[node] >> b & 1]
        split = (name, tree.gain[node], tree.left[node], tree.right[node])
        if name in binning.categorical:
            rows.append((number, node, n, *split, None, None, sorted(int(bounds[b]) for b in left), None))
        else:
            threshold = float(bounds[left[-1]]) if left[-1] < len(bounds) else float("inf")
            rows.append((number, node, n, *split, threshold, bool(tree.left_bins[node] >> OTHER & 1), None, None))
    return rows


class Ensemble:
    """A model read from its node table (see ``NODES``), sorted by tree and node."""

    def __init__(self, nodes: pa.Table, features: list[str], boosting_type: str):
        self.nodes, self.features, self.boosting_type = nodes, features, boosting_type
        feature, threshold, codes = (nodes[c].to_pylist() for c in ("feature", "threshold", "codes"))
        found: dict[str, set[float]] = {f: set() for f in features}
        for f, bound, own in zip(feature, threshold, codes):
            if f is not None:
                found[f].update([bound] if own is None else own)
        self.used = [f for f in features if found[f]]
        categorical = {f for f, own in zip(feature, codes) if own is not None}
        bounds = [np.array(sorted(x for x in found[f] if np.isfinite(x)), np.float64) for f in self.used]
        self.binning = Binning(self.used, categorical, bounds)
        place = {f: i for i, f in enumerate(self.used)} | {None: LEAF}
        at = [place[f] for f in feature]
        bins = [self._left_bins(*split) for split in zip(at, threshold, nodes["missing_left"].to_pylist(), codes)]
        left, right, value = (pc.fill_null(nodes[c], 0).to_numpy() for c in ("left_child", "right_child", "value"))
        starts = [*np.flatnonzero(nodes["node"].to_numpy() == 0).tolist(), len(nodes)]
        trees = [slice(a, b) for a, b in zip(starts, starts[1:])]
        self.routers = [Router(at[t], bins[t], left[t], right[t]) for t in trees]
        self.values = [value[t] for t in trees]

    def _left_bins(self, feature: int, threshold: float, missing_left: bool | None, codes: Sequence[int] | None) -> int:
        if feature == LEAF:
            return 0
        bounds = self.binning.bounds[feature]
        if self.used[feature] in self.binning.categorical:
            return sum(1 << int(b) for b in np.searchsorted(bounds, codes))
        last = OTHER - 1 if np.isinf(threshold) else int(np.searchsorted(bounds, threshold))
        return (1 << last + 1) - 1 | bool(missing_left) << OTHER

    def margin(self, bins: np.ndarray) -> np.ndarray:
        """Log-odds of every row of ``bins``; trees are added in order, so a row's value never depends on other rows."""
        total = np.zeros(len(bins))
        for router, values in zip(self.routers, self.values):
            total += values[router(bins)]
        return total

    def probability(self) -> Column:
        """The probability of target 1 from the feature columns."""
        def score(rows: pa.Array) -> pa.Array:
            bins = self.binning.matrix(len(rows), [rows.field(i) for i in range(1, rows.type.num_fields)])
            return pa.array(1 / (1 + np.exp(-self.margin(bins))), pa.float64())

        used = [F.col(quote(c)).cast("double").alias(f"f{i}") for i, c in enumerate(self.used)]
        return arrow_udf(score, "double")(F.struct(F.lit(0).alias("row"), *used))  # a model may have no split at all

    def predict(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """``keep`` columns plus ``prediction``, the probability of target 1."""
        return df.select(*keep, self.probability().alias("prediction"))
