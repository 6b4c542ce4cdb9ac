"""Features as bins: the form in which trees are grown and scored.

A number's bin is the first of its feature's sorted edges that it does not
exceed; missing values have a bin of their own.  A category code has its own
bin if it is among the most frequent ones, else it shares the bin of rare codes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from riskloom.functions.scalar import quote
from riskloom.operators.trees import OTHER

#: Values that a task keeps of each feature to find its quantiles.
SUMMARY = 1024


@dataclass
class Binning:
    """For each feature in order, the sorted edges of a number or the codes of a category."""

    features: list[str]
    categorical: set[str]
    bounds: list[np.ndarray]

    def column(self, place: int, values: pa.Array) -> np.ndarray:
        """The bins of one feature's values."""
        bounds = self.bounds[place]
        x = pc.cast(values, pa.float64()).to_numpy(zero_copy_only=False)
        found = np.searchsorted(bounds, x)
        if self.features[place] in self.categorical:
            known = np.append(bounds, np.nan)[found] == x
            return np.where(known, found, OTHER).astype(np.uint8)
        return np.where(np.isnan(x), OTHER, found).astype(np.uint8)

    def matrix(self, rows: int, columns: list[pa.Array]) -> np.ndarray:
        """(rows, features) of bins; ``columns`` are the features in order."""
        bins = np.empty((rows, len(self.features)), np.uint8)
        for place, values in enumerate(columns):
            bins[:, place] = self.column(place, values)
        return bins


def condensed(values: np.ndarray, counts: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values with their counts; beyond ``most``, that many of them at evenly spaced ranks stand for the others."""
    values, place = np.unique(values, return_inverse=True)
    counts = np.bincount(place, counts, len(values)).astype(np.int64)
    if len(values) > most:
        ranks = np.cumsum(counts)
        kept = np.unique(np.searchsorted(ranks, np.linspace(0, ranks[-1], most + 1)[1:]))
        values, counts = values[kept], np.diff(ranks[kept], prepend=0)
    return values, counts


def fit_binning(table: DataFrame, features: list[str], categorical: set[str]) -> Binning:
    """Edges at evenly spaced quantiles of all rows, and the most frequent codes.

    Tasks condense each feature to at most ``SUMMARY`` values; with no more distinct values, the edges are exact.
    """
    kind = "place int, values binary, counts binary"

    def summary(place: int, values: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([place], pa.int32()), pa.array([values.tobytes()], pa.binary()),
                                           pa.array([counts.tobytes()], pa.binary())], ["place", "values", "counts"])

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.empty(0), np.empty(0, np.int64))] * len(features)
        for batch in batches:
            for place, column in enumerate(batch.columns):
                x = column.to_numpy(zero_copy_only=False)
                x = x[np.isfinite(x)]
                values, counts = found[place]
                found[place] = condensed(np.concatenate([values, x]), np.concatenate([counts, np.ones(len(x), np.int64)]), SUMMARY)
        for place, (values, counts) in enumerate(found):
            if len(values):
                yield summary(place, values, counts)

    def merge(table: pa.Table) -> pa.Table:
        place = table["place"][0].as_py()
        values, counts = (np.concatenate([np.frombuffer(x.as_buffer(), number) for x in table[c]])
                          for c, number in (("values", np.float64), ("counts", np.int64)))
        values, counts = condensed(values, counts, len(values))
        if features[place] in categorical:
            most = np.argsort(-counts, kind="stable")[:OTHER]
            chosen = np.sort(values[most][values[most] >= 0])
        elif len(values) < OTHER:
            chosen = values[:-1]
        else:
            ranks = np.cumsum(counts)
            chosen = np.unique(values[np.searchsorted(ranks, np.linspace(0, ranks[-1], OTHER + 1)[1:-1])])
        return pa.Table.from_batches([summary(place, chosen, np.ones(len(chosen), np.int64))])

    columns = [F.col(quote(c)).cast("double").alias(f"f{i}") for i, c in enumerate(features)]
    found = table.select(*columns).mapInArrow(summarise, kind).groupBy("place").applyInArrow(merge, kind).collect()
    bounds = {r["place"]: np.frombuffer(r["values"]) for r in found}
    return Binning(features, categorical, [bounds.get(i, np.empty(0)) for i in range(len(features))])
