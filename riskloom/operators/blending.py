"""Weighted means of several models' predictions.

The weights are never negative, add up to 1 and minimise the log loss on known
outcomes.  That loss is convex in the weights, so Newton steps find them: each
step is one pass of the executors over the rows, which returns sums whose number
depends on that of the models only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from riskloom.session import materialize

#: Shares of a Newton step that are tried in one pass.
STEPS = (1.0, 0.5, 0.2, 0.05, 0.005)
#: Predictions count as at least this far from 0 and 1 in the log loss.
MARGIN = 1e-15


def gather_predictions(scores: DataFrame, models: list[str]) -> DataFrame:
    """One row for each split and customer with the array ``predictions``, in the order of ``models``.

    The mean of a customer's other predictions stands in for a missing one.
    """
    own = [F.max(F.when(F.col("model_name") == model, F.col("prediction"))) for model in models]
    known = (scores.where(F.col("model_name").isin(models)).groupBy("split", "customer_ID")
             .agg(F.array(*own).cast("array<double>").alias("own")))
    mean = "aggregate(array_compact(own), 0D, (sum, p) -> sum + p) / size(array_compact(own))"
    return (known.withColumn("mean", F.expr(mean))
            .select("split", "customer_ID", F.expr("transform(own, p -> coalesce(p, mean))").alias("predictions")))


def loss_sums(rows: DataFrame, candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Summed log loss, gradient and curvature of each candidate (a row of weights)."""
    many, models = candidates.shape

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((many, 1 + models + models * models))
        for batch in batches:
            if batch.empty:
                continue
            chance = np.stack(batch["chances"].to_numpy())
            for place, weights in enumerate(candidates):
                blend = np.clip(chance @ weights, MARGIN, 1 - MARGIN)
                ratio = chance / blend[:, None]
                total[place] += np.concatenate([[-np.log(blend).sum()], -ratio.sum(0), (ratio.T @ ratio).ravel()])
        yield pd.DataFrame({"place": np.arange(total.size), "value": total.ravel()})

    sums = rows.mapInPandas(add_up, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    total = np.array([row["value"] for row in sums.orderBy("place").collect()]).reshape(many, -1)
    return total[:, 0], total[:, 1:1 + models], total[:, 1 + models:].reshape(many, models, models)


def lowest_on_simplex(weights: np.ndarray, gradient: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """Minimise a quadratic function over weights that add up to 1, by moving weight between two at a time."""
    weights, gradient = weights.copy(), gradient.copy()
    for _ in range(100_000):
        to, source = gradient.argmin(), np.where(weights > 0, gradient, -np.inf).argmax()
        gap = gradient[source] - gradient[to]
        if gap <= 1e-14:
            break
        bend = curvature[to, to] + curvature[source, source] - 2 * curvature[to, source]
        moved = weights[source] if bend * weights[source] <= gap else gap / bend
        weights[to] += moved
        weights[source] -= moved
        gradient += moved * (curvature[:, to] - curvature[:, source])
    return weights


def fit_blend(rows: DataFrame, models: int) -> list[float]:
    """One weight for each model from rows with ``predictions`` and ``target`` (0 or 1); equal ones without rows.

    The search starts from the best of the single models and their plain mean and only ever goes down, so no
    single model has a lower log loss than the blend.
    """
    equal = np.full(models, 1 / max(1, models))
    chances = materialize(rows.select(F.expr("transform(predictions, p -> if(target = 1, p, 1 - p))").alias("chances")))
    count = chances.count()
    if count == 0 or models < 2:
        return equal.tolist()
    candidates, best, lowest = np.vstack([equal, np.eye(models)]), equal, np.inf
    while True:
        loss, gradient, curvature = (sums / count for sums in loss_sums(chances, candidates))
        place = loss.argmin()
        if not loss[place] < lowest:
            return best.tolist()
        best, lowest = candidates[place], loss[place]
        if gradient[place] @ best - gradient[place].min() <= 1e-13:
            return best.tolist()
        target = lowest_on_simplex(best, gradient[place], curvature[place])
        candidates = np.array([best + step * (target - best) for step in STEPS])


def blend(gathered: DataFrame, weights: list[float]) -> DataFrame:
    """The weighted mean of every row's ``predictions``."""
    terms = [F.col("predictions")[place] * F.lit(weight) for place, weight in enumerate(weights)]
    return gathered.select("split", "customer_ID", sum(terms, F.lit(0.0)).alias("prediction"))
