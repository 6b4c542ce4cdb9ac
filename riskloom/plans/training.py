"""Cross-validated training, the model store and scoring.

``cross_validate`` assigns stratified folds and trains a model for every fold on
the other folds' rows, all in the same jobs; the held-out rows' predictions are
the out-of-fold predictions.  A stored model is a few Parquet tables: the nodes
of every fold's trees, the feature list, the category dictionary and the scores.
"""

from __future__ import annotations

import datetime as _dt
import math
import os
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from riskloom.operators import boosting as B
from riskloom.operators import encoding as E
from riskloom.operators import metrics as M
from riskloom.operators.binning import fit_binning
from riskloom.operators.ensemble import NODE_SCHEMA, Ensemble
from riskloom.operators.folds import assign_folds
from riskloom.plans.features import CATEGORY_COLUMNS, KEY, LABEL, FeatureSet, feature_columns, scoring_input
from riskloom.session import materialize
from riskloom.sources.sinks import output_root, write_csv, write_parquet
from riskloom.sources.tables import read_stored

DEFAULT_PATIENCE = 1500
DEFAULT_LOG_EVERY = 500
#: Rounds between looks at the held-out rows.
CHECK_EVERY = 10
SCORE_SCHEMA = "model_name string, fold int, metric double, in_catalog_sweep boolean"
RECORD_SCHEMA = ("model_name string, model_type string, boosting_type string, n_cv_fold int, num_boost_round int, "
                 "is_fitted boolean, oof_score double, trained_at timestamp")


@dataclass
class TrainingResult:
    """Lists have an item for each fold; ``curve`` has (fold, split, round, log_loss, metric) rows."""

    models: list[Ensemble]
    oof: DataFrame
    fold_scores: dict[int, float | None]
    pooled_score: float | None
    rounds_run: list[int]
    best_round: list[int | None]
    curve: list[dict]


class Patience:
    """Tells when a held-out metric has not improved for ``patience`` rounds."""

    def __init__(self, patience: int):
        self.patience, self.best = patience, {"log_loss": (math.inf, 0), "metric": (math.inf, 0)}
        self.rounds_run = self.best_round = None

    def see(self, number: int, log_loss: float | None, metric: float | None) -> None:
        """The values after round ``number``; rounds come in order."""
        if self.rounds_run is not None:
            return
        for name, value in (("log_loss", log_loss), ("metric", None if metric is None else -metric)):
            if value is None:
                continue
            if value < self.best[name][0]:
                self.best[name] = (value, number)
            if number - self.best[name][1] >= self.patience:
                self.rounds_run, self.best_round = number, max(1, self.best[name][1])
                return

    def finish(self, rounds: int) -> None:
        if self.rounds_run is None:
            self.rounds_run, self.best_round = rounds, max(1, self.best["log_loss"][1])


def _boost(training: B.Training, rounds: int, patience: int | None, log_every: int | None) -> tuple[list[Patience] | None, list[dict]]:
    """Run all rounds, or until every fold has stopped early."""
    stops = [Patience(patience) for _ in range(training.k)] if patience else None
    curve, done, groups = [], 0, ["fold", "split", "round"]
    while done < rounds and (folds := [i for i in range(training.k) if not stops or stops[i].rounds_run is None]):
        chunk = list(range(done + 1, min(done + CHECK_EVERY, rounds) + 1))
        for number in chunk:
            training.boost(number - 1, folds)
        done = chunk[-1]
        if stops:
            losses, metric = training.losses(chunk), {}
            if patience < rounds:  # else no metric can end the training
                seen = training.staged(chunk, ["valid"])
                metric = {(r["fold"], r["round"]): r["metric"] for r in M.group_metrics(M.ranked(seen, groups), groups).collect()}
            for fold in folds:
                for number in chunk:
                    stops[fold].see(number, losses.get((fold, number)), metric.get((fold, number)))
        if log_every and (logged := [r for r in chunk if r % log_every == 0 or r == rounds]):
            seen = materialize(training.staged(logged, ["train", "valid"]))
            found = M.log_loss(seen, groups).join(M.group_metrics(M.ranked(seen, groups), groups), groups, "left")
            curve += [r.asDict() for r in found.select(*groups, "log_loss", "metric").collect()]
        training.write_margins()
    for stop in stops or []:
        stop.finish(done)
    return stops, curve


def cross_validate(table: DataFrame, params: B.BoostParams, k: int = 2, seed: int = 42, patience: int | None = None,
                   log_every: int | None = None, early_stopping: bool = True) -> TrainingResult:
    """Stratified k-fold training with out-of-fold predictions.

    Gradient boosting stops early (patience ``DEFAULT_PATIENCE`` unless given) when ``early_stopping`` is on; dropout
    boosting and forests never do.  ``table`` is read several times and must have its rows in the same order each time, as
    stored tables do.
    """
    if params.boosting_type != "gbdt" or not early_stopping:
        patience = None
    elif patience is None:
        patience = DEFAULT_PATIENCE
    features = feature_columns(table)
    # Rows are ranked by key and label alone: a row of features is some hundred times wider.
    numbered = table.withColumn("_row", F.monotonically_increasing_id())
    folds = assign_folds(numbered.select("_row", KEY, LABEL), k=k, seed=seed).select("_row", "fold")
    # In a fixed order, so that sums over the rows, and thus the trees, are the same each time.
    folded = materialize(numbered.join(folds, "_row").sortWithinPartitions("_row").drop("_row"))
    training = B.Training(folded, fit_binning(folded, features, set(CATEGORY_COLUMNS) & set(features)), params, k, KEY, LABEL)
    try:
        if params.boosting_type == "rf":
            training.forest()
            stops, curve = None, []
        else:
            stops, curve = _boost(training, params.rounds, patience, log_every)
    finally:
        training.close()
    best = [s.best_round for s in stops] if stops else [None] * k
    models = [training.ensemble(i, best[i]) for i in range(k)]
    held_out = [m.predict(folded.where(F.col("fold") == i), [KEY, LABEL, "fold"]) for i, m in enumerate(models)]
    oof = materialize(reduce(DataFrame.unionByName, held_out))
    scored = M.group_metrics(M.ranked(oof, ["fold"]), ["fold"]).collect()
    pooled = M.group_metrics(M.ranked(oof.withColumn("all", F.lit(0)), ["all"]), ["all"]).first()
    return TrainingResult(models, oof, {r["fold"]: r["metric"] for r in scored}, pooled["metric"] if pooled else None,
                          [s.rounds_run for s in stops] if stops else [params.rounds] * k, best, curve)


# --- model store ------------------------------------------------------------------------------

def models_root(spark: SparkSession) -> str:
    return os.path.join(output_root(spark), "models")


def model_folder(spark: SparkSession, name: str) -> str:
    return os.path.join(models_root(spark), "models", name)


def save_models(spark: SparkSession, models: list[Ensemble], dictionary: DataFrame, path: str) -> str:
    """Write every fold's nodes, the feature list and the category dictionary, replacing earlier ones."""
    nodes = pa.concat_tables([m.nodes.append_column("fold", pa.array([i] * len(m.nodes), pa.int32())) for i, m in enumerate(models)])
    (spark.createDataFrame(nodes).repartition("fold").write.mode("overwrite").partitionBy("fold").parquet(os.path.join(path, "nodes")))
    features = [(i, f, models[0].boosting_type) for i, f in enumerate(models[0].features)]
    write_parquet(spark.createDataFrame(features, "place int, feature string, boosting_type string"), os.path.join(path, "features"))
    write_parquet(dictionary, os.path.join(path, "dictionary"))
    return path


def stored_nodes(spark: SparkSession, path: str) -> DataFrame:
    """The nodes of all folds of a stored model: ``fold`` and ``NODE_SCHEMA``."""
    return spark.read.schema(f"{NODE_SCHEMA}, fold int").parquet(os.path.join(path, "nodes"))


def load_model(spark: SparkSession, path: str, fold: int) -> tuple[Ensemble, DataFrame]:
    """(model, category dictionary) of one fold.  A model's size depends on its trees, not on any data."""
    nodes = stored_nodes(spark, path).where(F.col("fold") == fold).drop("fold").toArrow().sort_by([("tree", "ascending"), ("node", "ascending")])
    features = spark.read.parquet(os.path.join(path, "features")).orderBy("place").collect()
    return (Ensemble(nodes, [r["feature"] for r in features], features[0]["boosting_type"]),
            spark.read.schema("column string, value string, code int").parquet(os.path.join(path, "dictionary")))


def model_record(spark: SparkSession, name: str):
    """The record of a fitted model; an unknown or unfitted name is an error."""
    record = read_stored(spark, os.path.join(models_root(spark), "registry", name), RECORD_SCHEMA).first()
    if not record:
        raise ValueError(f"no model named {name!r} has been trained")
    if not record["is_fitted"]:
        raise RuntimeError(f"the model {name!r} is not fitted")
    return record


def load_named_model(spark: SparkSession, name: str, fold: int | None = None) -> tuple[Ensemble, DataFrame]:
    """(model, category dictionary) of a model trained earlier: its last fold, or the given one."""
    folds = model_record(spark, name)["n_cv_fold"]
    fold = folds - 1 if fold is None else fold
    if not 0 <= fold < folds:
        raise ValueError(f"the model {name!r} has no fold {fold}")
    return load_model(spark, model_folder(spark, name), fold)


def recorded_scores(spark: SparkSession) -> DataFrame:
    """The scores of all models trained so far, by fold and, with fold null, pooled."""
    return read_stored(spark, os.path.join(models_root(spark), "scores", "*"), SCORE_SCHEMA)


def train_named_model(spark: SparkSession, fs: FeatureSet, name: str, boosting_type: str = "dart", k: int = 2,
                      rounds: int = 10500, seed: int = 42, patience: int | None = None, in_catalog_sweep: bool = False,
                      **overrides) -> TrainingResult:
    """The training entry point: fold models, out-of-fold CSV, scores and record are stored under the model's name."""
    params = B.BoostParams(boosting_type=boosting_type, rounds=rounds, seed=seed, **overrides)
    result = cross_validate(fs.model_input(), params, k=k, seed=seed, patience=patience)
    path = save_models(spark, result.models, fs.dictionary, model_folder(spark, name))
    write_csv(result.oof.select(KEY, LABEL, "prediction"), os.path.join(path, "oof_csv"))
    scores = [(name, fold, result.fold_scores.get(fold), in_catalog_sweep) for fold in range(k)]
    write_parquet(spark.createDataFrame([*scores, (name, None, result.pooled_score, in_catalog_sweep)], SCORE_SCHEMA),
                  os.path.join(models_root(spark), "scores", name))
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    write_parquet(spark.createDataFrame([(name, "trees", params.boosting_type, k, rounds, True, result.pooled_score, now)], RECORD_SCHEMA),
                  os.path.join(models_root(spark), "registry", name))
    return result


# --- scoring ----------------------------------------------------------------------------

def batch_score_to(model: Ensemble, dictionary: DataFrame, features: DataFrame, csv_path: str, report_path: str) -> str:
    """Score a customer feature table and write the prediction CSV; returns its path."""
    write_parquet(E.unseen_values(features, dictionary, CATEGORY_COLUMNS), report_path)
    return write_csv(model.predict(scoring_input(features, dictionary), [KEY]), csv_path)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """A prediction CSV, its keys exactly as written."""
    return (spark.read.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path, header=True, schema=f"{KEY} string, prediction double"))
