"""Model jobs over a folder of tables: out-of-fold learners, early stopping,
learning curves, the catalog sweep, persistence checks, batch scoring and
the end-to-end run.

Every job takes its rounds, folds and seed as arguments; the defaults are the
model's full configuration of 10,500 rounds.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from riskloom.operators import boosting as B
from riskloom.operators.history import entity_history
from riskloom.operators.quality import catalog_issues
from riskloom.plans import training as TR
from riskloom.plans.features import KEY, LABEL, FeatureSet, scoring_input
from riskloom.plans.statements import customer_features_from
from riskloom.session import materialize
from riskloom.sources.sinks import run_folder
from riskloom.sources.tables import read_catalog, read_statements
from riskloom.spec import STATEMENTS

ROUNDS = B.BoostParams.rounds

OOF_COLUMNS = [KEY, LABEL, "fold", "prediction"]


def _train(spark: SparkSession, tables_dir: str, boosting_type: str, rounds: int, k: int, seed: int, **options) -> TR.TrainingResult:
    params = B.BoostParams(boosting_type=boosting_type, rounds=rounds, seed=seed)
    return TR.cross_validate(FeatureSet(spark, tables_dir).model_input(), params, k=k, seed=seed, **options)


def gbdt_oof(spark: SparkSession, tables_dir: str, rounds: int = ROUNDS, k: int = 2, seed: int = 42,
             patience: int = TR.DEFAULT_PATIENCE) -> DataFrame:
    """Out-of-fold probabilities from gradient boosting (early stopping on)."""
    return _train(spark, tables_dir, "gbdt", rounds, k, seed, patience=patience).oof.select(*OOF_COLUMNS)


def dart_oof(spark: SparkSession, tables_dir: str, rounds: int = ROUNDS, k: int = 2, seed: int = 42) -> DataFrame:
    """Out-of-fold probabilities from boosting with tree dropout."""
    return _train(spark, tables_dir, "dart", rounds, k, seed).oof.select(*OOF_COLUMNS)


def random_forest_oof(spark: SparkSession, tables_dir: str, trees: int = ROUNDS, k: int = 2, seed: int = 42) -> DataFrame:
    """Out-of-fold probabilities from a bagged random forest."""
    return _train(spark, tables_dir, "rf", trees, k, seed).oof.select(*OOF_COLUMNS)


def cross_validated_training(spark: SparkSession, tables_dir: str, name: str = "default_model",
                             boosting_type: str = "dart", k: int = 2, rounds: int = ROUNDS,
                             seed: int = 42) -> DataFrame:
    """Train, save fold models, write the out-of-fold CSV and record the model."""
    fs = FeatureSet(spark, tables_dir)
    return TR.train_named_model(spark, fs, name, boosting_type=boosting_type, k=k, rounds=rounds, seed=seed).oof.select(*OOF_COLUMNS)


def early_stopping_round(spark: SparkSession, tables_dir: str, patience: int = TR.DEFAULT_PATIENCE,
                         limit: int = ROUNDS, k: int = 2, seed: int = 42) -> DataFrame:
    """Per fold: rounds run, best round and the kept model's held-out metric."""
    res = _train(spark, tables_dir, "gbdt", limit, k, seed, patience=patience)
    rows = [(i, res.rounds_run[i], res.best_round[i], res.fold_scores.get(i)) for i in range(k)]
    return spark.createDataFrame(rows, "fold int, rounds_run int, best_round int, best_metric double")


def learning_curve(spark: SparkSession, tables_dir: str, rounds: int = ROUNDS, every: int = TR.DEFAULT_LOG_EVERY,
                   k: int = 2, seed: int = 42) -> DataFrame:
    """Per fold, split and logged round: log loss and rank metric of the first r trees."""
    curve = _train(spark, tables_dir, "gbdt", rounds, k, seed, log_every=every, early_stopping=False).curve
    rows = [tuple(r[c] for c in ("fold", "split", "round", "log_loss", "metric")) for r in curve]
    return spark.createDataFrame(rows, "fold int, split string, round int, log_loss double, metric double")


def catalog_training_sweep(spark: SparkSession, tables_dir: str, rounds: int | None = None, seed: int = 42) -> DataFrame:
    """Train every valid catalog configuration and report its pooled out-of-fold score.

    ``rounds`` takes the place of every configuration's own number of rounds, for trial runs.
    """
    catalog = read_catalog(spark, tables_dir)
    bad = catalog_issues(catalog).select("model_name").distinct()
    fs = FeatureSet(spark, tables_dir)
    rows = []
    for m in catalog.join(bad, "model_name", "left_anti").orderBy("model_name").collect():
        kind = m["boosting_type"].strip().lower()
        res = TR.train_named_model(spark, fs, m["model_name"], boosting_type=kind, k=m["n_cv_fold"],
                                   rounds=rounds or m["num_boost_round"], seed=seed, in_catalog_sweep=True)
        rows.append((m["model_name"], kind, m["n_cv_fold"], res.pooled_score))
    return spark.createDataFrame(rows, "model_name string, boosting_type string, n_cv_fold int, oof_score double")


def fold_model_persistence(spark: SparkSession, tables_dir: str, boosting_type: str = "dart",
                           rounds: int = ROUNDS) -> DataFrame:
    """Score with each fold's model before saving and after loading it back in a new session."""
    fs, name = FeatureSet(spark, tables_dir), "persistence_check"
    res = TR.train_named_model(spark, fs, name, boosting_type=boosting_type, rounds=rounds)
    fresh, parts = spark.newSession(), []
    for fold, model in enumerate(res.models):
        loaded, dictionary = TR.load_named_model(fresh, name, fold)
        saved = model.predict(fs.scoring_input(), [KEY]).withColumnRenamed("prediction", "prediction_saved")
        again = loaded.predict(scoring_input(fs.customer, dictionary), [KEY]).withColumnRenamed("prediction", "prediction_loaded")
        parts.append(saved.join(again, KEY).select(KEY, F.lit(fold).alias("fold"), "prediction_saved", "prediction_loaded"))
    return reduce(DataFrame.unionByName, parts)


def batch_scoring(spark: SparkSession, tables_dir: str, name: str = "default_model", fold: int | None = None) -> DataFrame:
    """Score every customer with the stored model ``name`` (its last fold by default), write the prediction CSV and
    return its rows.  Nothing is trained: an unknown name is an error."""
    return score_statements(spark, read_statements(spark, tables_dir), name, fold)


def score_statements(spark: SparkSession, statements: DataFrame, name: str, fold: int | None = None) -> DataFrame:
    """``batch_scoring`` for any table of statements."""
    model, dictionary = TR.load_named_model(spark, name, fold)
    features = materialize(customer_features_from(entity_history(statements, STATEMENTS)))
    out = run_folder(spark, "batch_scoring")
    path = TR.batch_score_to(model, dictionary, features, os.path.join(out, "predictions"), os.path.join(out, "unseen_categories"))
    return TR.read_predictions(spark, path)


def trained_model_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog model with the scores that its catalog sweep recorded: a row per fold and one, with fold null, for
    all of them pooled.  Other models have one row without fold and score."""
    scores = TR.recorded_scores(spark).where("in_catalog_sweep")
    return (read_catalog(spark, tables_dir).join(scores, "model_name", "left")
            .select("model_name", "model_type", "boosting_type", F.coalesce("in_catalog_sweep", F.lit(False)).alias("is_fitted"),
                    "fold", F.col("metric").alias("score")))


def stored_model_trees(spark: SparkSession, name: str = "default_model") -> DataFrame:
    """A stored model as a table with one row for each node of its trees, for audits and for scoring elsewhere."""
    TR.model_record(spark, name)
    nodes = TR.stored_nodes(spark, TR.model_folder(spark, name))
    return nodes.select("fold", *[c for c in nodes.columns if c != "fold"])


def feature_importance(spark: SparkSession, name: str = "default_model") -> DataFrame:
    """How often the trees of each fold split on a feature, and its share of the fall in training loss by all splits."""
    splits = stored_model_trees(spark, name).where("feature IS NOT NULL").groupBy("fold", "feature").agg(
        F.count("*").alias("splits"), F.sum("gain").alias("gain"))
    whole = splits.groupBy("fold").agg(F.sum("gain").alias("whole"))
    features = spark.read.parquet(os.path.join(TR.model_folder(spark, name), "features")).select("feature")
    folds = spark.range(TR.model_record(spark, name)["n_cv_fold"]).select(F.col("id").cast("int").alias("fold"))
    return (folds.join(whole, "fold", "left").join(features).join(splits, ["fold", "feature"], "left")
            .select("fold", "feature", F.coalesce("splits", F.lit(0).cast("long")).alias("splits"),
                    F.when(F.col("whole").isNotNull(), F.coalesce("gain", F.lit(0.0)) / F.col("whole")).alias("gain_share")))


def full_model_run(spark: SparkSession, tables_dir: str, rounds: int = ROUNDS, k: int = 2, seed: int = 42) -> DataFrame:
    """Statements and labels in; feature tables, fold models, out-of-fold CSV and
    predictions for customers without a label out."""
    fs = FeatureSet(spark, tables_dir)
    out = run_folder(spark, "full_model_run")
    fs.write(os.path.join(out, "features"))
    res = TR.train_named_model(spark, fs, "full_run", boosting_type="dart", rounds=rounds, k=k, seed=seed)
    unlabelled = fs.customer.join(fs.labels.select(KEY).distinct(), KEY, "left_anti")
    path = TR.batch_score_to(res.models[-1], fs.dictionary, unlabelled, os.path.join(out, "predictions"),
                             os.path.join(out, "unseen_categories"))
    return TR.read_predictions(spark, path)
