"""Learners on a small invented panel with a planted signal (made up for the test)."""

import pytest
from pyspark.sql import functions as F

from riskloom.operators import boosting as B
from riskloom.operators import encoding as E
from riskloom.operators import metrics as M
from riskloom.plans import training as TR


@pytest.fixture(scope="module")
def planted(spark):
    n = 600
    df = spark.range(n).select(
        F.format_string("c%05d", F.col("id")).alias("customer_ID"),
        (F.rand(3) * 10).cast("float").alias("x_mean"),
        F.when(F.rand(4) < 0.2, F.lit(None)).otherwise(F.rand(5)).cast("float").alias("noise"),
        F.lit(1.5).cast("float").alias("constant"),
        (F.col("id") % 3).cast("int").alias("B_30_last"),
    )
    df = df.withColumn("target", ((F.col("x_mean") + F.rand(6) * 4) > 8).cast("int"))
    return df.checkpoint(eager=True)


def params(kind, rounds, **more):
    return B.BoostParams(boosting_type=kind, rounds=rounds, min_data_in_leaf=10, feature_fraction=0.5, **more)


def _metric(oof):
    return M.group_metrics(M.ranked(oof.withColumn("_g", F.lit(0)), ["_g"]), ["_g"]).first()["metric"]


@pytest.mark.parametrize("kind,rounds", [("gbdt", 12), ("dart", 12), ("rf", 20)])
def test_learners_find_the_signal(planted, kind, rounds):
    res = TR.cross_validate(planted, params(kind, rounds, learning_rate=0.3), k=3)
    assert res.oof.count() == planted.count()
    assert res.oof.where("prediction < 0 OR prediction > 1 OR prediction IS NULL").count() == 0
    assert _metric(res.oof) > 0.3
    for model, best in zip(res.models, res.best_round):
        nodes = model.nodes.to_pandas()
        assert nodes["tree"].nunique() == (best or rounds)
        assert not (nodes["feature"] == "constant").any()
        assert nodes[nodes["node"] > 0]["n_rows"].min() >= 10


def test_shuffled_labels_learn_nothing(planted):
    shuffled = planted.withColumn("target", (F.rand(11) < 0.3).cast("int"))
    assert abs(_metric(TR.cross_validate(shuffled, params("gbdt", 4)).oof)) < 0.15


def test_unknown_boosting_type_is_rejected():
    with pytest.raises(ValueError):
        B.BoostParams(boosting_type="goss")


def test_early_stopping_law(planted):
    res = TR.cross_validate(planted, params("gbdt", 40, learning_rate=0.5), patience=3)
    assert any(run < 40 for run in res.rounds_run)
    for run, best, model in zip(res.rounds_run, res.best_round, res.models):
        assert best <= run <= 40 and (run == 40 or run == best + 3)
        assert model.nodes["tree"].to_pandas().nunique() == best


def test_patience_takes_the_metric_that_stalls_first():
    stop = TR.Patience(2)
    for number, loss, metric in [(1, 0.5, 0.1), (2, 0.4, 0.3), (3, 0.3, 0.3), (4, 0.2, 0.2), (5, 0.1, 0.9)]:
        stop.see(number, loss, metric)
    assert (stop.rounds_run, stop.best_round) == (4, 2)


def test_written_margins_change_no_dropout_model(planted, monkeypatch):
    p = params("dart", 12, learning_rate=0.3, skip_drop=0.0, drop_rate=0.3)
    whole = TR.cross_validate(planted, p)
    monkeypatch.setattr(B, "UNWRITTEN_TREES", 2)
    monkeypatch.setattr(TR, "CHECK_EVERY", 3)
    parts = TR.cross_validate(planted, p)
    for a, b in ((a.nodes.to_pandas(), b.nodes.to_pandas()) for a, b in zip(whole.models, parts.models)):
        assert a["feature"].tolist() == b["feature"].tolist()
        assert a["value"].fillna(0).tolist() == pytest.approx(b["value"].fillna(0).tolist())


def test_saved_model_scores_identically(spark, planted):
    from riskloom.sources.sinks import run_folder
    res = TR.cross_validate(planted, params("dart", 6))
    path = TR.save_models(spark, res.models, E.fit_dictionary(planted, ["B_30_last"]), run_folder(spark, "persist_test"))
    for fold in (0, 1):
        loaded, dictionary = TR.load_model(spark.newSession(), path, fold)
        assert dictionary.count() == 3 and loaded.features == res.models[fold].features
        a, b = ({r[0]: r[1] for r in m.predict(planted, ["customer_ID"]).collect()} for m in (res.models[fold], loaded))
        assert a == b
    few = planted.where("x_mean < 1")
    assert all(a[r[0]] == r[1] for r in loaded.predict(few, ["customer_ID"]).collect())


def test_dropped_trees_span_all_ages():
    import random
    run = object.__new__(B.Training)
    run.params, run.rng, run.models = B.BoostParams(skip_drop=0.0), [random.Random(1)], [B.FoldModel(0.0, trees=[None] * 5000)]
    dropped = [i for _ in range(20) for i in run.dropped(0)]
    assert max(dropped) > 4500 and min(dropped) < 500


def test_folds_are_dealt_without_the_features(planted, monkeypatch):
    """Ranking sorts and shuffles its rows, so a wide table of features must stay out of it."""
    seen, deal = [], TR.assign_folds
    monkeypatch.setattr(TR, "assign_folds", lambda rows, **options: seen.append(set(rows.columns)) or deal(rows, **options))
    oof = TR.cross_validate(planted, params("gbdt", 2)).oof
    assert seen and not seen[0] & {"x_mean", "noise", "constant", "B_30_last"}
    assert sorted(r[0] for r in oof.select("customer_ID").collect()) == sorted(r[0] for r in planted.select("customer_ID").collect())
