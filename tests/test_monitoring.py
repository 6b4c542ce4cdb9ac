"""Stored models in use: node tables, importance, explanations, monthly risk, drift."""

import math
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.functions.scalar import order_key, packed_order_key
from riskloom.operators import explain, trees as T
from riskloom.operators.binning import Binning
from riskloom.operators.boosting import BoostParams, FoldModel, Training
from riskloom.plans import modelling, monitoring, training as TR


@pytest.fixture(scope="module")
def stored(spark, sf001):
    modelling.cross_validated_training(spark, sf001, name="monitored", rounds=6)
    return "monitored"


def small_model():
    """Two trees on made-up rows with a missing value and a category."""
    draw, n = np.random.default_rng(4), 400
    bins = draw.integers(0, 4, (4, n)).astype(np.uint8)
    bins[1, draw.random(n) < 0.2] = T.OTHER
    g = bins[0] * 1.0 - (bins[1] == T.OTHER) * 2 + (bins[2] == 2) * (bins[0] > 1) - bins[3] * 0.3
    categorical, limits = np.array([False, False, True, False]), T.Limits(leaves=8, rows=10)
    run = object.__new__(Training)
    run.params, run.binning = BoostParams(boosting_type="gbdt"), Binning(list("abcd"), {"c"}, [np.arange(4.0)] * 4)
    run.models = [FoldModel(-1.0, [T.grow_here(bins, s * g, np.ones(n), categorical, limits) for s in (1, -0.5)],
                            [[0, 1, 2, 3]] * 2, [0.5, 0.7])]
    return run.ensemble(0), bins.T[:30]


def known_value(model, row, known):
    """The sum of all trees when only the features in ``known`` are known."""
    nodes, start, total = model.nodes["n_rows"].to_pylist(), 0, 0.0
    for router, values in zip(model.routers, model.values):
        def value(node):
            right, left = router.side[node]
            if left == node:
                return values[node]
            feature = router.feature[node]
            if feature in known:
                return value(left if int(router.left_bins[node]) >> int(row[feature]) & 1 else right)
            return (nodes[start + left] * value(left) + nodes[start + right] * value(right)) / nodes[start + node]
        total += value(0)
        start += len(values)
    return total


def test_contributions_are_means_over_all_orders():
    model, bins = small_model()
    assert len(model.used) >= 3
    rows = bins[:, [model.features.index(f) for f in model.used]]
    leaves = explain.paths(model)
    got, n = explain.shapley(leaves, rows), len(model.used)
    assert explain.base_value(leaves) == pytest.approx(known_value(model, rows[0], set()))
    for row, values in zip(rows[:12], got):
        want = np.zeros(n)
        for order in permutations(range(n)):
            for i, feature in enumerate(order):
                want[feature] += known_value(model, row, set(order[:i + 1])) - known_value(model, row, set(order[:i]))
        assert values == pytest.approx(want / math.factorial(n), abs=1e-12)
    assert got.sum(1) + explain.base_value(leaves) == pytest.approx(model.margin(rows))


def test_explanations_add_up_to_the_score(spark, sf001, stored):
    scores = modelling.batch_scoring(spark, sf001, stored)
    whole = monitoring.score_explanations(spark, sf001, stored).groupBy("customer_ID").agg(F.sum("contribution").alias("odds"))
    both = scores.join(whole, "customer_ID")
    assert both.count() == scores.count()
    assert both.where(F.abs(F.col("odds") - F.ln(F.col("prediction") / (1 - F.col("prediction")))) > 1e-9).count() == 0


def test_stored_trees_and_importance(spark, stored):
    nodes = modelling.stored_model_trees(spark, stored).toPandas()
    rows = {(r.fold, r.tree, r.node): r for r in nodes.itertuples()}
    for r in rows.values():
        if isinstance(r.feature, str):
            sides = [rows[r.fold, r.tree, int(c)] for c in (r.left_child, r.right_child)]
            assert sum(s.n_rows for s in sides) == r.n_rows and min(s.n_rows for s in sides) >= 40 and r.gain > 0
            assert (r.codes is None) != np.isnan(r.threshold)
        else:
            assert not np.isnan(r.value) and np.isnan(r.gain)
    found = modelling.feature_importance(spark, stored).toPandas()
    assert len(found) == 2 * found["feature"].nunique() and found["feature"].nunique() == 225 + 29 + 32
    assert found.groupby("fold").gain_share.sum().tolist() == pytest.approx([1, 1])
    assert (found[found.splits == 0].gain_share == 0).all() and found.splits.sum() == nodes.feature.notna().sum()


def test_monthly_risk_ends_with_the_present_scores(spark, sf001, stored):
    history = monitoring.monthly_risk_history(spark, sf001, stored).toPandas()
    assert not history.duplicated(["month", "customer_ID"]).any() and history.prediction.between(0, 1).all()
    now = modelling.batch_scoring(spark, sf001, stored).toPandas().set_index("customer_ID").prediction
    last = history[history.month == history.month.max()].set_index("customer_ID").prediction
    assert set(last.index) == set(now.index) and (last - now[last.index]).abs().max() < 1e-12
    ordered = history.sort_values(["customer_ID", "month"])
    same = (ordered.customer_ID == ordered.customer_ID.shift()) & (ordered.n_statements == ordered.n_statements.shift())
    assert (ordered.prediction[same] == ordered.prediction.shift()[same]).all()
    assert (ordered.n_statements.diff()[ordered.customer_ID == ordered.customer_ID.shift()] >= 0).all()


def test_only_the_catalog_sweep_counts_as_trained(spark, sf001, stored):
    assert TR.recorded_scores(spark).where(f"model_name = '{stored}'").count() == 3
    listed = modelling.trained_model_list(spark, sf001)
    assert listed.where("is_fitted OR fold IS NOT NULL OR score IS NOT NULL").count() == 0 and listed.count() == 6


def test_distribution_gaps_match_plain_search(spark):
    draw, rows = np.random.default_rng(0), []
    for i in range(300):
        rows.append((bool(i % 3), None if i % 7 == 0 else float(draw.integers(0, 9) + i % 3), str(draw.choice(["a", "A", "b"])), None))
    table = spark.createDataFrame(rows, "known boolean, x double, c string, empty double")
    got = {r["feature"]: r for r in monitoring.distribution_gaps(table, "known", ["c"]).collect()}
    a, b = (np.array([r[1] for r in rows if r[0] == k and r[1] is not None]) for k in (True, False))
    assert got["x"]["drift"] == pytest.approx(max(abs((a <= v).mean() - (b <= v).mean()) for v in range(12)))
    a, b = (np.array([r[2] for r in rows if r[0] == k]) for k in (True, False))
    assert got["c"]["drift"] == pytest.approx(sum(abs((a == v).mean() - (b == v).mean()) for v in "aAb") / 2)
    assert got["x"]["labelled_missing"] == pytest.approx(sum(r[0] and r[1] is None for r in rows) / 200)
    assert got["empty"]["drift"] is None and got["empty"]["unlabelled_missing"] == 1


@pytest.mark.parametrize("widest", [1000, 2 ** 62])
def test_packed_keys_order_like_structs(spark, widest):
    days = [None, "1900-01-01", "2025-05-05", "2099-12-31"]
    rows = [(d, t, i) for d in days for t in (None, "2025-01-01 00:00:00", "2026-01-01 00:00:00.000001") for i in (None, -widest, 7, widest)]
    df = spark.createDataFrame(rows, "d string, t string, i long").selectExpr("cast(d AS date) d", "cast(t AS timestamp) t", "i")
    by = ("d", "t", "i")
    key = packed_order_key(df, by)
    assert df.select(key.alias("k")).schema["k"].dataType.typeName() == ("decimal" if widest == 1000 else "struct")
    packed, plain = (df.orderBy(k).collect() for k in (key, order_key(by, df.schema)))
    assert packed == plain
