import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from riskloom.operators import blending, comparison

SCORES = "model_name string, split string, customer_ID string, prediction double, target int"


def plain_metric(prediction, customer, target):
    """The rank metric row by row, from its definition."""
    order = np.lexsort((target, customer, -prediction))
    y = target[order]
    weight = np.where(y == 0, 20, 1)
    if y.sum() in (0, len(y)):
        return None

    def area(y, weight):
        return (weight * (np.cumsum(y) / y.sum() - np.cumsum(weight) / weight.sum())).sum()

    best = np.sort(y)[::-1]
    capture = y[np.cumsum(weight) <= np.floor(0.04 * weight.sum())].sum() / y.sum()
    return (area(y, weight) / area(best, np.where(best == 0, 20, 1)) + capture) / 2


def plain_interval(a, b, draws=1500):
    """Bootstrap the gap of two frames of evaluation rows by copying rows."""
    rng, gaps = np.random.default_rng(7), []
    names = np.unique(a["customer_ID"])
    for _ in range(draws):
        drawn = pd.DataFrame({"customer_ID": rng.choice(names, len(names))})
        metrics = [plain_metric(*(drawn.merge(rows, on="customer_ID")[c].to_numpy()
                                  for c in ("prediction", "customer_ID", "target"))) for rows in (a, b)]
        if None not in metrics:
            gaps.append(metrics[0] - metrics[1])
    return np.quantile(gaps, [0.025, 0.975])


def invented_scores(spark, customers, noise):
    """Made-up predictions: each model sees the outcome through its own amount of noise."""
    rng = np.random.default_rng(3)
    target = (rng.random(customers) < 0.3).astype(int)
    rows = pd.concat([pd.DataFrame({
        "model_name": name, "split": "oof", "customer_ID": [f"c{i:05d}" for i in range(customers)],
        "prediction": 1 / (1 + np.exp(-(target - 0.5 + rng.normal(0, spread, customers)))), "target": target})
        for name, spread in noise.items()])
    return rows, spark.createDataFrame(rows, SCORES)


@pytest.mark.parametrize("customers", [300, 2500])
def test_intervals_match_copied_rows(spark, customers):
    plain, rows = invented_scores(spark, customers, {"good": 1.0, "poor": 2.0})
    got = comparison.compare_models(rows.repartition(5)).collect()
    assert len(got) == 1 and (got[0]["model_a"], got[0]["model_b"]) == ("good", "poor")
    assert got[0]["n_customers"] == customers
    a, b = (plain[plain["model_name"] == name] for name in ("good", "poor"))
    for column, own in (("metric_a", a), ("metric_b", b)):
        assert got[0][column] == pytest.approx(plain_metric(*(own[c].to_numpy() for c in (
            "prediction", "customer_ID", "target"))))
    low, high = plain_interval(a, b, 600)
    assert abs(got[0]["low"] - low) < 0.15 * (high - low) and abs(got[0]["high"] - high) < 0.15 * (high - low)


@pytest.mark.parametrize("customers", [200, 2500])
def test_models_that_rank_alike_have_no_gap(spark, customers):
    _, rows = invented_scores(spark, customers, {"one": 1.0})
    same = rows.unionByName(rows.withColumn("model_name", F.lit("two")).withColumn(
        "prediction", F.col("prediction") / 3 + 0.1))
    got = comparison.compare_models(same, draws=100).first()
    assert got["low"] == got["high"] == 0 and got["metric_a"] == got["metric_b"]


def test_one_class_has_no_interval(spark):
    rows = spark.createDataFrame([(m, "oof", c, 0.5, 1) for m in "ab" for c in "xyz"], SCORES)
    got = comparison.compare_models(rows, draws=20).first()
    assert got["n_customers"] == 3 and got["metric_a"] is None and got["low"] is None and got["high"] is None


def log_loss(prediction, target):
    prediction = np.clip(prediction, 1e-15, 1 - 1e-15)
    return -np.where(target == 1, np.log(prediction), np.log(1 - prediction)).mean()


def test_blend_weights_are_the_best(spark):
    plain, rows = invented_scores(spark, 800, {"a": 1.0, "b": 1.5, "c": 4.0})
    gathered = blending.gather_predictions(rows, ["a", "b", "c"])
    weights = blending.fit_blend(gathered.join(rows.select("customer_ID", "target").distinct(), "customer_ID"), 3)
    assert min(weights) >= 0 and sum(weights) == pytest.approx(1)
    table = plain.pivot(index="customer_ID", columns="model_name", values="prediction").to_numpy()
    target = plain[plain["model_name"] == "a"]["target"].to_numpy()
    best = log_loss(table @ weights, target)
    steps = np.linspace(0, 1, 51)
    grid = [log_loss(table @ [x, y, 1 - x - y], target) for x in steps for y in steps if x + y <= 1]
    assert best <= min(grid) + 1e-12


def test_blend_fills_gaps_and_handles_no_outcomes(spark):
    rows = spark.createDataFrame([("a", "oof", "x", 0.2, 1), ("b", "oof", "x", 0.4, 1), ("b", "test", "y", 0.9, 1)],
                                 SCORES)
    gathered = blending.gather_predictions(rows.union(rows), ["a", "b"])
    assert blending.fit_blend(gathered.withColumn("target", F.lit(1)).where("false"), 2) == [0.5, 0.5]
    got = {r["customer_ID"]: r["prediction"] for r in blending.blend(gathered, [0.25, 0.75]).collect()}
    assert got == {"x": pytest.approx(0.35), "y": pytest.approx(0.9)}
    assert blending.blend(blending.gather_predictions(rows, []), []).count() == 0
