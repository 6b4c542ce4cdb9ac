import pytest
from pyspark.sql import functions as F
from riskloom.operators import metrics as M

G = ["model_name", "split"]


def _scores(spark, labels, model="m"):
    n = len(labels)
    rows = [(model, f"k{i:03d}", "oof", 0, float(n - i), y) for i, y in enumerate(labels)]
    return spark.createDataFrame(rows, "model_name string, customer_ID string, split string, fold int, "
                                       "prediction double, target int")


@pytest.mark.parametrize("labels,W,D,Gi", [
    ([1, 1, 0, 0, 0], 62, 1.0, 1.0),
    ([1, 0, 1, 0, 0], 62, 0.5, 67 / 129),
    ([0, 0, 0, 1, 1], 62, 0.0, -81 / 43),
    ([1, 1, 1, 0], 23, 0.0, 1.0),
])
def test_metric_goldens(spark, labels, W, D, Gi):
    rows = _scores(spark, labels)
    r = M.group_metrics(M.ranked(rows, G), G).first()
    assert r["capture"] == pytest.approx(D) and r["gini"] == pytest.approx(Gi)
    assert r["metric"] == pytest.approx((D + Gi) / 2)
    assert M.class_totals(rows, G).first()["total_weight"] == W


def test_one_class_gives_null(spark):
    r = M.group_metrics(M.ranked(_scores(spark, [1, 1, 1]), G), G).first()
    assert r["capture"] is None and r["gini"] is None and r["metric"] is None


def test_ties_are_broken_by_key(spark):
    rows = _scores(spark, [1, 0, 0, 1]).withColumn("prediction", F.lit(0.5))
    got = [r["customer_ID"] for r in M.ranked(rows.repartition(3), G).orderBy("rank").collect()]
    assert got == sorted(got)
