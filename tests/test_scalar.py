import math

import pytest
from pyspark.sql import functions as F

from riskloom.functions.scalar import class_weight, half_precision, round_half_even_2, utc_date


def _one(spark, expr, values, dtype="float", by_name=False):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr("x" if by_name else F.col("x"))).collect()]


def test_round_two_decimals_in_single_precision(spark):
    got = _one(spark, round_half_even_2, [0.125, 0.375, 2.675, 0.015, None], by_name=True)
    want = [0.12, 0.38, 2.68, 0.02, None]
    for g, w in zip(got, want):
        assert (g is None and w is None) or math.isclose(g, w, rel_tol=1e-6)


@pytest.mark.parametrize("x,want", [
    (0.1, 0.0999755859375), (2049.0, 2048.0), (2051.0, 2052.0), (65519.0, 65504.0),
    (65520.0, math.inf), (1e-8, 0.0), (6e-8, 5.960464477539063e-08), (-2051.0, -2052.0), (0.0, 0.0),
])
def test_half_precision(spark, x, want):
    got = _one(spark, half_precision, [x], by_name=True)[0]
    assert got == pytest.approx(want, rel=1e-6) if math.isfinite(want) else got == want


def test_half_precision_keeps_null(spark):
    assert _one(spark, half_precision, [None], by_name=True)[0] is None


def test_utc_date_ignores_session_zone(spark):
    import datetime as dt
    epoch = dt.datetime(2026, 4, 1, 3, 30, tzinfo=dt.timezone.utc).timestamp()
    df = spark.range(1).select(F.timestamp_seconds(F.lit(int(epoch))).alias("ts"))
    prev = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        local, utc = df.select(F.col("ts").cast("date"), utc_date(F.col("ts"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)
    assert str(local) == "2026-03-31" and str(utc) == "2026-04-01"


def test_class_weight(spark):
    assert _one(spark, class_weight, [0, 1], "int") == [20, 1]


def test_half_precision_keeps_nan_and_sign(spark):
    got = _one(spark, half_precision, [float("nan"), -0.1, -70000.0], by_name=True)
    assert math.isnan(got[0])
    assert got[1] == pytest.approx(-0.0999755859375, rel=1e-6)
    assert got[2] == -math.inf
