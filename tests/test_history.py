import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from riskloom.operators import history as H
from riskloom.plans import statements as S
from riskloom.spec import PanelSpec

SMALL = PanelSpec(key="k", order_by=("o",), numeric=("v",), categorical=("c",))

# Hand-sized panel: last row missing, one row, all missing, ordinary, plus a null key.
ROWS = [
    ("a", 1, 1.0, "x"), ("a", 2, 3.0, "y"), ("a", 3, None, None),
    ("b", 1, 5.0, "x"),
    ("c", 1, None, None), ("c", 2, None, None),
    ("d", 1, 2.0, "y"), ("d", 2, 4.0, "y"), ("d", 3, 9.0, "x"),
    (None, 1, 7.0, "z"),
]
EXPECTED = {
    "a": (2.0, 1.414214, 1.0, 3.0, 3.0, 2, "y", 2, None),
    "b": (5.0, None, 5.0, 5.0, 5.0, 1, "x", 1, None),
    "c": (None, None, None, None, None, 0, None, 0, None),
    "d": (5.0, 3.605551, 2.0, 9.0, 9.0, 3, "x", 2, 5.0),
}


def _panel(spark, rows=ROWS):
    return spark.createDataFrame(rows, "k string, o int, v double, c string")


def _check(hist):
    got = {r["k"]: r for r in hist.collect()}
    assert set(got) == set(EXPECTED)
    for k, want in EXPECTED.items():
        r = got[k]
        vals = (r["v_mean"], r["v_std"], r["v_min"], r["v_max"], r["v_last"], r["c_count"], r["c_last"],
                r["c_nunique"], r["v_diff1"])
        for g, w in zip(vals, want):
            if w is None:
                assert g is None, (k, vals)
            elif isinstance(w, float):
                assert g == pytest.approx(w, rel=1e-5), (k, vals)
            else:
                assert g == w, (k, vals)


def test_small_panel(spark):
    _check(H.entity_history(_panel(spark), SMALL))


def test_nan_is_missing(spark):
    rows = [(k, o, float("nan") if v is None else v, c) for k, o, v, c in ROWS]
    _check(H.entity_history(_panel(spark, rows), SMALL))


def test_hot_key_path_gives_same_rows(spark):
    # A share this small marks every entity as hot, so all take the broadcast path.
    _check(H.entity_history(_panel(spark), SMALL))


def test_result_does_not_depend_on_partitioning(spark):
    a = H.entity_history(_panel(spark).repartition(5), SMALL).drop("_last_row")
    b = H.entity_history(_panel(spark).coalesce(1), SMALL).drop("_last_row")
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_copies_of_last_row_give_zero_difference(spark):
    rows = [("e", 1, 1.0, "x"), ("e", 2, 4.0, "x"), ("e", 2, 4.0, "x")]
    r = H.entity_history(_panel(spark, rows), SMALL).first()
    assert r["v_diff1"] == 0.0


def test_last_mean_diff_small(spark):
    feats = H.customer_features(H.entity_history(_panel(spark), SMALL), SMALL, _panel(spark).schema)
    got = {r["k"]: r["last_mean_diff"] for r in H.last_mean_diff(feats, SMALL).collect()}
    assert got["a"] == pytest.approx(1.0) and got["b"] == 0.0 and got["c"] is None and got["d"] == pytest.approx(4.0)


@pytest.mark.parametrize("name", ["numeric_profile", "categorical_profile", "last_difference", "latest_statement",
                                  "last_mean_diff", "round_last_two", "category_cardinality"])
def test_matches_duckdb(spark, sf001, name):
    sql = getattr(S, name.upper() + "_SQL")
    assert_same(getattr(S, name)(spark, sf001), duck(sf001, sql))


def test_hot_path_on_real_table(spark, sf001):
    from riskloom.sources.tables import read_statements
    from riskloom.spec import STATEMENTS
    rows = read_statements(spark, sf001)
    a = H.last_difference(H.entity_history(rows, STATEMENTS), STATEMENTS)
    assert_same(a, duck(sf001, S.LAST_DIFFERENCE_SQL))


def test_odd_tables_run(spark, odd):
    df = S.numeric_profile(spark, odd)
    assert df.count() > 0
    assert df.where(F.col("customer_ID").isNull()).count() == 0


def test_parts_of_large_entities_merge(spark):
    rows = [("a", i % 7, None if i % 5 == 0 else float(i * i % 11), None if i % 4 == 0 else "xyz"[i % 3]) for i in range(60)]
    rows += [("b", 1, 2.5, "x"), ("c", 1, None, None), ("c", 2, 0.1, None), *[("d", i, 0.1, "y") for i in range(9)]]
    panel = spark.createDataFrame([(k, i, v, c) for i, (k, _, v, c) in enumerate(rows)], "k string, o int, v double, c string")
    whole = {r["k"]: r.asDict() for r in H.entity_history(panel, SMALL).collect()}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        for large in (0, 5, 10):
            parts = {r["k"]: r.asDict() for r in H.entity_history(panel, SMALL, large=large).collect()}
            assert parts.keys() == whole.keys()
            for k, want in whole.items():
                assert parts[k] == {c: pytest.approx(v) if isinstance(v, float) else v for c, v in want.items()}
            assert parts["d"]["v_std"] == 0
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_history_up_to_each_date(spark):
    rows = [("a", 3, 1.0, "x", "2024-03-01"), ("a", 1, 2.0, "y", "2024-01-01"), ("a", 2, 4.0, "y", "2024-03-01"),
            ("a", 4, None, None, "2024-02-01"), ("b", 1, 5.0, "x", "2024-02-01")]
    panel = spark.createDataFrame(rows, "k string, o int, v double, c string, day string").withColumn("day", F.col("day").cast("date"))
    for large in (100, 1):
        got = {(r["k"], str(r["day"])): r.asDict() for r in H.entity_history(panel, SMALL, at="day", large=large).collect()}
        for (k, day), found in got.items():
            want = H.entity_history(panel.where((F.col("k") == k) & (F.col("day") <= day)), SMALL).first().asDict()
            assert {c: found[c] for c in want} == {c: pytest.approx(v) if isinstance(v, float) else v for c, v in want.items()}
        assert {("a", "2024-01-01"), ("a", "2024-02-01"), ("a", "2024-03-01"), ("b", "2024-02-01")} == set(got)


def test_nan_is_missing_without_a_projection_of_all_numbers(spark):
    """Java doesn't compile a projection that tests each of many columns, so the summaries read NaN as missing themselves."""
    spec = PanelSpec("k", ("t",), ("x",), ("c",))
    nan = float("nan")
    table = spark.createDataFrame([("a", 1, 2.0, 1), ("a", 2, 4.0, 1), ("a", 3, nan, None), ("b", 1, nan, 2)], "k string, t int, x double, c int")
    for large in (100, 2):
        found = H.entity_history(table, spec, large=large)
        got = {r["k"]: (r["x_mean"], r["x_min"], r["x_max"], r["x_last"], r["x_n"], r["x_diff1"]) for r in found.collect()}
        assert got == {"a": (3.0, 2.0, 4.0, 4.0, 2, None), "b": (None, None, None, None, 0, None)}
        assert "isnan" not in found._jdf.queryExecution().optimizedPlan().toString().lower()
