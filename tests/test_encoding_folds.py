import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from riskloom.operators import encoding as E
from riskloom.operators.folds import assign_folds
from riskloom.plans import features as FT


def test_integer_codes_follow_numbers_and_null_comes_last(spark):
    df = spark.createDataFrame([(10, "pb"), (-1, " PB"), (2, "PB"), (None, None), (2, "PB")], "n int, s string")
    d = {(r["column"], r["value"]): r["code"] for r in E.fit_dictionary(df, ["n", "s"]).collect()}
    assert [d[("n", v)] for v in ("-1", "2", "10")] == [0, 1, 2] and d[("n", None)] == 3
    assert [d[("s", v)] for v in (" PB", "PB", "pb")] == [0, 1, 2] and d[("s", None)] == 3


def test_strict_encoding_names_the_unseen_value(spark):
    train = spark.createDataFrame([("a",), ("b",)], "s string")
    dictionary = E.fit_dictionary(train, ["s"])
    new = spark.createDataFrame([("a",), ("zz",)], "s string")
    with pytest.raises(Exception) as err:
        E.encode(new, dictionary, ["s"], strict=True).collect()
    assert "zz" in str(err.value) and "s" in str(err.value)
    got = [r[0] for r in E.encode(new, dictionary, ["s"], strict=False).collect()]
    assert got == [0, E.RESERVED_CODE]


def test_null_without_dictionary_entry_gets_reserved_code(spark):
    dictionary = E.fit_dictionary(spark.createDataFrame([("a",)], "s string"), ["s"])
    got = E.encode(spark.createDataFrame([(None,)], "s string"), dictionary, ["s"], strict=False).first()[0]
    assert got == E.RESERVED_CODE


def test_dictionary_of_two_million_values(spark):
    n = 2_000_000
    table = spark.range(n).selectExpr("concat('v', lpad(id, 7, '0')) AS s", "id")
    coded = E.encode(table.repartition(8), E.fit_dictionary(table, ["s"]), ["s"])
    assert coded.where("s != id").isEmpty() and coded.count() == n


@pytest.mark.parametrize("name", ["category_dictionary", "encode_categories", "encode_categories_reserved"])
def test_matches_duckdb(spark, sf001, name):
    assert_same(getattr(FT, name)(spark, sf001), duck(sf001, getattr(FT, name.upper() + "_SQL")))


def _folds(spark, n_pos, n_neg, k, seed, parts=3):
    # Invented keys and labels for the test.
    rows = [(f"c{i:04d}", 1) for i in range(n_pos)] + [(f"d{i:04d}", 0) for i in range(n_neg)]
    df = spark.createDataFrame(rows, "customer_ID string, target int").repartition(parts)
    return assign_folds(df, k=k, seed=seed, rows_per_bucket=17)


def test_fold_sizes_differ_by_at_most_one(spark):
    out = _folds(spark, 53, 140, 5, 42)
    counts = out.groupBy("target", "fold").count().collect()
    for t in (0, 1):
        c = [r["count"] for r in counts if r["target"] == t]
        assert len(c) == 5 and max(c) - min(c) <= 1


def test_folds_depend_on_content_and_seed_only(spark):
    a = {(r[0], r[1]): r[2] for r in _folds(spark, 30, 60, 3, 42, parts=2).select("customer_ID", "target", "fold").collect()}
    b = {(r[0], r[1]): r[2] for r in _folds(spark, 30, 60, 3, 42, parts=7).select("customer_ID", "target", "fold").collect()}
    c = {(r[0], r[1]): r[2] for r in _folds(spark, 30, 60, 3, 7, parts=2).select("customer_ID", "target", "fold").collect()}
    assert a == b and a != c


def test_stratified_folds_on_training_rows(spark, sf001):
    out = FT.stratified_folds(spark, sf001)
    assert out.count() == FT.training_features(spark, sf001).count()
    assert set(r[0] for r in out.select("fold").distinct().collect()) == {0, 1}


def test_joins_of_codes_stay_narrow(spark):
    """Joins copy every column of their rows, so a wide table must not go through them column by column."""
    table = spark.range(3).selectExpr("cast(id AS string) AS c", "cast(id % 2 AS string) AS d", *[f"id + {i} AS x{i}" for i in range(150)])
    dictionary = E.fit_dictionary(table, ["c", "d"])
    coded = E.encode(table, dictionary, ["c", "d"])
    assert coded.columns == table.columns
    assert sorted((r["c"], r["d"], r["x149"]) for r in coded.collect()) == [(0, 0, 149), (1, 1, 150), (2, 0, 151)]
    plans, widths = [coded._jdf.queryExecution().optimizedPlan()], []
    while plans:
        plan = plans.pop()
        if plan.nodeName() == "Join":
            widths.append(plan.output().size())
        plans += [plan.children().apply(i) for i in range(plan.children().size())]
    assert widths and max(widths) < 10
