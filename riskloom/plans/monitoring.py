"""Watching a model in use: risk by month, drift of its features and explanations of its scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from riskloom.functions.scalar import quote, utc_date
from riskloom.operators import explain
from riskloom.operators.history import customer_features, entity_history
from riskloom.operators.ranking import ranked_running_totals
from riskloom.plans import training as TR
from riskloom.plans.features import CATEGORY_COLUMNS, KEY, scoring_input
from riskloom.plans.statements import customer_features as read_customer_features
from riskloom.session import materialize
from riskloom.sources.tables import read_labels, read_statements
from riskloom.spec import STATEMENTS, card_statement_schema


def monthly_risk_history(spark: SparkSession, tables_dir: str, name: str = "default_model", fold: int | None = None) -> DataFrame:
    """(month, customer_ID, n_statements, prediction): the risk at each month's end from the statements loaded by then.

    Only months in which a customer has new statements are scored; the prediction then holds until the next of them.
    """
    model, dictionary = TR.load_named_model(spark, name, fold)
    rows = read_statements(spark, tables_dir).where(F.col(KEY).isNotNull()).withColumn(
        "month", F.trunc(utc_date(F.col("loaded_at")), "month"))
    months = sorted(r[0] for r in rows.select("month").distinct().collect())
    mine = Window.partitionBy(KEY).orderBy("month")
    news = rows.groupBy(KEY, "month").agg(F.count("*").alias("n")).select(
        KEY, "month", F.sum("n").over(mine).alias("n_statements"), F.lead("month").over(mine).alias("next"))
    features = customer_features(entity_history(rows, STATEMENTS, at="month"), STATEMENTS, card_statement_schema(), by=("month",))
    scored = materialize(model.predict(scoring_input(features, dictionary), [KEY, "month"]))
    all_months = F.array(*map(F.lit, months)).cast("array<date>")
    holds = F.filter(all_months, lambda m: (m >= F.col("month")) & (F.col("next").isNull() | (m < F.col("next"))))
    return news.join(scored, [KEY, "month"]).select(F.explode(holds).alias("month"), KEY, "n_statements", "prediction")


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each customer feature's distribution differs between labelled and unlabelled customers.

    Numbers: the largest gap between the two distribution functions.  Categories: half the sum of the gaps between
    shares.  Missing values are left out there and given as shares of each group.
    """
    labelled = read_labels(spark, tables_dir).select(KEY).distinct().withColumn("labelled", F.lit(True))
    return distribution_gaps(read_customer_features(spark, tables_dir).join(labelled, KEY, "left")
                             .withColumn("labelled", F.coalesce("labelled", F.lit(False))).drop(KEY), "labelled", CATEGORY_COLUMNS)


def distribution_gaps(table: DataFrame, group: str, categorical: list[str]) -> DataFrame:
    """(feature, labelled_missing, unlabelled_missing, drift) for all columns but the boolean ``group``."""
    features = [c for c in table.columns if c != group]
    entries = ", ".join(f"struct('{c}' AS feature, " + (f"cast(NULL AS double) AS number, cast({quote(c)} AS string) AS text)"
                        if c in categorical else f"cast({quote(c)} AS double) AS number, cast(NULL AS string) AS text)") for c in features)
    values = table.selectExpr(quote(group), f"inline(array({entries}))").groupBy("feature", "number", "text").agg(
        F.count_if(F.col(group)).alias("a"), F.count_if(~F.col(group)).alias("b"))
    values = materialize(values)
    missing = F.col("number").isNull() & F.col("text").isNull()
    sizes = values.groupBy("feature").agg(*[F.sum(F.when(missing == gone, F.col(c)).otherwise(0)).alias(f"{c}_{name}")
                                            for c in ("a", "b") for gone, name in ((True, "missing"), (False, "present"))])
    ranked = ranked_running_totals(values.where("number IS NOT NULL"), ["feature"], [F.col("number")], {"a": F.col("a"), "b": F.col("b")})
    gap = F.abs(F.try_divide("cum_a", "total_a") - F.try_divide("cum_b", "total_b"))
    numbers = ranked.groupBy("feature").agg(F.max(gap).alias("drift"))
    shares = F.abs(F.try_divide("a", "a_present") - F.try_divide("b", "b_present"))
    texts = values.where("text IS NOT NULL").join(sizes, "feature").groupBy("feature").agg((F.sum(shares) / 2).alias("drift"))
    share = lambda c: F.try_divide(f"{c}_missing", F.col(f"{c}_missing") + F.col(f"{c}_present"))
    return sizes.join(numbers.unionByName(texts), "feature", "left").select(
        "feature", share("a").alias("labelled_missing"), share("b").alias("unlabelled_missing"), F.when(F.col("drift") > 1, 1.0).otherwise(F.col("drift")).alias("drift"))


def score_explanations(spark: SparkSession, tables_dir: str, name: str = "default_model", fold: int | None = None) -> DataFrame:
    """(customer_ID, feature, contribution): how much each feature raised or lowered a customer's log-odds of default.

    The row without a feature holds the base value; all rows of a customer add up to the log-odds of the prediction.
    """
    model, dictionary = TR.load_named_model(spark, name, fold)
    if model.boosting_type == "rf":
        raise ValueError("only boosted trees are explained")
    features = materialize(read_customer_features(spark, tables_dir))
    explained = scoring_input(features, dictionary).select(KEY, explain.contributions(model).alias("values"))
    names = F.array(*map(F.lit, model.features), F.lit(None).cast("string"))
    values = F.concat("values", F.array(F.lit(explain.base_value(explain.paths(model)))))
    return explained.select(KEY, F.explode(F.arrays_zip(names.alias("feature"), values.alias("contribution"))).alias("part")) \
        .select(KEY, F.col("part.feature").alias("feature"), F.col("part.contribution").alias("contribution"))
