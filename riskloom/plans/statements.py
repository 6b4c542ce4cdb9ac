"""Statement-history jobs over a folder of tables.

Each function takes a SparkSession and the folder holding the Parquet tables
and returns a lazy DataFrame.  They all read ``card_statements`` with its
declared schema.  Only the aggregates that a job returns are computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import history as H
from riskloom.sources.tables import read_statements
from riskloom.spec import STATEMENTS, card_statement_schema


def statement_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.entity_history(read_statements(spark, tables_dir), STATEMENTS)


def statement_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.statistics(read_statements(spark, tables_dir), STATEMENTS)


def customer_features_from(history: DataFrame) -> DataFrame:
    return H.customer_features(history, STATEMENTS, card_statement_schema())


def customer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One feature row per customer: the model's raw feature table."""
    return customer_features_from(statement_history(spark, tables_dir))


def numeric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer and numeric column: mean, std, min, max, last, n."""
    return H.numeric_profile(statement_statistics(spark, tables_dir), STATEMENTS)


def categorical_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer and categorical column: count, last value, distinct count."""
    return H.categorical_profile(statement_statistics(spark, tables_dir), STATEMENTS)


def last_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer and numeric column: last row minus the row before."""
    return H.last_difference(H.differences(read_statements(spark, tables_dir), STATEMENTS), STATEMENTS)


def latest_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's most recent statement row."""
    return H.latest_rows(read_statements(spark, tables_dir), STATEMENTS)


def last_mean_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer and numeric column: stored last value minus stored mean."""
    return H.last_mean_diff(statement_statistics(spark, tables_dir), STATEMENTS)


def round_last_two(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer and floating column: the last value rounded to 2 decimals."""
    return H.last_round2(statement_statistics(spark, tables_dir), STATEMENTS, card_statement_schema())


def category_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per categorical column: distinct values, nulls and rows counted."""
    return H.category_cardinality(read_statements(spark, tables_dir), STATEMENTS)


# --- DuckDB statements of the same results, written from the definitions ---
# Tables are referenced by name; NaN is turned into NULL before anything else.

def _clean_select() -> str:
    schema = card_statement_schema()
    out = []
    for f in schema.fields:
        if f.dataType.typeName() in ("float", "double"):
            out.append(f"CASE WHEN isnan({f.name}) THEN NULL ELSE {f.name} END AS {f.name}")
        else:
            out.append(f.name)
    return ", ".join(out)


_NUM = STATEMENTS.numeric
_CAT = STATEMENTS.categorical
_FLOATING = STATEMENTS.floating(card_statement_schema())
_ORDER_DESC = "S_2 DESC NULLS LAST, loaded_at DESC, statement_id DESC"

_CLEAN = f"SELECT {_clean_select()} FROM card_statements WHERE customer_ID IS NOT NULL"

NUMERIC_PROFILE_SQL = f"""
WITH s AS ({_CLEAN}),
d AS (SELECT customer_ID, S_2, loaded_at, statement_id, {", ".join(f"CAST({x} AS DOUBLE) AS {x}" for x in _NUM)} FROM s),
u AS (SELECT * FROM d UNPIVOT INCLUDE NULLS (v FOR feature IN ({", ".join(_NUM)}))),
l AS (SELECT customer_ID, feature, v AS last FROM (
        SELECT customer_ID, feature, v, row_number() OVER (PARTITION BY customer_ID, feature ORDER BY {_ORDER_DESC}) rn
        FROM u WHERE v IS NOT NULL) WHERE rn = 1),
a AS (SELECT customer_ID, feature, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, max(v) AS max,
             count(v) AS n FROM u GROUP BY customer_ID, feature)
SELECT a.customer_ID, a.feature, a.mean, a.std, a.min, a.max, l.last, a.n
FROM a LEFT JOIN l ON a.customer_ID = l.customer_ID AND a.feature = l.feature
"""

CATEGORICAL_PROFILE_SQL = f"""
WITH s AS ({_CLEAN}),
d AS (SELECT customer_ID, S_2, loaded_at, statement_id, {", ".join(f"CAST({x} AS VARCHAR) AS {x}" for x in _CAT)} FROM s),
u AS (SELECT * FROM d UNPIVOT INCLUDE NULLS (v FOR feature IN ({", ".join(_CAT)}))),
l AS (SELECT customer_ID, feature, v AS last FROM (
        SELECT customer_ID, feature, v, row_number() OVER (PARTITION BY customer_ID, feature ORDER BY {_ORDER_DESC}) rn
        FROM u WHERE v IS NOT NULL) WHERE rn = 1),
a AS (SELECT customer_ID, feature, CAST(count(v) AS INTEGER) AS count, CAST(count(DISTINCT v) AS INTEGER) AS nunique
      FROM u GROUP BY customer_ID, feature)
SELECT a.customer_ID, a.feature, a.count, l.last, a.nunique
FROM a LEFT JOIN l ON a.customer_ID = l.customer_ID AND a.feature = l.feature
"""

LATEST_STATEMENT_SQL = f"""
WITH s AS ({_CLEAN}),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_ID ORDER BY {_ORDER_DESC}) AS rn FROM s)
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1
"""

LAST_DIFFERENCE_SQL = f"""
WITH s AS ({_CLEAN}),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_ID ORDER BY {_ORDER_DESC}) AS rn FROM s),
k AS (SELECT DISTINCT customer_ID FROM s),
d AS (SELECT k.customer_ID, {", ".join(f"CAST(a.{x} - b.{x} AS FLOAT) AS {x}" for x in _NUM)}
      FROM k LEFT JOIN r a ON a.customer_ID = k.customer_ID AND a.rn = 1
             LEFT JOIN r b ON b.customer_ID = k.customer_ID AND b.rn = 2)
SELECT customer_ID, feature, diff1 FROM d UNPIVOT INCLUDE NULLS (diff1 FOR feature IN ({", ".join(_NUM)}))
"""

_FEATURE_LAST_MEAN = f"""
WITH s AS ({_CLEAN}),
d AS (SELECT customer_ID, S_2, loaded_at, statement_id, {", ".join(f"CAST({x} AS DOUBLE) AS {x}" for x in _NUM)} FROM s),
u AS (SELECT * FROM d UNPIVOT INCLUDE NULLS (v FOR feature IN ({", ".join(_NUM)}))),
l AS (SELECT customer_ID, feature, v AS last FROM (
        SELECT customer_ID, feature, v, row_number() OVER (PARTITION BY customer_ID, feature ORDER BY {_ORDER_DESC}) rn
        FROM u WHERE v IS NOT NULL) WHERE rn = 1),
a AS (SELECT customer_ID, feature, CAST(avg(v) AS FLOAT) AS mean FROM u GROUP BY customer_ID, feature),
f AS (SELECT a.customer_ID, a.feature, a.mean, CAST(l.last AS FLOAT) AS last
      FROM a LEFT JOIN l ON a.customer_ID = l.customer_ID AND a.feature = l.feature)
"""

LAST_MEAN_DIFF_SQL = _FEATURE_LAST_MEAN + """
SELECT customer_ID, feature, CAST(last - mean AS FLOAT) AS last_mean_diff FROM f
"""

ROUND_LAST_TWO_SQL = _FEATURE_LAST_MEAN + f"""
SELECT customer_ID, feature, CAST(round_even(CAST(last * CAST(100 AS FLOAT) AS DOUBLE), 0) / 100 AS FLOAT) AS last_round2
FROM f WHERE feature IN ({", ".join(f"'{x}'" for x in _FLOATING)})
"""

CATEGORY_CARDINALITY_SQL = f"""
WITH s AS (SELECT * FROM card_statements WHERE customer_ID IS NOT NULL),
d AS (SELECT {", ".join(f"CAST({x} AS VARCHAR) AS {x}" for x in _CAT)} FROM s),
u AS (SELECT * FROM d UNPIVOT INCLUDE NULLS (v FOR "column" IN ({", ".join(_CAT)})))
SELECT "column", CAST(count(DISTINCT v) AS BIGINT) AS n_distinct, CAST(count(*) - count(v) AS BIGINT) AS n_null,
       CAST(count(*) AS BIGINT) AS n_rows
FROM u GROUP BY "column"
"""
