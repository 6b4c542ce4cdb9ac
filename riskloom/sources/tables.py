"""Declared schemas and readers of the input tables.

Readers always pass a schema: nothing is inferred, so a file with a missing
or retyped column fails at read time instead of silently changing a plan.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, types as T

from riskloom.spec import card_statement_schema, statement_update_schema

LABEL_SCHEMA = T.StructType([
    T.StructField("customer_ID", T.StringType(), True),
    T.StructField("target", T.IntegerType(), True),
])

MODEL_SCORE_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType(), True),
    T.StructField("customer_ID", T.StringType(), True),
    T.StructField("split", T.StringType(), True),
    T.StructField("fold", T.IntegerType(), True),
    T.StructField("prediction", T.DoubleType(), True),
])

MODEL_CATALOG_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType(), True),
    T.StructField("model_type", T.StringType(), True),
    T.StructField("boosting_type", T.StringType(), True),
    T.StructField("n_cv_fold", T.IntegerType(), True),
    T.StructField("num_boost_round", T.IntegerType(), True),
    T.StructField("is_fitted", T.BooleanType(), True),
    T.StructField("created_at", T.TimestampType(), True),
])

LABEL_CSV_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line", T.StringType(), True),
])

SCHEMAS = {
    "label_csv_lines": lambda: LABEL_CSV_SCHEMA,
    "card_statements": card_statement_schema,
    "statement_updates": statement_update_schema,
    "default_labels": lambda: LABEL_SCHEMA,
    "model_scores": lambda: MODEL_SCORE_SCHEMA,
    "model_catalog": lambda: MODEL_CATALOG_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]()).parquet(path)


def read_stored(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """A Parquet table that a job may have written, or no rows if none has."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_named(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, name), name)


def read_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "card_statements")


def read_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "statement_updates")


def read_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "default_labels")


def read_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "model_scores")


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_named(spark, tables_dir, "model_catalog")
