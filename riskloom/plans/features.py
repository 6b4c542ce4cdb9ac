"""Feature tables for training and scoring.

* customer features: one row per customer from the whole statement history;
* training features: customer features joined (inner) to the label rows, so
  unlabelled customers and orphan labels drop out and repeated labels repeat;
* model input: training features with category codes, the extra features
  (last value rounded to two decimals, last minus mean) and half-precision
  quantisation of every float feature;
* scoring input: customer features with the training codes (-1 for values
  never seen in training) and the same extra features, not quantised.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, types as T

from riskloom.functions.scalar import quote, round_half_even_2_sql
from riskloom.operators import encoding as E
from riskloom.operators.folds import assign_folds
from riskloom.plans.statements import customer_features
from riskloom.session import materialize
from riskloom.sources.sinks import run_folder, write_parquet
from riskloom.sources.tables import read_labels
from riskloom.spec import STATEMENTS, card_statement_schema

KEY = STATEMENTS.key
LABEL = STATEMENTS.label
CATEGORY_COLUMNS = [f"{c}_last" for c in STATEMENTS.categorical]


def join_labels(features: DataFrame, labels: DataFrame) -> DataFrame:
    return features.join(labels.select(KEY, LABEL), KEY, "inner")


def with_extra_features(table: DataFrame) -> DataFrame:
    """Append x_last_round2 (floating inputs) and x_last_mean_diff (numeric inputs)."""
    schema = card_statement_schema()
    extra = [f"{round_half_even_2_sql(quote(x + '_last'))} AS {quote(x + '_last_round2')}"
             for x in STATEMENTS.floating(schema)]
    extra += [f"cast(cast({quote(x + '_last')} AS float) - cast({quote(x + '_mean')} AS float) AS float) "
              f"AS {quote(x + '_last_mean_diff')}" for x in STATEMENTS.numeric]
    return table.selectExpr("*", *extra)


def quantised(table: DataFrame) -> DataFrame:
    """Half-precision values for every float column, column order and types kept."""
    floats = [isinstance(f.dataType, (T.FloatType, T.DoubleType)) for f in table.schema.fields]

    def halved(values: pa.Array) -> pa.Array:
        with np.errstate(over="ignore"):  # too large values become infinite
            half = values.to_numpy(zero_copy_only=False).astype(np.float16)
        return pa.array(half.astype(values.type.to_pandas_dtype()), values.type, mask=values.is_null().to_numpy(zero_copy_only=False))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([halved(c) if is_float else c for c, is_float in zip(batch.columns, floats)], batch.schema.names)

    return table.mapInArrow(run, table.schema)


def feature_columns(table: DataFrame) -> list[str]:
    return [c for c in table.columns if c not in (KEY, LABEL)]


def model_input(training: DataFrame, dictionary: DataFrame, half: bool = True) -> DataFrame:
    t = with_extra_features(E.encode(training, dictionary, CATEGORY_COLUMNS, strict=True))
    return quantised(t) if half else t


def scoring_input(features: DataFrame, dictionary: DataFrame) -> DataFrame:
    return with_extra_features(E.encode(features, dictionary, CATEGORY_COLUMNS, strict=False))


class FeatureSet:
    """The feature tables of one statement folder, built once and reused."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        # Read by the dictionary, the training and the scoring tables: computed once.
        self.customer = materialize(customer_features(spark, tables_dir))
        self.labels = read_labels(spark, tables_dir)
        self.training = join_labels(self.customer, self.labels)
        self._dictionary = None
        self._tables: dict = {}

    @property
    def dictionary(self) -> DataFrame:
        if self._dictionary is None:
            self._dictionary = materialize(E.fit_dictionary(self.training, CATEGORY_COLUMNS))
        return self._dictionary

    def model_input(self, half: bool = True) -> DataFrame:
        """The training matrix, materialised once in the checkpoint folder."""
        key = ("model_input", half)
        if key not in self._tables:
            self._tables[key] = materialize(model_input(self.training, self.dictionary, half=half))
        return self._tables[key]

    def scoring_input(self) -> DataFrame:
        return scoring_input(self.customer, self.dictionary)

    def write(self, folder: str) -> dict[str, str]:
        """Write the labelled and unlabelled feature tables."""
        paths = {"train": os.path.join(folder, "train_features"), "test": os.path.join(folder, "test_features")}
        write_parquet(self.training, paths["train"])
        unlabelled = self.customer.join(self.labels.select(KEY).distinct(), KEY, "left_anti")
        write_parquet(unlabelled, paths["test"])
        return paths


def read_feature_table(spark: SparkSession, folder: str, split: str = "train") -> DataFrame:
    """Read a written feature table by split; only 'train' and 'test' exist."""
    if split not in ("train", "test"):
        raise ValueError(f"unknown split {split!r}; use 'train' or 'test'")
    return spark.read.parquet(os.path.join(folder, f"{split}_features"))


# --- jobs -----------------------------------------------------------------------------

def category_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FeatureSet(spark, tables_dir).dictionary


def encode_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    fs = FeatureSet(spark, tables_dir)
    return E.encode(fs.customer, fs.dictionary, CATEGORY_COLUMNS, strict=True).select(KEY, *CATEGORY_COLUMNS)


def encode_categories_reserved(spark: SparkSession, tables_dir: str) -> DataFrame:
    fs = FeatureSet(spark, tables_dir)
    report = E.unseen_values(fs.customer, fs.dictionary, CATEGORY_COLUMNS)
    write_parquet(report, os.path.join(run_folder(spark, "unseen_categories"), "report"))
    return E.encode(fs.customer, fs.dictionary, CATEGORY_COLUMNS, strict=False).select(KEY, *CATEGORY_COLUMNS)


def stratified_folds(spark: SparkSession, tables_dir: str, k: int = 2, seed: int = 42) -> DataFrame:
    fs = FeatureSet(spark, tables_dir)
    return assign_folds(fs.training.select(KEY, LABEL), k=k, seed=seed).select(KEY, LABEL, "fold")


def training_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FeatureSet(spark, tables_dir).training


def model_input_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FeatureSet(spark, tables_dir).model_input()


def scoring_input_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FeatureSet(spark, tables_dir).scoring_input()


# --- DuckDB statements of the same results --------------------------------------------

def _last_values_sql() -> str:
    from riskloom.plans.statements import _CLEAN
    cats = STATEMENTS.categorical
    lasts = ", ".join(f"first_value({c} IGNORE NULLS) OVER w AS {c}_last" for c in cats)
    return f"""s AS ({_CLEAN}),
lastv AS (SELECT DISTINCT customer_ID, {lasts} FROM s
          WINDOW w AS (PARTITION BY customer_ID ORDER BY S_2 DESC NULLS LAST, loaded_at DESC, statement_id DESC
                       ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
tr AS (SELECT lastv.* FROM lastv JOIN default_labels l ON lastv.customer_ID = l.customer_ID)"""


def _dictionary_sql() -> str:
    parts = [f"""SELECT '{c}' AS "column", CAST(v AS VARCHAR) AS value,
       CAST(row_number() OVER (ORDER BY v NULLS LAST) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT {c} AS v FROM tr)""" for c in CATEGORY_COLUMNS]
    return "\nUNION ALL\n".join(parts)


CATEGORY_DICTIONARY_SQL = f"WITH {_last_values_sql()}\n{_dictionary_sql()}\n"


def _encode_sql() -> str:
    joins = "\n".join(
        f"""LEFT JOIN dict d{i} ON d{i}."column" = '{c}' AND d{i}.value IS NOT DISTINCT FROM CAST(f.{c} AS VARCHAR)"""
        for i, c in enumerate(CATEGORY_COLUMNS))
    codes = ", ".join(f"coalesce(d{i}.code, -1) AS {c}" for i, c in enumerate(CATEGORY_COLUMNS))
    return f"""WITH {_last_values_sql()},
dict AS ({_dictionary_sql()})
SELECT f.customer_ID, {codes} FROM lastv f
{joins}
"""


ENCODE_CATEGORIES_RESERVED_SQL = _encode_sql()
ENCODE_CATEGORIES_SQL = ENCODE_CATEGORIES_RESERVED_SQL


def feature_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the labelled and unlabelled feature tables and read the labelled one back by split."""
    fs = FeatureSet(spark, tables_dir)
    folder = run_folder(spark, "feature_tables")
    fs.write(folder)
    return read_feature_table(spark, folder, "train")
