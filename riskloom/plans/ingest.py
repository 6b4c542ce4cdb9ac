"""Ingest, validation, versioning and label jobs.

Functions named after a job take (spark, tables_dir) and return a DataFrame;
the ``*_to`` functions take explicit input and output paths and do the
writing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from riskloom.operators import quality as Q
from riskloom.sources import store
from riskloom.sources.sinks import run_folder, write_parquet
from riskloom.sources.tables import (read_catalog, read_labels, read_named, read_scores, read_statements,
                                     read_stored, read_table, read_updates, table_path)
from riskloom.spec import card_statement_schema, statement_update_schema

STORE_BUCKETS = 64
LABEL_CSV_HEADER = "customer_ID,target"
#: A key, quoted or not, a comma and the target.
LABEL_CSV_PATTERN = r'\A(?:"([^",]+)"|([^",]+)),([01])\z'


# --- statements --------------------------------------------------------------

def ingest_statements_to(spark: SparkSession, source: str, clean_path: str, quarantine_path: str) -> DataFrame:
    """Read the raw extract with its declared schema, write the quarantine
    (every invalid row with its reason) and the clean table (distinct valid
    rows, NaN read as missing), replacing earlier outputs."""
    raw = read_table(spark, source, "card_statements")
    write_parquet(Q.quarantined_statements(raw), quarantine_path)
    write_parquet(Q.valid_statements(raw), clean_path)
    return spark.read.parquet(clean_path)


def statement_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "statement_ingest")
    return ingest_statements_to(spark, table_path(tables_dir, "card_statements"),
                                os.path.join(out, "statements"), os.path.join(out, "quarantine"))


def statement_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.quarantined_statements(read_statements(spark, tables_dir))


def current_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest valid version of every statement record."""
    return Q.latest_versions(Q.valid_rows(read_statements(spark, tables_dir)))


def create_statement_store(current: DataFrame, path: str, n_buckets: int = STORE_BUCKETS) -> str:
    """Write a statement table as a bucketed store with no deletions yet."""
    return store.write_store(current.withColumn("_deleted", F.lit(False)), path, "statement_id", n_buckets)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """All stored records with their schema, tombstones and bucket included; a store may hold no files yet."""
    schema = card_statement_schema().add("_deleted", "boolean").add(store.BUCKET_COL, "integer")
    return spark.read.schema(schema).parquet(path)


def appended_changes(path: str) -> str:
    """The folder of a store's appended changes; readers of the buckets pass over it because of its name."""
    return os.path.join(path, "_changes")


def append_changes(store_path: str, changes: DataFrame) -> None:
    """Upsert a change feed by adding its rows to the store; the buckets stay as they are."""
    changes.write.mode("append").parquet(appended_changes(store_path))


def read_statement_store(spark: SparkSession, path: str) -> DataFrame:
    """The live statements of a store: the newest version of every record, appended changes included, without tombstones."""
    stored = read_store(spark, path).drop(store.BUCKET_COL)
    changes = read_stored(spark, appended_changes(path), statement_update_schema())
    if not changes.isEmpty():
        return Q.merge_changes(stored, changes)
    return stored.where(~F.col("_deleted")).drop("_deleted")


def merge_feed_into(spark: SparkSession, store_path: str, changes: DataFrame,
                    n_buckets: int = STORE_BUCKETS) -> DataFrame:
    """Merge a change feed into the stored statement table in place.

    Only buckets that the feed touches are read and rewritten.  Deleted
    records stay in the store as tombstones, so a stale change merged later
    still loses to the delete; applying the same feed again, or feeds in
    another order, leaves the same live table.
    """
    bucket = store.bucket_of("statement_id", n_buckets)
    touched = sorted(r[0] for r in changes.select(bucket.alias("b")).distinct().collect())
    if touched:
        stored = read_store(spark, store_path).where(F.col(store.BUCKET_COL).isin(touched)).drop(store.BUCKET_COL)
        merged = Q.merge_changes(stored, changes, keep_tombstones=True, deal=lambda rows: store.deal(rows, "statement_id", n_buckets))
        store.overwrite_buckets(spark, merged, store_path, "statement_id", n_buckets)
    return read_statement_store(spark, store_path)


def statement_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the current statements, then merge the change feed into them."""
    path = os.path.join(run_folder(spark, "statement_merge"), "statements")
    create_statement_store(current_statements(spark, tables_dir), path)
    return merge_feed_into(spark, path, read_updates(spark, tables_dir))


# --- labels --------------------------------------------------------------------

def ingest_labels_to(spark: SparkSession, source: str, labels_path: str, conflicts_path: str) -> DataFrame:
    """Write one label per customer and, separately, the conflicting customers."""
    raw = read_table(spark, source, "default_labels")
    summary = Q.label_summary(raw)
    write_parquet(Q.label_conflicts(summary), conflicts_path)
    write_parquet(Q.clean_labels(summary), labels_path)
    return spark.read.parquet(labels_path)


def label_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "label_ingest")
    return ingest_labels_to(spark, table_path(tables_dir, "default_labels"),
                            os.path.join(out, "labels"), os.path.join(out, "conflicts"))


def parse_label_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(labels, malformed) of CSV lines (file_name, line); header lines are neither."""
    lines = lines.where(F.col("line") != LABEL_CSV_HEADER)
    part = lambda i: F.regexp_extract("line", LABEL_CSV_PATTERN, i)
    is_label = F.col("line").rlike(LABEL_CSV_PATTERN)
    return (lines.where(is_label).select(F.concat(part(1), part(2)).alias("customer_ID"), part(3).cast("int").alias("target")),
            lines.where(~is_label))


def read_label_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(labels, malformed) of label CSV files on storage: one file, a folder or a pattern."""
    return parse_label_lines(spark.read.schema("line string").text(path).select(F.col("_metadata.file_path").alias("file_name"), "line"))


def label_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare labels delivered as CSV lines with the stored labels, per customer and target.

    Malformed lines go to a quarantine table with the name of their file.
    """
    labels, malformed = parse_label_lines(read_named(spark, tables_dir, "label_csv_lines"))
    write_parquet(malformed, os.path.join(run_folder(spark, "label_csv_scan"), "quarantine"))
    delivered = labels.select("*", F.lit(1).alias("csv"), F.lit(0).alias("table"))
    stored = read_labels(spark, tables_dir).select("customer_ID", "target", F.lit(0).alias("csv"), F.lit(1).alias("table"))
    return (delivered.unionByName(stored).groupBy("customer_ID", "target")
            .agg(F.sum("csv").alias("csv_rows"), F.sum("table").alias("table_rows")))


def label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.label_conflicts(Q.label_summary(read_labels(spark, tables_dir)))


def label_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.key_coverage(read_statements(spark, tables_dir).select("customer_ID"), read_labels(spark, tables_dir))


# --- models ----------------------------------------------------------------------

def model_catalog_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.catalog_issues(read_catalog(spark, tables_dir))


def model_scores_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.score_issues(read_scores(spark, tables_dir), read_catalog(spark, tables_dir))


# --- DuckDB statements of the same results ------------------------------------------

_VALID = """customer_ID IS NOT NULL AND regexp_full_match(customer_ID, '[0-9a-f]{64}') AND S_2 IS NOT NULL
    AND S_2 >= DATE '2000-01-01' AND S_2 <= CAST(timezone('UTC', loaded_at) AS DATE)"""


def _nan_null_select() -> str:
    out = []
    for f in card_statement_schema().fields:
        if f.dataType.typeName() in ("float", "double"):
            out.append(f"CASE WHEN isnan({f.name}) THEN NULL ELSE {f.name} END AS {f.name}")
        else:
            out.append(f.name)
    return ", ".join(out)


_COLS = ", ".join(f.name for f in card_statement_schema().fields)

STATEMENT_INGEST_SQL = f"""
SELECT DISTINCT {_nan_null_select()} FROM card_statements WHERE {_VALID}
"""

STATEMENT_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT {_COLS},
    CASE WHEN customer_ID IS NULL THEN 'null_key'
         WHEN NOT regexp_full_match(customer_ID, '[0-9a-f]{{64}}') THEN 'bad_key'
         WHEN S_2 IS NULL THEN 'null_date'
         WHEN S_2 < DATE '2000-01-01' OR S_2 > CAST(timezone('UTC', loaded_at) AS DATE) THEN 'bad_date'
    END AS reason
  FROM card_statements) WHERE reason IS NOT NULL
"""

CURRENT_STATEMENTS_SQL = f"""
WITH v AS (SELECT DISTINCT {_nan_null_select()} FROM card_statements WHERE {_VALID})
SELECT {_COLS} FROM (SELECT *, row_number() OVER (PARTITION BY statement_id ORDER BY loaded_at DESC) rn FROM v)
WHERE rn = 1
"""

STATEMENT_MERGE_SQL = f"""
WITH v AS (SELECT DISTINCT {_nan_null_select()} FROM card_statements WHERE {_VALID}),
cur AS (SELECT {_COLS}, 'upsert' AS kind, 0 AS prio FROM
        (SELECT *, row_number() OVER (PARTITION BY statement_id ORDER BY loaded_at DESC) rn FROM v) WHERE rn = 1),
feed AS (SELECT DISTINCT {_nan_null_select()}, lower(trim(change_type)) AS kind, 1 AS prio
         FROM statement_updates WHERE {_VALID} AND lower(trim(change_type)) IN ('upsert', 'delete')),
b AS (SELECT * FROM cur UNION ALL SELECT * FROM feed),
w AS (SELECT *, row_number() OVER (PARTITION BY statement_id ORDER BY loaded_at DESC, prio DESC) rn FROM b)
SELECT {_COLS} FROM w WHERE rn = 1 AND kind = 'upsert'
"""

LABEL_INGEST_SQL = """
SELECT customer_ID, CAST(min(target) AS INTEGER) AS target FROM default_labels
WHERE target IN (0, 1) GROUP BY customer_ID HAVING min(target) = max(target)
"""

LABEL_CONFLICTS_SQL = """
SELECT customer_ID, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE target = 1) AS BIGINT) AS n_positive
FROM default_labels GROUP BY customer_ID
HAVING count(*) FILTER (WHERE target = 1) > 0 AND count(*) FILTER (WHERE target = 0) > 0
"""

LABEL_COVERAGE_SQL = """
WITH s AS (SELECT DISTINCT customer_ID FROM card_statements WHERE customer_ID IS NOT NULL),
l AS (SELECT DISTINCT customer_ID FROM default_labels WHERE customer_ID IS NOT NULL)
SELECT
  CAST((SELECT count(*) FROM s WHERE customer_ID IN (SELECT customer_ID FROM l)) AS BIGINT) AS both,
  CAST((SELECT count(*) FROM s WHERE customer_ID NOT IN (SELECT customer_ID FROM l)) AS BIGINT) AS statements_only,
  CAST((SELECT count(*) FROM l WHERE customer_ID NOT IN (SELECT customer_ID FROM s)) AS BIGINT) AS labels_only,
  CAST((SELECT count(*) FROM default_labels WHERE customer_ID IN (SELECT customer_ID FROM s)) AS BIGINT)
    AS label_rows_matched
"""

MODEL_CATALOG_VALIDATION_SQL = """
SELECT model_name, 'bad_boosting_type' AS issue FROM model_catalog
  WHERE lower(trim(boosting_type)) NOT IN ('gbdt', 'dart', 'rf') OR boosting_type IS NULL
UNION ALL SELECT model_name, 'too_few_folds' FROM model_catalog WHERE n_cv_fold < 2
UNION ALL SELECT model_name, 'no_rounds' FROM model_catalog WHERE num_boost_round < 1
"""

MODEL_SCORES_VALIDATION_SQL = """
WITH r AS (
  SELECT s.*, row_number() OVER (PARTITION BY s.model_name, s.customer_ID, s.split, s.fold, s.prediction) AS copy,
         c.model_name IS NOT NULL AS known
  FROM model_scores s LEFT JOIN (SELECT DISTINCT model_name FROM model_catalog) c ON s.model_name = c.model_name),
x AS (
  SELECT model_name, customer_ID, split, fold, prediction,
    CASE WHEN prediction IS NULL OR isnan(prediction) THEN 'null_prediction'
         WHEN prediction < 0 OR prediction > 1 THEN 'out_of_range'
         WHEN NOT known THEN 'unknown_model'
         WHEN split IS NULL OR split NOT IN ('oof', 'test') THEN 'bad_split'
         WHEN (split = 'oof' AND fold IS NULL) OR (split = 'test' AND fold IS NOT NULL) THEN 'bad_fold'
         WHEN copy > 1 THEN 'repeat' END AS reason
  FROM r)
SELECT * FROM x WHERE reason IS NOT NULL
"""


LABEL_CSV_SCAN_SQL = """
WITH p AS (SELECT regexp_extract(line, '^("?)([^",]+)("?),([01])$', ['a', 'key', 'b', 'target']) AS x
           FROM label_csv_lines WHERE line <> 'customer_ID,target'),
u AS (SELECT x.key AS customer_ID, CAST(x.target AS INTEGER) AS target, 1 AS csv, 0 AS tab FROM p WHERE x.key <> '' AND x.a = x.b
      UNION ALL SELECT customer_ID, target, 0, 1 FROM default_labels)
SELECT customer_ID, target, CAST(sum(csv) AS BIGINT) AS csv_rows, CAST(sum(tab) AS BIGINT) AS table_rows
FROM u GROUP BY ALL
"""
