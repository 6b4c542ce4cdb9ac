"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and works on what the one before it
kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from riskloom.llm import language_id, queries, simhash, toxicity
from riskloom.llm.shared import read_table
from riskloom.sources.sinks import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in which some word is very likely toxic."""
    field = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    scored = toxicity.score_toxicity(docs, field, name="toxicity_of_text")
    return scored.where("toxicity_of_text.score < 0.5").select(*docs.columns)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without any letter, as no language can be told for them."""
    named = language_id.identify_languages(docs, language_id.fit_languages(docs), name="language_of_text")
    return named.where("language_of_text.lang != 'und'").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = simhash.group_documents(docs, shingle=3, distance=3)
    dropped = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every document its place in training sequences."""
    return queries.pack_documents(docs)


STAGES = [("toxicity", drop_toxic), ("language", drop_unknown_language), ("near_duplicates", drop_near_duplicates),
          ("packing", pack_sequences)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written as Parquet and read by the next."""
    folder, docs = run_folder(spark, "corpus_pipeline"), read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
