"""The operators of this subpackage applied to whole tables, with the settings used in production.

Every function takes (spark, tables_dir) and returns one row for each input row
(packing: for each piece), with digests in place of long outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from riskloom.llm import (byte_pairs, embedding_links, html_text, language_id, lattice_lm, packing, quality_rules, simhash,
                          source_divergence, source_mix, token_files, toxicity)
from riskloom.llm.shared import fold, read_table, tokenizer_file
from riskloom.sources.sinks import run_folder

#: Ids of one training sequence.
SEQUENCE_IDS = 4096
WORD_END_ID = 1


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, component and kept flag of every vector: cosine of at least 0.98 within a label."""
    return embedding_links.link_embeddings(read_table(spark, tables_dir, "embeddings"), threshold=0.98)


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to files in document order; place, length and checksum as read back."""
    path = run_folder(spark, "token_files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four folds out of five."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    field = toxicity.fit_toxicity(docs, labels.where(fold("doc_id", 5) != 0))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), field)
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "toxicity.score",
                         (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"), "toxicity.spans")


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from six folds out of seven."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        vocabulary = f.read()
    found = lattice_lm.score_texts(read_table(spark, tables_dir, "documents"), fold("doc_id", 7) != 2, vocabulary)
    return found.withColumn("held_out", fold("doc_id", 7) == 2).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document, or piece of a long one, in training sequences of 4,096 ids."""
    return pack_documents(read_table(spark, tables_dir, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), WORD_END_ID, SEQUENCE_IDS)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), SEQUENCE_IDS)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two folds out of three."""
    docs = read_table(spark, tables_dir, "documents")
    net = language_id.fit_languages(docs.where(fold("doc_id", 3) != 1))
    return language_id.identify_languages(docs.select("doc_id", "text"), net).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


#: Documents marked as good that the target distribution is learned from.
TRUSTED_DOCUMENTS = 20_000


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and verdict for every document; those labelled as good are the trusted target."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    trusted = labels.where("quality = 1").select("doc_id").orderBy(F.xxhash64("doc_id")).limit(TRUSTED_DOCUMENTS)
    judged = quality_rules.judge_quality(docs.select("doc_id", "text"), quality_rules.fit_ratio(docs, trusted))
    return judged.select("doc_id", *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                               "n_repeat_words", "base_failed", "kept", "mean_ratio")])


def byte_pair_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document by byte pairs and decode the ids; digests of both."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coded = byte_pairs.encode_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(byte_pairs.decoded(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of every document: 3-word shingles, up to 3 different bits."""
    return simhash.group_documents(read_table(spark, tables_dir, "documents"), shingle=3, distance=3).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


#: Weights that sources take in turn, in code point order.
SOURCE_WEIGHTS = (5, 2, 1)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document a mix of the sources takes, by weights and at most three times."""
    return source_mix.mix_sources(read_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS, most=3).drop("times")


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every source and language: its distance from each other source, and the ten words that set it apart."""
    return source_divergence.audit_sources(read_table(spark, tables_dir, "documents"), least_documents=10, top=10)
