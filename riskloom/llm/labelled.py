"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, most_chars: int,
                    key: str = "doc_id", text: str = "text", runs: bool = False) -> DataFrame:
    """(key, text, label) of about ``per_class`` documents of each label, of at most ``most_chars`` characters each.

    ``labels`` has ``key`` and ``label``.  A hash of the key decides, so the
    choice depends on neither order nor partitions, and the chosen keys are few
    enough to broadcast at any size of the corpus.  Longer texts are left out, or
    with ``runs`` give a run of that many characters from a place that the hash picks.
    """
    named = labels.select(F.col(key).alias("key"), F.col(label).alias("label")).dropna()
    share = F.lit(0.0)
    for value, count in named.groupBy("label").count().collect():
        share = F.when(F.col("label") == value, per_class / count).otherwise(share)
    chosen = named.where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < share * (1 << 20)).dropDuplicates(["key"])
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.length("text") > 0)
    if runs:
        start = F.pmod(F.xxhash64("key"), F.greatest(F.length("text") - most_chars, F.lit(0)) + 1) + 1
        texts = texts.withColumn("text", F.substring("text", start.cast("int"), F.lit(most_chars)))
    else:
        texts = texts.where(F.length("text") <= most_chars)
    return texts.join(F.broadcast(chosen), "key").select("key", "text", "label")
