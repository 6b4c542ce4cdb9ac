"""The stages on a few rows made up for the test."""

import random

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, tmp_path):
    rng = random.Random(2)
    text = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(40))
    rows = [(i, text() + (" zzgrob" if i % 4 == 0 else ""), "en", "s", 1) for i in range(120)]
    rows += [(200, rows[1][1], "en", "s", 1), (201, "!! 12", None, None, None), (202, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.collect(), docs.schema)
    assert {r["doc_id"] for r in docs.collect()} == {i for i in range(120) if i % 4}
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() == 90
