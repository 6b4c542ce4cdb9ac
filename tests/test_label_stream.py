"""Label files that arrive over time; keys and lines are made up for the test."""

import os

from riskloom.plans import ingest
from riskloom.sources.sinks import run_folder
from riskloom.spec import card_statement_schema, statement_update_schema
from riskloom.streaming import labels as L

FILES = [["customer_ID,target", "a,1", '"b",0', "c,1", "broken"], ["customer_ID,target", "a,1", "c,0", "d ,1", "e,1,2", "f,NA"], ["b,0", "d,0"]]


def deliver(folder, number):
    os.makedirs(os.path.join(folder, f"day{number % 2}"), exist_ok=True)
    with open(os.path.join(folder, f"day{number % 2}", f"labels{number}.csv"), "w") as f:
        f.write("\n".join(FILES[number]) + "\n")


def test_labels_agree_over_all_batches_and_restarts(spark, tmp_path):
    for order in ((0, 1, 2), (2, 1, 0)):
        source, folder = str(tmp_path / f"in{order[0]}"), run_folder(spark, "label_stream_test")
        for number in order:  # the stream stops and starts again after each file
            deliver(source, number)
            L.start_label_ingest(spark, source, folder, files_per_batch=1).awaitTermination()
        found = L.write_label_table(spark, folder)
        assert {tuple(r) for r in found.collect()} == {("a", 1, 2), ("b", 0, 2), ("d ", 1, 1), ("d", 0, 1)}
        assert [r[0] for r in spark.read.parquet(os.path.join(folder, "conflicts")).collect()] == ["c"]
        bad = spark.read.parquet(os.path.join(folder, "malformed")).collect()
        assert sorted((r["file_name"].rsplit("/", 1)[1], r["line"]) for r in bad) == [
            ("labels0.csv", "broken"), ("labels1.csv", "e,1,2"), ("labels1.csv", "f,NA")]
    labels, malformed = ingest.read_label_csv(spark, source + "/*/*.csv")
    assert labels.count() == 8 and malformed.count() == 3


def test_no_files_give_no_labels(spark):
    assert L.write_label_table(spark, run_folder(spark, "label_stream_test")).count() == 0


def test_merge_into_an_empty_store(spark):
    path = run_folder(spark, "empty_store_test")
    ingest.create_statement_store(spark.createDataFrame([], card_statement_schema()), path)
    assert ingest.read_statement_store(spark, path).count() == 0
    assert ingest.merge_feed_into(spark, path, spark.createDataFrame([], statement_update_schema())).count() == 0
