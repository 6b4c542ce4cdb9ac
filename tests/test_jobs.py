"""Jobs that store a model and use it later, with few rounds."""

import pytest

from oracle import assert_same, duck
from riskloom.plans import ingest, modelling, statements
from riskloom.sources.sinks import write_csv, run_folder
from riskloom.plans.training import read_predictions


def test_stored_model_scores_every_customer(spark, sf0001):
    oof = modelling.cross_validated_training(spark, sf0001, name="dart_base", rounds=2)
    assert oof.where("prediction IS NULL OR prediction NOT BETWEEN 0 AND 1").count() == 0
    first = {r[0]: r[1] for r in modelling.batch_scoring(spark, sf0001, name="dart_base").collect()}
    keys = {r[0] for r in statements.latest_statement(spark, sf0001).select("customer_ID").collect()}
    assert set(first) == keys and all(0 <= p <= 1 for p in first.values())
    with pytest.raises(ValueError):
        modelling.batch_scoring(spark, sf0001, name="no such model")
    listed = modelling.trained_model_list(spark, sf0001).collect()
    assert {r["fold"] for r in listed if r["model_name"] == "dart_base"} <= {0, 1, None}


def test_keys_keep_their_white_space_in_csv(spark):
    keys = ["abc", "abc ", " abc", "ABC"]
    path = write_csv(spark.createDataFrame([(k, 0.5) for k in keys], "customer_ID string, prediction double"),
                     run_folder(spark, "csv_test"))
    assert sorted(r[0] for r in read_predictions(spark, path).collect()) == sorted(keys)


def test_label_csv_matches_duckdb(spark, sf001):
    assert_same(ingest.label_csv_scan(spark, sf001), duck(sf001, ingest.LABEL_CSV_SCAN_SQL))
