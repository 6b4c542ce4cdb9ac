import datetime as dt
import os

import pytest

from oracle import assert_same, duck
from riskloom.plans import ingest as I
from riskloom.sources.tables import  read_updates


@pytest.mark.parametrize("name", ["statement_ingest", "statement_quarantine", "current_statements",
                                  "statement_merge", "label_ingest", "label_conflicts", "label_coverage",
                                  "model_catalog_validation", "model_scores_validation"])
def test_matches_duckdb(spark, sf001, name):
    sql = getattr(I, name.upper() + "_SQL")
    assert_same(getattr(I, name)(spark, sf001), duck(sf001, sql))


def test_merge_twice_changes_nothing(spark, sf001):
    from riskloom.sources.sinks import run_folder
    path = os.path.join(run_folder(spark, "merge_test"), "statements")
    I.create_statement_store(I.current_statements(spark, sf001), path, 8)
    feed = read_updates(spark, sf001)
    once = sorted(map(str, I.merge_feed_into(spark, path, feed, n_buckets=8).collect()))
    twice = sorted(map(str, I.merge_feed_into(spark, path, feed, n_buckets=8).collect()))
    assert once == twice
