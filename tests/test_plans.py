"""Plan shape: no Python evaluation and no window without a partition key."""

import re

import pytest
from riskloom.plans import features as FT
from riskloom.plans import ingest as I
from riskloom.plans import statements as S

QUERIES = [S.numeric_profile, S.last_difference, S.latest_statement, I.statement_ingest, I.current_statements,
           I.model_scores_validation,
           FT.stratified_folds, FT.encode_categories_reserved]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_stays_in_the_jvm(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan
    assert not re.search(r"Window \[[^\n]*\], \[\], \[", plan), plan
    assert "SinglePartition" not in plan


def test_scan_prunes_columns(spark, sf0001):
    plan = _plan(I.label_coverage(spark, sf0001))
    scans = [line for line in plan.splitlines() if "card_statements" in line and "FileScan" in line]
    assert scans and all("ReadSchema: struct<customer_ID:string>" in line for line in scans)


def test_numeric_profile_hashes_its_aggregates(spark, sf0001):
    plan = _plan(S.numeric_profile(spark, sf0001))
    assert "HashAggregate" in plan and "SortAggregate" not in plan
