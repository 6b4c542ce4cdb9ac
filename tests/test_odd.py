"""The small tables with extra nulls, repeated rows and repeated keys, against DuckDB."""

import pytest

from oracle import assert_same, duck
from riskloom.plans import features as FT
from riskloom.plans import ingest as I
from riskloom.plans import statements as S

CASES = [(S, n) for n in ("numeric_profile", "categorical_profile", "last_difference", "latest_statement",
                          "last_mean_diff", "round_last_two", "category_cardinality")]
CASES += [(I, n) for n in ("statement_ingest", "statement_quarantine", "current_statements", "statement_merge",
                           "label_ingest", "label_conflicts", "label_coverage", "model_catalog_validation",
                           "model_scores_validation")]
CASES += [(FT, n) for n in ("category_dictionary", "encode_categories_reserved")]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_odd_matches_duckdb(spark, odd, module, name):
    assert_same(getattr(module, name)(spark, odd), duck(odd, getattr(module, name.upper() + "_SQL")))
