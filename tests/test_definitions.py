"""Check that every query with a SQL definition returns the same results as that SQL."""

import re
from pathlib import Path

import pytest

from swipelens.definitions import has_definition, load_sql_definition
from swipelens.queries import find_queries
from tests.support import assert_matches_sql, get_physical_plan

QUERIES = {
    name: query for name, query in find_queries().items() if has_definition(name)
}
QUERIES_REJECTING_EMPTY_INPUT = {"rule_score_backtest"}


def assert_query_matches_definition(spark, name, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
    assert_matches_sql(result_df, load_sql_definition(name), data_dir)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql_on_typical_data(spark, medium_dir, name):
    assert_query_matches_definition(spark, name, medium_dir)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_sql_on_edge_cases_with_slicing_and_salting(
    spark, awkward_dir, cluster_sized, name
):
    assert_query_matches_definition(spark, name, awkward_dir)
