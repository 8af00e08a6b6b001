"""Tests that every query with a reference SQL statement matches DuckDB's result for that statement."""

import pytest

from tallyforge import plans, streaming
from tests.support import (
    assert_matches_sql,
    assert_matches_sql_under_stress,
    data_dir,
    find_queries_with_sql,
)

QUERIES = find_queries_with_sql(plans) + find_queries_with_sql(streaming)
parametrize_queries = pytest.mark.parametrize(
    "query", QUERIES, ids=lambda query: query.__name__
)


@parametrize_queries
def test_query_matches_reference_sql(spark, query):
    assert_matches_sql(spark, query, data_dir("sf0.01"))


@parametrize_queries
def test_query_matches_reference_sql_under_stress(spark, query):
    assert_matches_sql_under_stress(spark, query)
