"""Check that every query with a SQL equivalent matches DuckDB on the input tables."""

import pytest

from roadair.queries.index import all_queries, get_query_sql
from tests.compare import assert_same_rows, run_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_query_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(spark, tables, name):
    query = QUERIES_WITH_SQL[name]
    assert_same_rows(query(spark, tables), run_sql(get_query_sql(query), tables))
