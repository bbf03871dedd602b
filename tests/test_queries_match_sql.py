"""Check that each query with a reference SQL statement returns the same result as that SQL."""

import inspect

import pytest

from starsift.cli import get_named_queries
from tests.comparing import assert_matches_sql

QUERIES_WITH_SQL = [
    pytest.param(query, statement, id=name)
    for name, query in get_named_queries().items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
]


@pytest.mark.parametrize(("query", "statement"), QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases(spark, awkward_tables, query, statement):
    assert_matches_sql(query(spark, awkward_tables), statement, awkward_tables)


@pytest.mark.parametrize(("query", "statement"), QUERIES_WITH_SQL)
def test_query_matches_sql_on_empty_tables(spark, empty_tables, query, statement):
    assert_matches_sql(query(spark, empty_tables), statement, empty_tables)
