"""Check that every query with a SQL equivalent returns the same rows as DuckDB."""

from importlib import import_module

import pytest

from spokework.cli import get_all_queries
from tests.support import assert_matches_sql


def _generate_test_cases():
    for name, query in get_all_queries().items():
        sql_module = import_module(query.__module__.replace(".queries", ".duckdb_sql"))
        if sql := getattr(sql_module, name.upper(), None):
            yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(("query", "sql"), list(_generate_test_cases()))
def test_query_matches_reference_sql(spark, data_dir, duck, query, sql):
    assert_matches_sql(query(spark, data_dir), duck, sql)
