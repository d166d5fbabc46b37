"""Tests that every query with a reference SQL statement returns the same result as that SQL."""

import importlib

import pytest

from tests.support.compare import assert_matches_sql, assert_published_columns

PACKAGES = (
    "functions",
    "operators",
    "sinks",
    "plans",
    "quality",
    "reports",
    "ratings",
    "streaming",
)


def _collect_query_cases():
    for package in PACKAGES:
        queries = importlib.import_module(f"starforge.{package}.queries")
        statements = vars(importlib.import_module(f"starforge.{package}.sql"))
        for name, query in vars(queries).items():
            if callable(query) and name.upper() in statements:
                yield pytest.param(query, statements[name.upper()], id=name)


@pytest.mark.parametrize(("query", "sql"), list(_collect_query_cases()))
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    result_df = query(spark, data_dir)
    assert_published_columns(query.__name__, result_df)
    assert_matches_sql(result_df, data_dir, sql)
