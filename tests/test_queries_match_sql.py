"""Tests that each named query with a reference SQL statement returns the same rows as that SQL."""

from __future__ import annotations

from importlib.resources import files

import pytest

from faremill.queries import sql
from faremill.queries.catalog import get_named_queries
from tests.compare import assert_matches_sql

SQL_QUERY_NAMES = sorted(
    path.name[:-4] for path in files(sql).iterdir() if path.name.endswith(".sql")
)


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        get_named_queries()[name](spark, data_dir), data_dir, sql.load_sql(name)
    )
