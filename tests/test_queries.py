"""Compare catalogue queries with their reference DuckDB SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_matches_sql
from tickloom.queries import catalogue, duckdb_sql

QUERIES_WITH_SQL = [name for name, query in catalogue().items() if duckdb_sql(query)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_root, name):
    assert assert_matches_sql(spark, name, data_root / "sf0.01") > 0


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in catalogue().values())
