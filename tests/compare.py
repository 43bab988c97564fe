"""Helpers for comparing Spark results with DuckDB results computed from the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tickloom.queries import catalogue, duckdb_sql

# Scores divide by very small dispersion values, so they need an absolute tolerance as well as the relative one.
_SCORE_COLUMNS = {"zscore_price", "robust_zscore", "slope", "intercept", "rmse"}


def assert_matches_sql(
    spark: SparkSession, query_name: str, data_dir: str | Path
) -> int:
    """Assert that a query matches its reference SQL on the columns the SQL selects, and return the row count."""
    query = catalogue()[query_name]
    expected = run_sql(duckdb_sql(query), data_dir)
    assert_same_rows(
        query(spark, str(data_dir)).toArrow().select(expected.column_names), expected
    )
    return expected.num_rows


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order.

    Doubles may differ by rounding error, but a dispersion of zero must match exactly.
    """
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_nested(expected_col.type):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
        elif pa.types.is_floating(expected_col.type):
            assert actual_col.type == expected_col.type, name
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            atol = 1e-7 if name in _SCORE_COLUMNS else 0
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=atol,
                err_msg=name,
            )
        else:
            assert actual_col.type == expected_col.type, name
            assert actual_col.equals(expected_col), name


def _normalize_table(table: pa.Table) -> pa.Table:
    """Strip time zones from timestamps and sort the rows, using non-float columns as the leading sort keys."""
    columns = [
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return pa.table(columns, table.column_names).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )
