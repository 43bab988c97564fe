"""Built-in queries. Each takes a SparkSession and a directory of Parquet tables and returns a DataFrame.

A query that wraps a job runs it on the tables, writes the output to a unique path under
``spark.checkpoint.dir`` and reads the result back.

Queries that can be expressed in SQL have a DuckDB equivalent in an adjacent ``.sql`` file of the same name.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from tickloom.queries import (
    anomalies,
    health,
    ingest,
    market,
    scores,
    stats,
    store,
    waits,
)

Query = Callable[[SparkSession, str], DataFrame]


def catalogue() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: function
        for module in (ingest, stats, scores, waits, store, anomalies, market, health)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def duckdb_sql(query: Query) -> str | None:
    """Return the query's DuckDB SQL equivalent, if any. The SQL expects views named after the tables."""
    sql_file = resources.files(query.__module__) / f"{query.__name__}.sql"
    return _expand_shared_ctes(sql_file.read_text()) if sql_file.is_file() else None


def _expand_shared_ctes(sql: str) -> str:
    """Recursively replace each ``@name`` in a WITH clause with the CTE defined in ``shared/name.sql``."""

    def render_cte(match: re.Match) -> str:
        body = (resources.files(__name__) / "shared" / f"{match[1]}.sql").read_text()
        return f"{match[1]} AS (\n{_expand_shared_ctes(body)})"

    return re.sub(r"@(\w+)", render_cte, sql)
