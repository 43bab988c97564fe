"""The newest row of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *more: Column
) -> DataFrame:
    """Each key's last row along ``order``, followed by ``more`` aggregates over all its rows.

    As an aggregate, this reduces a key with many copies where they are read, before the shuffle.
    """
    values = [name for name in rows.columns if name not in keys]
    grouped = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.struct(*order)).alias("latest"), *more
    )
    columns = [name if name in keys else f"latest.{name}" for name in rows.columns]
    return grouped.select(*columns, *grouped.columns[len(keys) + 1 :])
