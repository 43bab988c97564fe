"""Input DataFrames for the analytic operators, with non-null ``symbol``, ``price`` and ``event_time`` columns.

Operators that return per-tick results also need ``tick_id`` and deduplicate on it. The other
operators count every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import is_finite
from tickloom.plans.pieces import SampledPieces

TICK_COLUMNS = ("tick_id", "symbol", "price", "event_time")


def is_usable() -> Column:
    return (
        F.isnotnull("symbol")
        & F.isnotnull("event_time")
        & F.isnotnull("price")
        & is_finite(F.col("price"))
    )


def usable_ticks(rows: DataFrame) -> DataFrame:
    """Keep the rows that have a symbol, an event time and a finite price."""
    return rows.filter(is_usable())


def positive_ticks(ticks: DataFrame) -> DataFrame:
    """Keep the ticks with a positive price, as required for log returns and relative measures."""
    return ticks.filter(F.col("price") > 0)


def series_as_ticks(df: DataFrame, key: str, value: str, time: str) -> DataFrame:
    """Convert a keyed time series to the tick schema. Timestamps without a time zone are treated as UTC."""
    event_time = F.col(time)
    if dict(df.dtypes)[time] == "timestamp_ntz":
        event_time = F.timestamp_seconds(
            (event_time - F.expr("TIMESTAMP_NTZ '1970-01-01'")).cast("decimal(18, 6)")
        )
    return usable_ticks(
        df.select(
            F.col(key).cast("string").alias("symbol"),
            F.col(value).try_cast("double").alias("price"),
            event_time.alias("event_time"),
        )
    )


def partition_ticks(ticks: DataFrame) -> SampledPieces:
    """Partition ticks by symbol, splitting high-volume symbols into ranges (pieces) by event time and id."""
    return SampledPieces(ticks, ["symbol"], "event_time", "tick_id")
