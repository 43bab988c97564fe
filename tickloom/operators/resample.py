"""Resample irregular ticks to regular time intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, MICROS_PER_SECOND, MINUTE, seconds_between
from tickloom.ladder import STANDARD_WINDOWS, WindowSet
from tickloom.operators.moving import group_by_cell, roll_up
from tickloom.operators.ticks import TICK_COLUMNS, partition_ticks
from tickloom.plans.pieces import CalendarPieces

# How long a price remains valid when no newer tick arrives.
MAX_AGE_SECONDS = 30


def candles(ticks: DataFrame, ladder: WindowSet = STANDARD_WINDOWS) -> DataFrame:
    """Compute open, high, low and close per symbol and non-empty window, breaking timestamp ties by id."""
    sort_key = F.struct("event_time", "tick_id")
    buckets = group_by_cell(ticks, ladder.grain).agg(
        F.min_by("price", sort_key).alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max_by("price", sort_key).alias("close_price"),
        F.count("*").alias("tick_count"),
    )
    return roll_up(
        buckets,
        ladder,
        F.min_by("open_price", "event_time").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "event_time").alias("close_price"),
        F.sum("tick_count").alias("tick_count"),
    )


def time_weighted_prices(
    ticks: DataFrame,
    period_seconds: int = MINUTE,
    max_age_seconds: int = MAX_AGE_SECONDS,
) -> DataFrame:
    """Compute the time-weighted average price (TWAP) per symbol and period.

    A price is valid until the symbol's next tick, so among ticks with equal timestamps only the highest id has weight.
    """
    pieces = partition_ticks(ticks)
    start = F.unix_micros("event_time")
    period = F.lit(period_seconds * MICROS_PER_SECOND).cast("bigint")
    rows = pieces.with_neighbour(
        pieces.label_thinned(ticks.select(*TICK_COLUMNS)),
        "next_start",
        start,
        reverse=True,
    )
    end = F.least("next_start", start + max_age_seconds * MICROS_PER_SECOND)
    period_start = F.col("period_start")
    return (
        rows.filter(end > start)
        .withColumn(
            "period_start",
            F.explode(F.sequence(start - F.pmod(start, period), end - 1, period)),
        )
        .withColumn(
            "stood",
            F.least(end, period_start + period) - F.greatest(start, period_start),
        )
        .groupBy("symbol", F.timestamp_micros(period_start).alias("period_start"))
        .agg(
            (F.sum("stood") / MICROS_PER_SECOND).alias("covered_seconds"),
            F.expr("sum(price * stood) / sum(stood)").alias("weighted_price"),
        )
    )


def forward_fill_grid(
    ticks: DataFrame, max_age_seconds: int = MAX_AGE_SECONDS
) -> DataFrame:
    """Return the latest tick at or before each whole second, provided it is less than ``max_age_seconds`` old."""
    next_whole_second = F.unix_micros("event_time") + F.pmod(
        -F.unix_micros("event_time"), MICROS_PER_SECOND
    )
    latest = ticks.groupBy(
        "symbol", F.timestamp_micros(next_whole_second).alias("valid_from")
    ).agg(F.max(F.struct("event_time", "tick_id", "price")).alias("tick"))
    pieces = CalendarPieces(["symbol"], "valid_from", HOUR)
    first_second = F.unix_seconds("valid_from")
    last_second = F.least("replaced_at", first_second + max_age_seconds) - 1
    grid_time = F.timestamp_seconds("second")
    return (
        pieces.with_neighbour(
            pieces.label(latest), "replaced_at", first_second, reverse=True
        )
        .withColumn("second", F.explode(F.sequence(first_second, last_second)))
        .select(
            "symbol",
            grid_time.alias("grid_time"),
            "tick.tick_id",
            "tick.price",
            seconds_between("tick.event_time", grid_time).alias("age_seconds"),
        )
    )
