"""Aggregations over a stream of ticks. All use partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.defaults import LATENESS_SECONDS
from tickloom.functions.moments import merge_stats
from tickloom.functions.numbers import price_stats, normalize_negative_zero
from tickloom.functions.times import MICROS_PER_SECOND, micros_between
from tickloom.ladder import STANDARD_WINDOWS, WindowSet
from tickloom.operators.moving import group_by_cell, roll_up
from tickloom.schemas import WINDOW_KEY

# Approximate delay quantiles have a relative rank error of at most 1 / DELAY_QUANTILE_ACCURACY.
DELAY_QUANTILE_ACCURACY = 5000


def apply_watermark(
    df: DataFrame,
    lateness_seconds: int = LATENESS_SECONDS,
    time_col: str = "event_time",
) -> DataFrame:
    """Apply the watermark that ``moving_stats`` and ``zscores`` need on a stream. This is a no-op on batch input."""
    return df.withWatermark(time_col, f"{lateness_seconds} seconds")


def compute_partial_window_stats(
    ticks: DataFrame, ladder: WindowSet = STANDARD_WINDOWS
) -> DataFrame:
    """Compute each window's partial statistics and latest tick time for one micro-batch."""
    bucket_stats = group_by_cell(ticks, ladder.grain).agg(
        *price_stats(), F.max("event_time").alias("last_tick_at")
    )
    return roll_up(
        bucket_stats,
        ladder,
        *merge_stats(),
        F.max("last_tick_at").alias("last_tick_at"),
    )


def merge_shares(shares: DataFrame, totals: Sequence[str] = ()) -> DataFrame:
    """Merge ``compute_partial_window_stats`` results into one row per window, summing the columns in ``totals``."""
    sums = (F.sum(name).alias(name) for name in totals)
    return shares.groupBy(*WINDOW_KEY).agg(
        *merge_stats(), F.max("last_tick_at").alias("last_tick_at"), *sums
    )


def with_is_closed(
    windows: DataFrame, lateness_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Replace a stored table's ``last_tick_at`` column with an ``is_closed`` flag.

    Whether a window is closed depends on ticks in other windows, so the flag is derived at read time.
    """
    max_event_time = windows.agg(F.max("last_tick_at")).scalar()
    is_closed = (
        micros_between("window_end", max_event_time)
        >= lateness_seconds * MICROS_PER_SECOND
    )
    return windows.withColumn("is_closed", is_closed).drop("last_tick_at")


def get_latest_prices(ticks: DataFrame) -> DataFrame:
    """Return each symbol's latest tick (by event time, arrival time and ID) and tick count. Use in update mode."""
    latest_tick = F.max(F.struct("event_time", "arrived_at", "tick_id", "price"))
    return (
        ticks.groupBy("symbol")
        .agg(latest_tick.alias("tick"), F.count("*").alias("tick_count"))
        .select("symbol", "tick.tick_id", "tick.event_time", "tick.price", "tick_count")
    )


def first_sightings(ticks: DataFrame) -> DataFrame:
    """Deduplicate ticks, emitting each in the micro-batch where it first arrives. Use in update mode.

    ``dropDuplicates`` would shuffle all duplicates of a tick to one task; an aggregation combines them first.
    The deduplication state is never evicted.
    """
    return (
        ticks.select(
            "symbol",
            "event_time",
            normalize_negative_zero(F.col("price")).alias("price"),
        )
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("symbol", "event_time", "price")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def compute_delay_quantiles(
    ticks: DataFrame,
    window_seconds: int = 900,
    lateness_seconds: int = LATENESS_SECONDS,
) -> DataFrame:
    """Estimate delivery delay quantiles and count delays over the allowed lateness, per arrival-time window."""
    delay = micros_between("event_time", "arrived_at")
    return (
        ticks.groupBy(F.window("arrived_at", f"{window_seconds} seconds"))
        .agg(
            F.count("*").alias("tick_count"),
            F.count_if(delay > lateness_seconds * MICROS_PER_SECOND).alias(
                "over_allowance"
            ),
            F.percentile_approx(
                delay, [0.5, 0.95, 0.99], DELAY_QUANTILE_ACCURACY
            ).alias("delays"),
        )
        .selectExpr(
            "window.end AS window_end",
            "tick_count",
            "over_allowance",
            "delays[0] AS p50_micros",
            "delays[1] AS p95_micros",
            "delays[2] AS p99_micros",
        )
    )
