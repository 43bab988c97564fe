"""Per-symbol market indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, HOUR, utc_date
from tickloom.ladder import STANDARD_WINDOWS, WindowSet
from tickloom.operators.moving import group_by_cell, roll_up, sliding_moments
from tickloom.operators.ticks import TICK_COLUMNS, positive_ticks
from tickloom.plans.pieces import CalendarPieces, SampledPieces
from tickloom.plans.scratch import evaluate_once

# Relative tolerance within which a difference between two means is treated as rounding error.
CROSSOVER_TOLERANCE = 1e-9


def realized_volatility(
    ticks: DataFrame, window_set: WindowSet = STANDARD_WINDOWS
) -> DataFrame:
    """Compute the root sum of squared log returns between one-second closing prices, per symbol and window."""
    closes = group_by_cell(positive_ticks(ticks), 1).agg(
        F.max_by("price", F.struct("event_time", "tick_id")).alias("price")
    )
    partitioner = CalendarPieces(["symbol"], "event_time", HOUR)
    returns = (
        partitioner.with_neighbour(
            partitioner.spread(partitioner.label(closes)), "previous", F.col("price")
        )
        .filter(F.isnotnull("previous"))
        .selectExpr("symbol", "event_time", "abs(ln(price / previous)) AS move")
    )
    buckets = group_by_cell(returns, window_set.grain).agg(
        F.count("*").alias("returns"),
        F.expr("sum(move * move) AS squares"),
        F.max("move").alias("move"),
    )
    return roll_up(
        buckets,
        window_set,
        F.sum("returns").alias("return_count"),
        F.sqrt(F.sum("squares")).alias("realized_volatility"),
        F.max("move").alias("max_abs_return"),
    )


def crossovers(
    ticks: DataFrame,
    short_seconds: int = 60,
    long_seconds: int = 300,
    step_seconds: int = 30,
) -> DataFrame:
    """Find the times at which a symbol's short moving average crosses its long one, evaluated every ``step_seconds``."""
    if short_seconds >= long_seconds:
        raise ValueError("the short span must be shorter than the long one")
    short_label = f"{short_seconds}s"
    long_label = f"{long_seconds}s"
    moving_avgs = sliding_moments(
        ticks, WindowSet.of(short_label, long_label), step_seconds
    ).selectExpr(
        "symbol",
        "window_end AS crossed_at",
        f"over_{short_label}.mean AS short_avg",
        f"over_{long_label}.mean AS long_avg",
    )
    directions = (
        evaluate_once(moving_avgs, "short_avg", "long_avg")
        .filter(
            F.expr("abs(short_avg - long_avg)")
            > F.abs("long_avg") * CROSSOVER_TOLERANCE
        )
        .withColumn("direction", F.expr("if(short_avg > long_avg, 'up', 'down')"))
    )
    partitioner = CalendarPieces(["symbol"], "crossed_at", DAY)
    return (
        partitioner.with_neighbour(
            partitioner.spread(partitioner.label(directions)),
            "previous",
            F.col("direction"),
        )
        .filter("direction != previous")
        .select("symbol", "crossed_at", "direction", "short_avg", "long_avg")
    )


def max_drawdowns(ticks: DataFrame) -> DataFrame:
    """Compute the maximum relative intraday drawdown per symbol and UTC day, keeping the earliest on ties."""
    df = positive_ticks(ticks).select(
        *TICK_COLUMNS, utc_date("event_time").alias("event_date")
    )
    partitioner = SampledPieces(df, ["symbol", "event_date"], "event_time", "tick_id")
    peak_sort_key = F.expr("struct(price, -unix_micros(event_time) AS earliness)")
    trough_sort_key = F.expr(
        "struct(-(1 - price / peak.price) AS change, event_time, tick_id, price, peak)"
    )
    return (
        partitioner.with_running(
            partitioner.label_thinned(df), "peak", F.max, peak_sort_key
        )
        .groupBy("symbol", "event_date")
        .agg(F.min(trough_sort_key).alias("trough"))
        .selectExpr(
            "symbol",
            "event_date",
            "abs(trough.change) AS max_drawdown",
            "timestamp_micros(-trough.peak.earliness) AS peak_at",
            "trough.peak.price AS peak_price",
            "trough.event_time AS trough_at",
            "trough.price AS trough_price",
        )
    )
