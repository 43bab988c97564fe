"""Approximate aggregates from mergeable sketches, which use a small, bounded amount of memory per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import normalize_negative_zero
from tickloom.functions.times import HOUR
from tickloom.ladder import WindowSet
from tickloom.operators.moving import group_by_cell, roll_up
from tickloom.schemas import WINDOW_KEY

LONG_WINDOWS = WindowSet.of("15m", "30m", "1h")

# A KLL sketch of this size has a normalized rank error of about 0.1%.
QUANTILE_SKETCH_SIZE = 1024
# 2 ** 14 registers give a standard error below 1%.
HLL_REGISTER_BITS = 14


def price_quantiles(
    ticks: DataFrame,
    ladder: WindowSet = LONG_WINDOWS,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Compute the exact ``tick_count`` and approximate quantiles (``p05``, ``p25``, ...) per symbol and window."""
    buckets = group_by_cell(ticks, ladder.grain).agg(
        F.count("*").alias("tick_count"),
        F.kll_sketch_agg_double("price", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    merged = F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE)
    estimates = F.kll_sketch_get_quantile_double(
        merged, F.lit([pct / 100 for pct in percentiles])
    )
    windows = roll_up(
        buckets,
        ladder,
        F.sum("tick_count").alias("tick_count"),
        estimates.alias("estimates"),
    )
    quantile_columns = (
        F.col("estimates")[index].alias(f"p{pct:02d}")
        for index, pct in enumerate(percentiles)
    )
    return windows.select(*WINDOW_KEY, "tick_count", *quantile_columns)


def price_levels(ticks: DataFrame) -> DataFrame:
    """Estimate the hourly and cumulative number of distinct prices per symbol and hour."""
    sketch = F.hll_sketch_agg(
        F.xxhash64(normalize_negative_zero(F.col("price"))), HLL_REGISTER_BITS
    )
    hourly = group_by_cell(ticks, HOUR).agg(
        F.count("*").alias("tick_count"), sketch.alias("sketch")
    )
    # A symbol has one row per hour here, regardless of its tick rate.
    cumulative_window = Window.partitionBy("symbol").orderBy("event_time")
    return hourly.select(
        "symbol",
        F.col("event_time").alias("hour_start"),
        "tick_count",
        F.hll_sketch_estimate("sketch").alias("hour_levels"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "levels_so_far"
        ),
    )
