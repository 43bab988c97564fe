"""What a lateness allowance would have done to archived ticks, replayed in order of arrival."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.defaults import LATENESS_SECONDS
from tickloom.functions.moments import merge_stats
from tickloom.functions.numbers import price_stats
from tickloom.functions.times import (
    MICROS_PER_SECOND,
    floor_time,
    micros_between,
    seconds_between,
    window_end,
)
from tickloom.ladder import STANDARD_WINDOWS, WindowSet
from tickloom.operators.moving import STATS_COLUMNS, assign_windows
from tickloom.plans.pieces import SampledPieces
from tickloom.schemas import WINDOW_KEY

# Default allowed lateness values to compare, in seconds.
LATENESS_ALLOWANCES = (0, 5, 10, 30, 60, 300)


def with_high_watermarks(ticks: DataFrame, *extra_cols: str) -> DataFrame:
    """Return distinct ticks with ``extra_cols`` and ``mark``, the high watermark (maximum event time) on arrival."""
    return _with_running_max(ticks, "mark", F.col("event_time"), *extra_cols)


def _with_running_max(
    ticks: DataFrame, output_col: str, value: Column, *extra_cols: str
) -> DataFrame:
    """Add the running maximum of ``value``. All symbols form one series, so it is range-partitioned by ``arrived_at``."""
    df = ticks.select("tick_id", "symbol", "event_time", "arrived_at", *extra_cols)
    partitioner = SampledPieces(df, [], "arrived_at", "tick_id")
    return partitioner.with_running(
        partitioner.label_thinned(df), output_col, F.max, value
    ).distinct()


def detect_fast_clocks(
    ticks: DataFrame, lateness_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Find symbols whose clock skew pushed the high watermark past arrival time, and measure the feed-wide impact.

    ``exposed_ticks`` counts the ticks that arrived while the symbol held the watermark ahead. ``ticks_made_late``
    counts those that were classified as late even though their delivery latency was within the allowed lateness.
    """
    watermark = F.col("leader.event_time")
    lateness_micros = lateness_seconds * MICROS_PER_SECOND
    is_late = micros_between("event_time", watermark) > lateness_micros
    arrived_on_time = micros_between("event_time", "arrived_at") <= lateness_micros
    return (
        _with_running_max(ticks, "leader", F.struct("event_time", "symbol"))
        .filter(watermark > F.col("arrived_at"))
        .groupBy(F.col("leader.symbol").alias("symbol"))
        .agg(
            F.max(seconds_between("arrived_at", watermark)).alias("max_lead_seconds"),
            F.count("*").alias("exposed_ticks"),
            F.count_if(is_late & arrived_on_time).alias("ticks_made_late"),
        )
    )


def late_ticks(
    ticks: DataFrame,
    lateness_seconds: int = LATENESS_SECONDS,
    window_set: WindowSet = STANDARD_WINDOWS,
) -> DataFrame:
    """Return ticks more than ``lateness_seconds`` behind the high watermark, with a count of their closed windows."""
    lateness_micros = lateness_seconds * MICROS_PER_SECOND
    closed_windows = F.filter(
        window_set.rungs(),
        lambda window: micros_between(
            window_end("event_time", window.window_seconds), "mark"
        )
        >= lateness_micros,
    )
    return (
        with_high_watermarks(ticks)
        .filter(micros_between("event_time", "mark") > lateness_micros)
        .select(
            "tick_id",
            "symbol",
            "event_time",
            seconds_between("event_time", "mark").alias("seconds_behind"),
            F.size(closed_windows).alias("windows_closed"),
        )
    )


def stats_in_arrival_order(
    ticks: DataFrame,
    previous_watermark: Column,
    window_set: WindowSet = STANDARD_WINDOWS,
    lateness_seconds: int = LATENESS_SECONDS,
) -> DataFrame:
    """Compute window statistics, excluding ticks that arrived after their window closed (``dropped_count``).

    ``previous_watermark`` is the maximum event time seen before these ticks, or null.
    """
    watermarked = with_high_watermarks(ticks, "price").withColumn(
        "mark", F.greatest("mark", previous_watermark)
    )
    partials = _partial_window_aggregates(
        watermarked,
        window_set,
        *price_stats(),
        F.max("event_time").alias("last_tick_at"),
    )
    is_late = F.col("overdue") >= lateness_seconds
    return (
        partials.withColumn(
            "dropped", F.when(is_late, F.col("tick_count")).otherwise(0)
        )
        .withColumns({name: F.when(~is_late, F.col(name)) for name in STATS_COLUMNS})
        .groupBy(*WINDOW_KEY)
        .agg(
            *merge_stats(),
            F.sum("dropped").alias("dropped_count"),
            F.max("last_tick_at").alias("last_tick_at"),
        )
        .fillna(0, "tick_count")
    )


def _partial_window_aggregates(
    watermarked: DataFrame, window_set: WindowSet, *aggregates: Column
) -> DataFrame:
    """Compute partial aggregates by window and ``overdue``, the whole seconds from window end to high watermark.

    Nearly all ticks arrive before their time bucket ends. These are all treated as one second early, so they
    aggregate together before being replicated for each window size.
    """
    watermark_seconds = F.greatest(
        F.unix_seconds("mark"),
        F.unix_seconds(window_end("event_time", window_set.grain)) - 1,
    )
    bucket_start = floor_time("event_time", window_set.grain)
    buckets = watermarked.groupBy(
        "piece",
        "symbol",
        bucket_start.alias("event_time"),
        watermark_seconds.alias("mark"),
    ).agg(*aggregates)
    return assign_windows(buckets, window_set).withColumn(
        "overdue", F.col("mark") - F.unix_seconds("window_end")
    )


def allowance_loss(
    ticks: DataFrame,
    allowances: Sequence[int] = LATENESS_ALLOWANCES,
    window_set: WindowSet = STANDARD_WINDOWS,
) -> DataFrame:
    """Count dropped ticks and the windows that lose any or all of their ticks, per window label and allowed lateness."""
    partials = _partial_window_aggregates(
        with_high_watermarks(ticks), window_set, F.count("*").alias("ticks")
    )
    dropped_counts = (
        F.expr(f"sum(if(overdue >= {seconds}, ticks, 0)) AS lost_{seconds}")
        for seconds in allowances
    )
    window_counts = partials.groupBy(*WINDOW_KEY).agg(
        F.sum("ticks").alias("ticks"), *dropped_counts
    )
    all_labels = ticks.sparkSession.range(1).select(
        F.explode(window_set.rungs().window_label).alias("window_label")
    )
    loss_exprs = (
        f"struct({seconds} AS allowance_seconds, nvl(sum(lost_{seconds}), 0) AS lost_ticks, "
        f"count_if(lost_{seconds} > 0) AS damaged_windows, count_if(lost_{seconds} = ticks) AS emptied_windows)"
        for seconds in allowances
    )
    return (
        window_counts.unionByName(all_labels, allowMissingColumns=True)
        .groupBy("window_label")
        .agg(F.array(*map(F.expr, loss_exprs)).alias("losses"))
        .select("window_label", F.inline("losses"))
    )
