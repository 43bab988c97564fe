"""Aggregations that wait for late data, defined as partial aggregates that can be merged in any order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.moments import merge_stats
from tickloom.functions.numbers import price_stats
from tickloom.functions.times import (
    MICROS_PER_SECOND,
    add_seconds,
    floor_time,
    micros_between,
    window_end,
)
from tickloom.ladder import WindowSet
from tickloom.operators.decode import accepted_rows, message_ticks
from tickloom.operators.moving import assign_windows, moving_stats
from tickloom.operators.next_change import next_change
from tickloom.operators.ticks import TICK_COLUMNS
from tickloom.operators.zscore import windows_with_next_bucket, with_scores
from tickloom.schemas import WINDOW_KEY
from tickloom.streaming import alerts
from tickloom.streaming.closing import AggregationSpec


def window_stats(ladder: WindowSet) -> AggregationSpec:
    """Build the spec for ``moving_stats``. A tick too late for its short windows still counts in the long ones."""
    return AggregationSpec(
        shares=lambda decoded: moving_stats(message_ticks(decoded), ladder),
        merge=_merge_windows,
        due=F.col("window_end"),
        first_due=window_end("event_time", ladder.grain),
    )


def window_scores(ladder: WindowSet) -> AggregationSpec:
    """Build the spec for ``zscore.window_scores``."""
    return AggregationSpec(
        shares=lambda decoded: windows_with_next_bucket(
            message_ticks(decoded), ladder, price_count=F.lit(1)
        ),
        merge=lambda shares: _merge_windows(
            shares, *_merged_mean("price", "price_count")
        ),
        results=with_scores,
        due=F.col("window_end"),
        first_due=window_end(add_seconds("event_time", -1), ladder.grain),
    )


def on_time_stats(ladder: WindowSet, lateness_seconds: int) -> AggregationSpec:
    """Build the spec for statistics over ticks that arrived less than ``lateness_seconds`` after their window end.

    Lateness depends on each tick's arrival time rather than on stream progress, so a replay drops the same ticks.
    """

    def compute_partials(decoded: DataFrame) -> DataFrame:
        windowed_ticks = assign_windows(message_ticks(decoded), ladder)
        on_time_ticks = windowed_ticks.filter(
            ~_arrived_late(F.col("window_end"), lateness_seconds)
        )
        return on_time_ticks.groupBy(*WINDOW_KEY).agg(*price_stats())

    first_due = window_end(
        F.greatest("event_time", add_seconds("appended_at", -lateness_seconds)),
        ladder.grain,
    )
    return AggregationSpec(
        compute_partials,
        F.col("window_end"),
        first_due,
        _merge_windows,
        clock=F.col("appended_at"),
    )


def missed_windows(
    ticks: DataFrame,
    has_closed: Callable[[Column], Column],
    ladder: WindowSet,
    lateness_seconds: int,
) -> DataFrame:
    """Return ticks that ``on_time_stats`` drops from any window, with those windows' labels in ``missed_windows``.

    This includes ticks that reached the broker on time but reached a live job only after the window ``has_closed``.
    """

    def is_missed(window: Column) -> Column:
        end = window_end("event_time", window.window_seconds)
        return _arrived_late(end, lateness_seconds) | has_closed(end)

    return (
        ticks.filter(
            _arrived_late(F.col("event_time"), lateness_seconds)
            | has_closed(F.col("event_time"))
        )
        .withColumn("missed_windows", F.filter(ladder.rungs(), is_missed).window_label)
        .filter(F.size("missed_windows") > 0)
    )


def matched_seconds() -> AggregationSpec:
    """Build the spec that buffers ticks and statistics messages by ``symbol`` and second (``timestamp``) for ``joins``.

    Each row holds either the mean ``price`` of the ticks, or the ``message_id`` and ``stats`` of one message.
    """
    event_second = floor_time("event_time", 1)

    def merge_partials(shares: DataFrame) -> DataFrame:
        prices = (
            shares.filter(F.isnotnull("price"))
            .groupBy("timestamp", "symbol")
            .agg(*_merged_mean("price", "ticks"))
        )
        return shares.filter(F.isnull("price")).unionByName(
            prices, allowMissingColumns=True
        )

    def compute_partials(decoded: DataFrame) -> DataFrame:
        rows = accepted_rows(decoded).select(
            event_second.alias("timestamp"), "symbol", "message_id", "stats", "price"
        )
        return merge_partials(rows.withColumn("ticks", F.lit(1)))

    return AggregationSpec(
        compute_partials,
        F.col("timestamp"),
        event_second,
        merge_partials,
        clock=event_second,
        kinds=("tick", "stats"),
    )


def feed_sessions(gap_seconds: int) -> AggregationSpec:
    """Build the spec that sessionizes each symbol's ticks, with at most ``gap_seconds`` between consecutive ticks.

    Ticks in one time bucket of that length always belong to the same session, so only one row per bucket is sorted.
    """
    session_end = add_seconds("last_tick_at", gap_seconds)

    def aggregate_sessions(partials: DataFrame, group_key: Column) -> DataFrame:
        bounds = F.min("first_tick_at").alias("first_tick_at"), F.max(
            "last_tick_at"
        ).alias("last_tick_at")
        grouped = partials.withColumn("group", group_key).groupBy("symbol", "group")
        return grouped.agg(*bounds, *_merged_mean("avg_price", "tick_count")).drop(
            "group"
        )

    def merge_partials(partials: DataFrame) -> DataFrame:
        symbol_window = Window.partitionBy("symbol").orderBy("first_tick_at")
        partials = partials.withColumn(
            "reach",
            F.max(session_end).over(
                symbol_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        return aggregate_sessions(
            partials,
            F.count_if(F.col("first_tick_at") > F.col("reach")).over(symbol_window),
        )

    def compute_partials(decoded: DataFrame) -> DataFrame:
        single_tick_sessions = message_ticks(decoded).selectExpr(
            "symbol",
            "event_time AS first_tick_at",
            "event_time AS last_tick_at",
            "1 AS tick_count",
            "price AS avg_price",
        )
        return merge_partials(
            aggregate_sessions(
                single_tick_sessions, floor_time("first_tick_at", gap_seconds)
            )
        )

    return AggregationSpec(
        compute_partials,
        session_end,
        add_seconds("event_time", gap_seconds),
        merge_partials,
    )


def debounced_alerts(
    threshold: float, debounce_seconds: int, ladder: WindowSet
) -> AggregationSpec:
    """Build the spec for ``alerts.debounce_breaches``."""
    return AggregationSpec(
        shares=lambda decoded: alerts.find_breaches(
            accepted_rows(decoded), threshold, ladder
        ),
        merge=alerts.merge_breaches,
        results=lambda breaches: alerts.debounce_breaches(breaches, debounce_seconds),
        due=F.col("event_time"),
        first_due=F.col("event_time"),
        kinds=("z_scores",),
        memory_seconds=debounce_seconds,
    )


def final_waits(horizon_seconds: int) -> AggregationSpec:
    """Build the spec for ``next_change``. Rows are due just after their horizon; late ticks use those still buffered."""
    due = F.timestamp_micros(
        F.unix_micros("event_time") + horizon_seconds * MICROS_PER_SECOND + 1
    )
    return AggregationSpec(
        shares=lambda decoded: message_ticks(decoded).select(*TICK_COLUMNS),
        results=lambda ticks: next_change(ticks, horizon_seconds),
        due=due,
        first_due=due,
        answers_late=True,
    )


def _merge_windows(shares: DataFrame, *more: Column) -> DataFrame:
    return shares.groupBy(*WINDOW_KEY).agg(*merge_stats(), *more)


def _merged_mean(mean_col: str, count_col: str) -> list[Column]:
    """Return the weighted mean and total count of partial aggregates. Identical means merge without rounding error."""
    weighted_mean_sql = f"if(min({mean_col}) < max({mean_col}), sum({mean_col} * {count_col}) / sum({count_col}), min({mean_col}))"
    return [
        F.expr(weighted_mean_sql).alias(mean_col),
        F.sum(count_col).alias(count_col),
    ]


def _arrived_late(end: Column, lateness_seconds: int) -> Column:
    return micros_between(end, "arrived_at") >= lateness_seconds * MICROS_PER_SECOND
