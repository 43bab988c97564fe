"""Price z-scores computed from window statistics: ``(price - mean) / standard deviation``.

The z-score is null when the window contains a single distinct price.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import moments
from tickloom.functions.numbers import price_stats, standard_score
from tickloom.functions.times import DAY, add_seconds, floor_time, seconds_into_window
from tickloom.ladder import STANDARD_WINDOWS, WindowSet
from tickloom.operators.moving import (
    STATS_COLUMNS,
    cell_stats,
    group_by_cell,
    group_by_window,
    assign_windows,
    roll_up,
    window_start,
)
from tickloom.operators.ticks import TICK_COLUMNS
from tickloom.plans.pieces import CalendarPieces, SampledPieces
from tickloom.plans.scratch import stored
from tickloom.plans.trailing import assign_overlapping_blocks, with_trailing_prices
from tickloom.schemas import WINDOW_KEY


def bucket_prices(ticks: DataFrame, bucket_seconds: int = 1) -> DataFrame:
    """Compute ``tick_count`` and mean ``price`` per symbol and bucket; ``event_time`` is the bucket's start."""
    return group_by_cell(ticks, bucket_seconds).agg(
        F.count("*").alias("tick_count"), F.avg("price").alias("price")
    )


def opening_prices(ticks: DataFrame, grid_seconds: int) -> DataFrame:
    """Compute the mean ``price`` in the first second of each grid interval, keyed by its start as ``window_end``."""
    opening_ticks = ticks.filter(seconds_into_window("event_time", grid_seconds) == 0)
    return bucket_prices(opening_ticks).selectExpr(
        "symbol", "event_time AS window_end", "price"
    )


def zscores(
    ticks: DataFrame, ladder: WindowSet = STANDARD_WINDOWS, bucket_seconds: int = 1
) -> DataFrame:
    """Score the first bucket after each window against that window, in batch or as a watermarked stream.

    The bucket is outside the window, so a price move does not bias its own baseline.
    Windows whose next bucket has no ticks are omitted.
    """
    return filter_scored(window_scores(ticks, ladder, bucket_seconds))


def filter_scored(windows: DataFrame) -> DataFrame:
    """Return the rows of ``window_scores`` that have a non-null ``price``."""
    return windows.filter(F.isnotnull("price")).select(
        *WINDOW_KEY, "price", "avg_price", "std_price", "zscore_price"
    )


def window_scores(
    ticks: DataFrame,
    ladder: WindowSet = STANDARD_WINDOWS,
    bucket_seconds: int = 1,
    **totals: Column,
) -> DataFrame:
    """Return ``moving_stats`` plus the next bucket's mean ``price`` and ``zscore_price`` (null if it has no ticks).

    ``totals`` are additional expressions to sum over that bucket's ticks.

    A tick in the first bucket of a window is also assigned to the previous window's group, flagged as ``follows``.
    This needs only one scan of the ticks, no join, and a single stateful operator when streaming.
    """
    return with_scores(
        windows_with_next_bucket(ticks, ladder, bucket_seconds, **totals)
    )


def windows_with_next_bucket(
    ticks: DataFrame, ladder: WindowSet, bucket_seconds: int = 1, **totals: Column
) -> DataFrame:
    """Return ``window_scores`` before scoring, including empty windows whose next bucket has ticks."""
    if not 0 < bucket_seconds <= ladder.grain:
        raise ValueError(
            f"the bucket must last from 1 to {ladder.grain} seconds, the grain of the ladder"
        )
    return (
        _with_next_bucket_streaming if ticks.isStreaming else _with_next_bucket_batch
    )(ticks, ladder, bucket_seconds, totals)


def with_scores(windows: DataFrame) -> DataFrame:
    """Drop empty windows from the output of ``windows_with_next_bucket`` and add ``zscore_price``."""
    return windows.filter("tick_count > 0").withColumn(
        "zscore_price", standard_score("price", "avg_price", "std_price")
    )


def _with_next_bucket_streaming(
    ticks: DataFrame, ladder: WindowSet, bucket_seconds: int, totals: dict[str, Column]
) -> DataFrame:
    window_seconds = F.col("window_seconds")
    in_next_bucket = F.col("follows")
    df = _add_next_bucket_rows(
        assign_windows(ticks, ladder),
        seconds_into_window("event_time", window_seconds) < bucket_seconds,
    )
    df = df.withColumn(
        "window_end",
        F.coalesce(
            F.when(in_next_bucket, floor_time("event_time", window_seconds)),
            "window_end",
        ),
    )
    return group_by_window(df).agg(
        *price_stats(F.when(~in_next_bucket, F.col("price"))),
        *_bucket_aggregates(in_next_bucket, totals),
    )


def _with_next_bucket_batch(
    ticks: DataFrame, ladder: WindowSet, bucket_seconds: int, totals: dict[str, Column]
) -> DataFrame:
    """Copy each cell's first bucket to the previous cell with null statistics, then roll cells up into windows."""
    in_first_bucket = seconds_into_window("event_time", ladder.grain) < bucket_seconds
    bucket_columns = ["price", *totals]
    cells = group_by_cell(ticks, ladder.grain).agg(
        *price_stats(), *_bucket_aggregates(in_first_bucket, totals)
    )
    partial_stats = _add_next_bucket_rows(cells, F.isnotnull("price")).selectExpr(
        "symbol",
        f"timestamp_seconds(unix_seconds(event_time) - if(follows, {ladder.grain}, 0)) AS event_time",
        *(f"if(follows, {name}, NULL) AS {name}" for name in bucket_columns),
        *(f"if(follows, NULL, {name}) AS {name}" for name in STATS_COLUMNS),
    )
    is_last_cell = add_seconds("event_time", ladder.grain) == F.col("window_end")
    next_bucket_aggs = (
        F.max(F.when(is_last_cell, F.col(name))).alias(name) for name in bucket_columns
    )
    return roll_up(partial_stats, ladder, *moments.merge_stats(), *next_bucket_aggs)


def _bucket_aggregates(in_bucket: Column, totals: dict[str, Column]) -> list[Column]:
    sums = (
        F.sum(F.when(in_bucket, value)).alias(name) for name, value in totals.items()
    )
    return [F.avg(F.when(in_bucket, F.col("price"))).alias("price"), *sums]


def _add_next_bucket_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Duplicate the rows matching ``condition``, setting ``follows`` to true only on the copies."""
    return df.withColumn(
        "follows",
        F.explode(F.when(condition, F.lit([False, True])).otherwise(F.lit([False]))),
    )


def score_entries(stats: Column | str, price: Column | str) -> Column:
    """Convert a packed statistics array to a packed z-score array, with one score per non-null entry."""

    def score_entry(entry: Column) -> Column:
        zscore = standard_score(price, entry["avg_price"], entry["std_price"])
        return F.struct(entry["window"].alias("window"), zscore.alias("zscore_price"))

    return F.transform(F.array_compact(stats), score_entry)


def zscores_every_second(
    ticks: DataFrame, ladder: WindowSet = STANDARD_WINDOWS
) -> DataFrame:
    """Score every second that has a tick against the latest completed, non-empty window of each size.

    The window containing such a second is non-empty, so the baseline is simply the previous window in the
    symbol's series. Baselines are forward-filled onto the seconds in one ordered pass per symbol and cycle, and
    each second is expanded to one row per window size only after the last shuffle. The ticks are scanned once,
    to compute the per-second statistics.
    """
    second_stats = stored(cell_stats(ticks, 1))
    cells = group_by_cell(second_stats, ladder.grain).agg(*moments.merge_stats())
    pieces = CalendarPieces(["symbol", "window_label"], "window_end", DAY)
    windows = pieces.spread(
        pieces.label(roll_up(cells, ladder, *moments.merge_stats()))
    )
    baselines = pieces.with_neighbour(
        windows, "baseline", F.struct("window_end", "avg_price", "std_price")
    ).select(
        "symbol", "window_label", "baseline", window_start(ladder).alias("event_time")
    )
    cumulative_window = (
        Window.partitionBy(floor_time("event_time", ladder.cycle), "symbol")
        .orderBy("event_time", F.isnull("window_label"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest_baselines = {
        f"baseline_{label}": F.expr(
            f"last(if(window_label = '{label}', baseline, NULL), true)"
        ).over(cumulative_window)
        for label in ladder.labels
    }
    stack_args = ", ".join(f"'{label}', baseline_{label}" for label in ladder.labels)
    return (
        second_stats.selectExpr("symbol", "event_time", "avg_price AS price")
        .unionByName(baselines, allowMissingColumns=True)
        .withColumns(latest_baselines)
        .filter(F.isnull("window_label"))
        .selectExpr(
            "symbol",
            "event_time",
            "price",
            f"stack({len(latest_baselines)}, {stack_args}) AS (window_label, baseline)",
        )
        .filter(F.isnotnull("baseline"))
        .select(
            "symbol",
            F.col("event_time").alias("second_start"),
            "window_label",
            "baseline.window_end",
            "price",
            standard_score("price", "baseline.avg_price", "baseline.std_price").alias(
                "zscore_price"
            ),
        )
    )


def trailing_zscores(ticks: DataFrame, span_seconds: int = 300) -> DataFrame:
    """Score each tick against its symbol's ticks in the trailing span, excluding those with the same timestamp."""
    blocks_df = assign_overlapping_blocks(
        ticks.select(*TICK_COLUMNS), "event_time", span_seconds
    )
    pieces = SampledPieces(blocks_df, ["block", "symbol"], "place", "tick_id")
    return (
        with_trailing_prices(blocks_df, pieces)
        .select(
            "tick_id", "symbol", "event_time", "price", *moments.to_stats("trailing")
        )
        .withColumn("zscore_price", standard_score("price", "avg_price", "std_price"))
        .withColumnRenamed("tick_count", "baseline_count")
        .drop("std_price")
    )
