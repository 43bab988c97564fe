"""Mean and sample standard deviation of prices per symbol over multiple window sizes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tickloom.functions import moments
from tickloom.functions.numbers import price_stats
from tickloom.functions.times import DAY, add_seconds, floor_time, window_end
from tickloom.ladder import STANDARD_WINDOWS, WindowSet
from tickloom.plans.lookup import broadcast_if_small
from tickloom.plans.sizing import spread_by_size
from tickloom.schemas import WINDOW_KEY

STATS_COLUMNS = ("tick_count", "avg_price", "std_price")
LENGTHS_PER_PASS = 256
# Sliding windows are computed in blocks. This is the block size as a multiple of the longest window.
REACHES_PER_BLOCK = 24


def moving_stats(ticks: DataFrame, ladder: WindowSet = STANDARD_WINDOWS) -> DataFrame:
    """Compute ``tick_count``, ``avg_price`` and ``std_price`` per symbol and non-empty window of each size.

    Batch input is read once, pre-aggregated to ``ladder.grain`` and rolled up from there. A stream, which must
    have a watermark on ``event_time``, is aggregated for all window sizes in one stateful operator. A tick
    that is too late for its short windows then still counts in the long ones.
    """
    if ticks.isStreaming:
        return group_by_window(assign_windows(ticks, ladder)).agg(*price_stats())
    return roll_up(cell_stats(ticks, ladder.grain), ladder, *moments.merge_stats())


def assign_windows(rows: DataFrame, ladder: WindowSet) -> DataFrame:
    """Explode each row into one per window size, adding ``window_label``, ``window_seconds`` and ``window_end``."""
    rows = rows.select("*", F.inline(ladder.rungs()))
    return rows.withColumn(
        "window_end", window_end("event_time", F.col("window_seconds"))
    )


def window_start(ladder: WindowSet) -> Column:
    """Return the start of the window identified by ``window_label`` and ``window_end``."""
    return add_seconds("window_end", -ladder.seconds_of(F.col("window_label")))


def group_by_window(rows: DataFrame, clock: str = "event_time") -> GroupedData:
    """Group rows from ``assign_windows``. In a stream, a window closes when the watermark on ``clock`` reaches its end.

    ``F.window`` allows only one window size per query. This propagates the watermark as it does, via column metadata.
    """
    return rows.withMetadata("window_end", rows.schema[clock].metadata).groupBy(
        *WINDOW_KEY
    )


def group_by_cell(ticks: DataFrame, seconds: int) -> GroupedData:
    """Group by symbol and by ``event_time`` truncated to a multiple of ``seconds``."""
    return ticks.groupBy(
        "symbol", floor_time("event_time", seconds).alias("event_time")
    )


def cell_stats(ticks: DataFrame, seconds: int) -> DataFrame:
    """Compute statistics per symbol and time bucket of ``seconds``; ``event_time`` is the bucket start."""
    return group_by_cell(ticks, seconds).agg(*price_stats())


def roll_up(buckets: DataFrame, ladder: WindowSet, *aggregates: Column) -> DataFrame:
    """Aggregate rows, at most a few per symbol and second, into each window that contains their ``event_time``.

    Rows are shuffled once by symbol and cycle before being exploded per window size. If a cycle is longer than a day,
    the exploded rows are shuffled by window instead. Either way, more input or more window sizes increase the number
    of tasks rather than their size.
    """
    num_sizes = len(ladder.labels)
    if ladder.cycle > DAY:
        return (
            spread_by_size(assign_windows(buckets, ladder), WINDOW_KEY, num_sizes)
            .groupBy(*WINDOW_KEY)
            .agg(*aggregates)
        )
    cycles = buckets.withColumn("cycle", floor_time("event_time", ladder.cycle))
    cycles = spread_by_size(cycles, ["symbol", "cycle"], num_sizes)
    return (
        assign_windows(cycles, ladder)
        .groupBy(*WINDOW_KEY, "cycle")
        .agg(*aggregates)
        .drop("cycle")
    )


def merge_increment(
    stored_stats: DataFrame, new_ticks: DataFrame, ladder: WindowSet = STANDARD_WINDOWS
) -> DataFrame:
    """Return the rows to upsert: the windows affected by new ticks, merged with their stored statistics.

    ``action`` says whether a window is ``inserted`` or ``updated``.
    """
    new = moving_stats(new_ticks, ladder).select(
        *WINDOW_KEY, moments.from_stats().alias("new")
    )
    old = stored_stats.select(*WINDOW_KEY, moments.from_stats().alias("old"))
    action = F.when(F.isnull("old"), "inserted").otherwise("updated")
    return (
        new.join(old, list(WINDOW_KEY), "left")
        .withColumn("merged", moments.combine("old", "new"))
        .select(*WINDOW_KEY, *moments.to_stats("merged"), action.alias("action"))
    )


def stats_by_rung(ticks: DataFrame, window_defs: DataFrame) -> DataFrame:
    """Compute statistics for each row of a window definition table that has a positive ``window_seconds``.

    Each distinct window size is computed once, however many definitions share it.
    """
    window_defs = window_defs.filter(F.col("window_seconds") > 0)
    window_sets = [
        WindowSet.of(*(f"{n}s" for n in lengths))
        for lengths in _paginate_window_lengths(window_defs)
    ] or [STANDARD_WINDOWS]
    stats_dfs = (
        moving_stats(ticks, window_set).withColumn(
            "window_seconds", window_set.seconds_of(F.col("window_label"))
        )
        for window_set in window_sets
    )
    return broadcast_if_small(window_defs).join(
        reduce(DataFrame.unionByName, stats_dfs).drop("window_label"), "window_seconds"
    )


def _paginate_window_lengths(window_defs: DataFrame) -> Iterator[list[int]]:
    """Yield the distinct window lengths in pages of bounded size, since each page becomes a literal in a query plan."""
    lengths = window_defs.select("window_seconds").distinct().orderBy("window_seconds")
    page = [0] * LENGTHS_PER_PASS
    while len(page) == LENGTHS_PER_PASS:
        page = [
            row[0]
            for row in lengths.filter(F.col("window_seconds") > page[-1]).take(
                LENGTHS_PER_PASS
            )
        ]
        if page:
            yield page


def sliding_stats(
    ticks: DataFrame,
    ladder: WindowSet = STANDARD_WINDOWS,
    slide_seconds: int | None = None,
) -> DataFrame:
    """Compute ``moving_stats`` over sliding windows, with one of each size ending every ``slide_seconds``.

    The slide interval defaults to ``ladder.grain`` and must divide it.
    """
    window_structs = (
        F.expr(f"struct('{label}' AS window_label, over_{label} AS trailing)")
        for label in ladder.labels
    )
    return (
        sliding_moments(ticks, ladder, slide_seconds or ladder.grain)
        .select("symbol", "window_end", F.inline(F.array(*window_structs)))
        .filter(F.isnotnull("trailing"))
        .select(*WINDOW_KEY, *moments.to_stats("trailing"))
    )


def sliding_moments(ticks: DataFrame, ladder: WindowSet, slide: int) -> DataFrame:
    """Return one row per symbol and ``window_end``, with the moments for each window size in ``over_<label>``.

    A longer window is merged from two adjacent shorter ones, so the cost is logarithmic in the
    number of slide intervals it spans.
    """
    if ladder.grain % slide:
        raise ValueError(
            f"a slide of {slide} seconds does not divide every window length"
        )
    spans = {
        label: seconds // slide for label, seconds in zip(ladder.labels, ladder.lengths)
    }
    rows = _slide_grid(ticks, slide, max(spans.values()))
    block_window = Window.partitionBy("symbol", "block").orderBy("slot")

    computed_spans = [1]
    for span in spans.values():
        while (longest := computed_spans[-1]) < span:
            extra = max(slides for slides in computed_spans if longest + slides <= span)
            computed_spans.append(longest + extra)
            rows = rows.withColumn(
                "earlier", F.lag(f"last_{extra}", longest).over(block_window)
            )
            rows = rows.withColumn(
                f"last_{computed_spans[-1]}",
                moments.combine("earlier", f"last_{longest}"),
            )

    return rows.filter("slot >= block").selectExpr(
        "symbol",
        f"timestamp_seconds((slot + 1) * {slide}) AS window_end",
        *(f"last_{span} AS over_{label}" for label, span in spans.items()),
    )


def _slide_grid(ticks: DataFrame, slide: int, max_span: int) -> DataFrame:
    """Return a row per symbol and ``slot`` less than ``max_span`` slides after a tick, with its moments as ``last_1``.

    Slots are grouped into blocks keyed by their first slot. Each block also includes the ``max_span`` slots before it.
    """
    block_size = REACHES_PER_BLOCK * max_span
    next_slot = F.lead("slot").over(
        Window.partitionBy("symbol", "block").orderBy("slot")
    )
    return (
        cell_stats(ticks, slide)
        .select(
            "symbol",
            F.expr(f"unix_seconds(event_time) DIV {slide} AS slot"),
            moments.from_stats().alias("cell"),
        )
        .selectExpr(
            "*",
            f"explode(sequence(slot - pmod(slot, {block_size}), slot + {max_span - 1}, {block_size})) AS block",
        )
        .withColumn(
            "until",
            F.least(next_slot, F.col("slot") + max_span, F.col("block") + block_size),
        )
        .selectExpr(
            "symbol",
            "block",
            "cell",
            "posexplode(sequence(slot, until - 1)) AS (age, slot)",
        )
        .selectExpr("symbol", "block", "slot", "if(age = 0, cell, NULL) AS last_1")
    )
