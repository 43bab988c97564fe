"""Statistical moments over a trailing time window, at constant cost per row.

Spark recomputes a sliding window frame for every row, which is quadratic for dense data. This module splits
time into blocks of the window length. Each trailing window is then a prefix (``head``) of the current block
plus a suffix (``tail``) of the previous block, both of which are running aggregates. Values are never
subtracted, so an outlier leaves no floating-point error behind once it exits the window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions import moments
from tickloom.functions.numbers import price_stats
from tickloom.functions.times import MICROS_PER_SECOND
from tickloom.plans.pieces import SampledPieces


def assign_overlapping_blocks(
    df: DataFrame, time_col: str, span_seconds: Column | int
) -> DataFrame:
    """Emit each row twice: in its own ``block`` and, flagged ``is_guest``, at the same offset in the next block.

    ``place`` is the sort key within a block. It orders rows by offset, with ``is_guest`` replicas last on ties.
    """
    micros = F.unix_micros(time_col)
    span_micros = F.lit(span_seconds).cast("bigint") * MICROS_PER_SECOND
    offset = F.pmod(micros, span_micros)
    replica_flag = F.col("is_guest").cast("int")
    return df.select(
        "*", F.explode(F.lit([False, True])).alias("is_guest")
    ).withColumns(
        {
            "block": micros - offset + replica_flag * span_micros,
            "place": offset * 2 + replica_flag,
        }
    )


def with_trailing_moments(
    df: DataFrame, block_keys: Sequence[str], row_moments: Column
) -> DataFrame:
    """Add ``trailing``, the aggregate of ``row_moments`` over each row's trailing window, and drop the replicas.

    The window includes its start and excludes the row's own timestamp. ``block_keys`` identifies a block,
    which is scanned by a single task.
    """
    is_replica = F.col("is_guest")
    block_window = Window.partitionBy(*block_keys)
    df = df.withColumns(
        {
            "head": F.when(~is_replica, row_moments),
            "tail": F.when(is_replica, row_moments),
        }
    )
    df = _accumulate(df, "tail", block_window.orderBy(F.desc("place"))).filter(
        ~is_replica
    )
    df = _accumulate(df, "head", block_window.orderBy("place"))
    return df.withColumn("trailing", moments.combine("head", "tail")).drop(
        "head", "tail"
    )


def with_trailing_prices(df: DataFrame, pieces: SampledPieces) -> DataFrame:
    """Apply ``with_trailing_moments`` to ``price``, for blocks of any size that ``pieces`` splits by ``place`` range.

    Rows are deduplicated by ``tick_id``. Duplicates are adjacent in the sort order the first scan already requires.
    """
    is_duplicate = (
        F.lag("tick_id").over(pieces.within(reverse=True)).eqNullSafe(F.col("tick_id"))
    )
    df = (
        pieces.spread(pieces.label_thinned(df))
        .withColumn("is_copy", is_duplicate)
        .filter("NOT is_copy")
        .drop("is_copy")
    )
    trailing_df = with_trailing_moments(df, pieces.group, moments.from_price("price"))
    if not pieces.is_split:
        return trailing_df
    # Run the same scan over per-piece aggregates to get the moments each piece carries over from the others.
    piece_stats = (
        pieces.of_split_series(df)
        .groupBy(*pieces.group, "is_guest")
        .agg(F.min("place").alias("place"), *price_stats())
    )
    carry_df = with_trailing_moments(
        pieces.with_first_piece(piece_stats, "place"), pieces.keys, moments.from_stats()
    )
    trailing_df = pieces.attach(
        trailing_df, carry_df.select(*pieces.group, F.col("trailing").alias("carried"))
    )
    return trailing_df.withColumn(
        "trailing", moments.combine("trailing", "carried")
    ).drop("carried")


def _accumulate(
    df: DataFrame, moments_col: str, ordered_window: WindowSpec
) -> DataFrame:
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = ordered_window.rangeBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn(
            "pivot",
            F.first(f"{moments_col}.mean", ignorenulls=True).over(running_window),
        )
        .withColumn(moments_col, moments.total(moments_col, "pivot", preceding_window))
        .drop("pivot")
    )
