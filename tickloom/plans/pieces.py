"""Ordered scans over series of any length.

A window partitioned by symbol sends a hot symbol's entire history to one task. To avoid this skew, each series is
split into contiguous ranges, called pieces, that are scanned in parallel. State needed from earlier pieces,
such as their last row or maximum, is computed from one summary row per piece and joined back.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.arrays import last_elements
from tickloom.functions.times import floor_time
from tickloom.plans.cuts import (
    AMONG,
    BEFORE,
    LiteralBoundaries,
    SortPosition,
    TableBoundaries,
    choose_boundaries,
)
from tickloom.plans.lookup import broadcast_if_small
from tickloom.plans.sampling import rows_per_piece, take_sample
from tickloom.plans.scratch import cached

# Larger samples are not collected to the driver; their boundaries are computed in Spark instead.
MAX_FETCHED_SAMPLES = 1 << 19
# With more pieces than this, a task processes several pieces sequentially.
MAX_TASKS = 1 << 15


class Pieces(ABC):
    """A partitioning of the series identified by ``keys`` into contiguous pieces, ordered by ``order``.

    ``label`` adds the ``piece`` column, which the scan methods require.
    Key and order columns must not be null.
    """

    def __init__(self, keys: Sequence[str], order: Sequence[str]):
        self.keys = list(keys)
        self.order = list(order)
        self.group = [*keys, "piece"]

    @abstractmethod
    def label(self, df: DataFrame) -> DataFrame:
        """Add the ``piece`` column, which is non-decreasing in sort order within a series."""

    @property
    def is_split(self) -> bool:
        """False if every series is known to fit in a single piece."""
        return True

    def continues(self, reverse: bool = False) -> Column:
        """Return false for rows whose series is known to end (or start, if ``reverse``) in their piece."""
        return F.lit(True)

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition to co-locate the rows of each piece."""
        return df.repartition(*self.group)

    def within(self, reverse: bool = False) -> WindowSpec:
        """Return an ordered window partitioned by series and piece."""
        return Window.partitionBy(*self.group).orderBy(
            *map(F.desc if reverse else F.asc, self.order)
        )

    def series(self) -> WindowSpec:
        """Return a window partitioned by series, for use on summaries with one row per piece."""
        return Window.partitionBy(*self.keys)

    def across(self, reverse: bool = False) -> WindowSpec:
        """Return the ``series`` window ordered by piece."""
        return self.series().orderBy(F.desc("piece") if reverse else F.asc("piece"))

    def attach(self, df: DataFrame, per_piece_df: DataFrame) -> DataFrame:
        """Left-join per-piece results to every row. ``per_piece_df`` covers split series only."""
        return df.join(per_piece_df, self.group, "left")

    def with_neighbour(
        self, df: DataFrame, output_col: str, value: Column, reverse: bool = False
    ) -> DataFrame:
        """Add the non-null ``value`` of the series' previous row (next, if ``reverse``), or null if there is none."""
        windowed_df = self.spread(df).withColumn(
            output_col, F.lag(value).over(self.within(reverse))
        )
        if not self.is_split:
            return windowed_df
        sort_key = (
            F.struct(*self.order) if len(self.order) > 1 else F.col(self.order[0])
        )
        boundary_value = (F.min_by if reverse else F.max_by)(value, sort_key)
        carry_df = self._carried(
            df, boundary_value, F.lag("summary").over(self.across(reverse))
        )
        return (
            self.attach(windowed_df, carry_df)
            .withColumn(output_col, F.coalesce(output_col, "carried"))
            .drop("carried")
        )

    def with_recent(
        self, df: DataFrame, output_col: str, value: Column, count: int
    ) -> DataFrame:
        """Add an array of the non-null ``value`` of up to ``count`` previous rows of the series, oldest first."""
        windowed_df = self.spread(df).withColumn(
            output_col,
            F.collect_list(value).over(self.within().rowsBetween(-count, -1)),
        )
        if not self.is_split:
            return windowed_df
        preceding_values = F.flatten(
            F.collect_list("summary.value").over(self.across().rowsBetween(-count, -1))
        )
        carry_df = (
            self.of_split_series(df)
            .withColumn("from_end", F.row_number().over(self.within(reverse=True)))
            .filter(F.col("from_end") <= count)
            .groupBy(*self.group)
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("from_end", value.alias("value"))),
                    asc=False,
                ).alias("summary")
            )
            .select(
                *self.group, last_elements(preceding_values, count).alias("carried")
            )
        )
        merged_values = F.when(
            F.size(output_col) < count,
            last_elements(F.concat("carried", output_col), count),
        )
        return (
            self.attach(windowed_df, carry_df)
            .withColumn(output_col, F.coalesce(merged_values, output_col))
            .drop("carried")
        )

    def with_running(
        self,
        df: DataFrame,
        output_col: str,
        agg_func: Callable[[Column], Column],
        value: Column,
    ) -> DataFrame:
        """Add the running ``F.max``, ``F.min`` or ``F.sum`` of ``value`` over the series, including the current row."""
        cumulative_window = self.within().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        windowed_df = self.spread(df).withColumn(
            output_col, agg_func(value).over(cumulative_window)
        )
        if not self.is_split:
            return windowed_df
        preceding_agg = agg_func(F.col("summary")).over(
            self.across().rowsBetween(Window.unboundedPreceding, -1)
        )
        windowed_df = self.attach(
            windowed_df, self._carried(df, agg_func(value), preceding_agg)
        )
        return windowed_df.withColumn(
            output_col,
            _PAIRWISE_COMBINERS[agg_func](F.col(output_col), F.col("carried")),
        ).drop("carried")

    def of_split_series(self, df: DataFrame) -> DataFrame:
        """Filter to the series that may span more than one piece."""
        return df.filter(self.continues() | self.continues(reverse=True))

    def _carried(
        self, df: DataFrame, summary_expr: Column, carry_expr: Column
    ) -> DataFrame:
        summaries = (
            self.of_split_series(df)
            .groupBy(*self.group)
            .agg(summary_expr.alias("summary"))
        )
        return summaries.select(*self.group, carry_expr.alias("carried"))


_PAIRWISE_COMBINERS = {
    F.max: F.greatest,
    F.min: F.least,
    F.sum: lambda a, b: F.coalesce(a + b, a, b),
}


class CalendarPieces(Pieces):
    """Fixed-duration pieces for series on a regular time grid, where the duration bounds the row count."""

    def __init__(self, keys: Sequence[str], time: str, seconds: int):
        super().__init__(keys, [time])
        self._seconds = seconds

    def label(self, df: DataFrame) -> DataFrame:
        # The join in ``attach`` implies this filter on the summaries. Applying it here lets both sides share a shuffle.
        not_null_filter = " AND ".join(f"{name} IS NOT NULL" for name in self.group)
        return df.withColumn("piece", floor_time(self.order[0], self._seconds)).filter(
            not_null_filter
        )


class SampledPieces(Pieces):
    """Pieces of roughly equal row count, for raw data that may be skewed towards one key, burst or timestamp.

    The constructor samples ``df``. A task processes one piece at a time: several complete small series, or a range
    of a large one. Rows with the same ``position_col`` value stay together unless they exceed one piece, in which
    case they are split by ``tie_breaker`` into pieces that contain no other position of their series.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        position_col: str,
        tie_breaker: str | None = None,
    ):
        super().__init__(
            keys, [position_col, tie_breaker] if tie_breaker else [position_col]
        )
        self._series = f"xxhash64({', '.join(keys)}) | 1" if keys else "1L"
        dtype = dict(df.dtypes)[position_col]
        self._position = (
            f"unix_micros({position_col})" if dtype == "timestamp" else position_col
        )
        self._tie = tie_breaker or "0"
        self._layout = f"struct<series:bigint,position:{dtype.replace('timestamp', 'bigint')},standing:int,tie:bigint>"

        sort_keys_df = df.select(
            self._place(0, AMONG, self._tie).alias("place")
        ).select("place.*")
        sample_df, samples_per_piece = take_sample(
            sort_keys_df, rows_per_piece(df.sparkSession)
        )
        with cached(sample_df):
            if sample_df.count() > MAX_FETCHED_SAMPLES:
                self._cuts = TableBoundaries(sample_df, samples_per_piece)
                max_duplicates = (
                    sample_df.groupBy(sample_df.columns)
                    .count()
                    .agg(F.max("count"))
                    .first()[0]
                )
            else:
                local_sample = list(
                    map(SortPosition, *sample_df.toArrow().to_pydict().values())
                )
                self._cuts = self._constant_cuts(
                    local_sample,
                    samples_per_piece,
                    df.sparkSession.sparkContext.defaultParallelism,
                )
                max_duplicates = max(Counter(local_sample).values(), default=0)
        self._has_piled_copies = 4 * max_duplicates >= samples_per_piece

    @property
    def count(self) -> int:
        return self._cuts.count + 1

    @property
    def is_split(self) -> bool:
        return self._cuts.split_a_series

    def label(self, df: DataFrame) -> DataFrame:
        return self._cuts.with_count_up_to(
            df, "piece", self._place(0, AMONG, self._tie)
        )

    def label_thinned(self, df: DataFrame) -> DataFrame:
        """Like ``label``, for scans whose results are unaffected by duplicate rows.

        A boundary cannot separate identical rows, so heavily duplicated input is first deduplicated map-side.
        """
        return self.label(df.distinct() if self._has_piled_copies else df)

    def with_first_piece(
        self, df: DataFrame, output_col: str, offset: int = 0
    ) -> DataFrame:
        """Add the first piece that may contain rows of the series at or after the row's position plus ``offset``.

        Timestamp offsets are in microseconds. With no offset, the value differs between two pieces of a series
        if and only if all rows of one come strictly before all rows of the other.
        """
        return self._cuts.with_count_up_to(
            df, output_col, self._place(offset, BEFORE, "0")
        )

    def spread(self, df: DataFrame) -> DataFrame:
        partitioned_df = df.repartitionById(min(self.count, MAX_TASKS), "piece")
        return (
            partitioned_df
            if self.count <= MAX_TASKS
            else partitioned_df.sortWithinPartitions("piece")
        )

    def cuts_closer_than(self, distance: int) -> bool:
        """Return whether any two consecutive boundaries in a series are at most ``distance`` apart."""
        return self._cuts.closer_than(distance)

    def continues(self, reverse: bool = False) -> Column:
        if not self.is_split:
            return F.lit(False)
        return self._cuts.may_split(F.col("piece") - int(reverse), F.expr(self._series))

    def attach(self, df: DataFrame, per_piece_df: DataFrame) -> DataFrame:
        return super().attach(df, broadcast_if_small(per_piece_df))

    def _constant_cuts(
        self, sample: list[SortPosition], samples_per_piece: int, num_cores: int
    ) -> LiteralBoundaries:
        samples_per_core = len(sample) / num_cores
        # Shrink pieces to use all cores, but not below a quarter of the target size: splitting costs extra passes.
        samples_per_piece = math.ceil(
            min(samples_per_piece, max(samples_per_core, samples_per_piece / 4))
        )
        return LiteralBoundaries(
            choose_boundaries(
                sample, samples_per_piece, min(samples_per_piece, samples_per_core)
            ),
            self._layout,
        )

    def _place(self, offset: int, side: int, tie_breaker: str) -> Column:
        position = f"{self._position} + {offset}" if offset else self._position
        return F.expr(
            f"CAST(struct({self._series}, {position}, {side}, {tie_breaker}) AS {self._layout})"
        )
