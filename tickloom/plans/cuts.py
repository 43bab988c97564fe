"""Compute range partition boundaries for series and assign rows to partitions.

All series share one sort order, and a row's partition index is the number of boundaries at or before its sort
position. Unlike those of ``repartitionByRange``, these boundaries are fixed, so they are consistent across scans,
retries and both sides of a join. Up to a few thousand are embedded in the plan as literals; larger sets are stored
in a table that the rows are joined to.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.plans.lookup import broadcast_if_small
from tickloom.plans.scratch import evaluate_once, stored

# Sort order of a boundary relative to rows at the same position. Data rows always use AMONG.
BEFORE, AMONG, AFTER = -1, 0, 1

# Number of partition index bits resolved by each join with a boundary table.
BITS_PER_JOIN = 8

# monotonically_increasing_id() stores the Spark partition ID in the high bits and the row offset in the low bits.
_PARTITION = "shiftright(row, 33)"
_ROW_IN_PARTITION = "row % shiftleft(1L, 33)"


class SortPosition(NamedTuple):
    """Sort key of a row or a partition boundary.

    A row's ``series`` is an odd-valued hash of its keys, so a boundary with an even value falls between two series.
    Hash collisions are harmless: the colliding series are split at the same positions.
    """

    series: int
    position: float
    standing: int
    tie: int


def choose_boundaries(
    sample: list[SortPosition], samples_per_partition: int, samples_per_bin: float
) -> list[SortPosition]:
    """Choose sorted partition boundaries from a sample of rows.

    Large series are split every ``samples_per_partition`` sampled rows, and small series are packed into bins of
    about ``samples_per_bin``. Rows at the same position are split only if they exceed one partition, in which case
    boundaries are also added before and after them.
    """
    boundaries, bin_size = set(), 0
    for series, series_keys in groupby(sorted(sample), key=attrgetter("series")):
        series_keys = list(series_keys)
        if bin_size and bin_size + len(series_keys) / 2 > samples_per_bin:
            boundaries.add(series_keys[0]._replace(series=series - 1))
            bin_size = 0
        bin_size += len(series_keys)
        position_counts = Counter(sort_key.position for sort_key in series_keys)
        for index in range(
            samples_per_partition, len(series_keys), samples_per_partition
        ):
            sort_key, bin_size = series_keys[index], len(series_keys) - index
            boundaries.add(sort_key._replace(standing=BEFORE, tie=0))
            if position_counts[sort_key.position] > samples_per_partition:
                boundaries.update([sort_key, sort_key._replace(standing=AFTER, tie=0)])
    return sorted(boundaries)


@dataclass(frozen=True)
class LiteralBoundaries:
    """Sorted boundaries (``places``), embedded in query plans as struct literals of the DDL type ``layout``."""

    places: list[SortPosition]
    layout: str

    @property
    def count(self) -> int:
        return len(self.places)

    @cached_property
    def split_a_series(self) -> bool:
        return any(boundary.series % 2 for boundary in self.places)

    def may_split(self, index: Column, series: Column) -> Column:
        """Return a column that is false if the boundary at ``index`` is known not to fall within ``series``."""
        return F.get(self._constant(self.places)["series"], index).eqNullSafe(series)

    def closer_than(self, distance: int) -> bool:
        """Return whether any two consecutive boundaries in the same series are at most ``distance`` apart."""
        return any(
            a.series == b.series and b.position - a.position <= distance
            for a, b in pairwise(self.places)
        )

    def with_count_up_to(
        self, df: DataFrame, output_col: str, sort_key: Column
    ) -> DataFrame:
        """Add ``output_col`` with the number of boundaries at or before ``sort_key``."""

        def get_midpoint(bit: int) -> Column:
            return F.get(
                self._constant(self.places[(1 << bit) - 1 :: 2 << bit]),
                F.col(output_col),
            )

        result_df = _bisect(
            df.withColumns({"sought": sort_key, output_col: F.lit(0)}),
            output_col,
            self.count.bit_length(),
            get_midpoint,
        )
        return evaluate_once(result_df.drop("sought"), output_col)

    def _constant(self, boundaries: list[SortPosition]) -> Column:
        """Build the boundary array from one JSON literal, so it is a single plan node regardless of length."""
        return F.from_json(
            F.lit(json.dumps([boundary._asdict() for boundary in boundaries])),
            f"array<{self.layout}>",
        )


class TableBoundaries:
    """Like ``LiteralBoundaries``, but computed in Spark from sampled sort keys to support any number of boundaries."""

    def __init__(self, sample_df: DataFrame, samples_per_partition: int):
        sorted_df = sample_df.orderBy(*SortPosition._fields).withColumn(
            "row", F.monotonically_increasing_id()
        )
        candidates_df = sorted_df.filter(
            F.expr(_ROW_IN_PARTITION) % samples_per_partition == 0
        )
        before_expr, after_expr = (
            f"struct(series, position, {side} AS standing, 0L AS tie)"
            for side in (BEFORE, AFTER)
        )
        boundaries_expr = f"if(count > {samples_per_partition}, array({before_expr}, struct({', '.join(SortPosition._fields)}), {after_expr}), array({before_expr}))"
        counts_df = candidates_df.join(
            sample_df.groupBy("series", "position").count(), ["series", "position"]
        )
        self._table = _number_boundaries(
            stored(
                counts_df.selectExpr(f"explode({boundaries_expr}) AS cut").distinct()
            )
        )
        self.count = self._table.count()
        self.split_a_series = self.count > 0
        self._levels = [
            self._level(shift)
            for shift in reversed(range(0, self.count.bit_length(), BITS_PER_JOIN))
        ]

    def may_split(self, index: Column, series: Column) -> Column:
        return F.lit(True)

    def closer_than(self, distance: int) -> bool:
        pairs_df = self._table.join(
            self._table.selectExpr("number + 1 AS number", "cut AS previous"), "number"
        )
        is_close = f"cut.series = previous.series AND cut.position - previous.position <= {distance}"
        return not pairs_df.filter(is_close).isEmpty()

    def with_count_up_to(
        self, df: DataFrame, output_col: str, sort_key: Column
    ) -> DataFrame:
        def get_midpoint(bit: int) -> Column:
            return F.expr(
                f"get(cuts, shiftleft(2 * {output_col} + 1, {bit}) % {1 << BITS_PER_JOIN} - 1)"
            )

        result_df = df.withColumns({"sought": sort_key, output_col: F.lit(0)})
        for level_df in self._levels:
            joined_df = result_df.join(
                level_df, F.col(output_col) == F.col("stretch"), "left"
            )
            result_df = _bisect(
                joined_df, output_col, BITS_PER_JOIN, get_midpoint
            ).drop("stretch", "cuts")
        return evaluate_once(result_df.drop("sought"), output_col)

    def _level(self, shift: int) -> DataFrame:
        """Return the boundaries that divide each range (``stretch``) into subranges of ``2 ** shift`` partitions."""
        boundary_number = F.col("number")
        range_id = F.shiftright("number", shift + BITS_PER_JOIN).alias("stretch")
        boundaries_df = self._table.filter(
            (boundary_number % (1 << shift) == 0)
            & (boundary_number % (1 << (shift + BITS_PER_JOIN)) != 0)
        )
        return broadcast_if_small(
            boundaries_df.groupBy(range_id).agg(
                F.sort_array(F.collect_list("cut")).alias("cuts")
            )
        )


def _number_boundaries(boundaries_df: DataFrame) -> DataFrame:
    """Assign each boundary (``cut``) a 1-based ``number`` in sort order.

    Only the per-partition row counts are shuffled to a single task.
    """
    sorted_df = stored(
        boundaries_df.orderBy("cut").withColumn("row", F.monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("part", F.expr(_PARTITION))
    offset = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    offsets_df = (
        sorted_df.groupBy("part").count().select("part", offset.alias("earlier"))
    )
    return stored(
        sorted_df.join(offsets_df, "part").selectExpr(
            "cut", f"earlier + {_ROW_IN_PARTITION} + 1 AS number"
        )
    )


def _bisect(
    df: DataFrame, output_col: str, bits: int, get_midpoint: Callable[[int], Column]
) -> DataFrame:
    """Binary search for the ``sought`` column's value, appending one bit to ``output_col`` per step.

    Each step is a separate projection so that it runs as generated code.
    """
    for bit in reversed(range(bits)):
        df = df.withColumn(
            output_col,
            F.col(output_col) * 2
            + F.when(get_midpoint(bit) <= F.col("sought"), 1).otherwise(0),
        )
    return df
