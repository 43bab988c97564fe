"""Exact medians and percentiles of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.arrays import sorted_median
from tickloom.plans.pieces import SampledPieces
from tickloom.plans.sampling import split_skewed_groups
from tickloom.plans.scratch import materialize


@dataclass(frozen=True)
class Quantile:
    """A quantile of ``value`` within a group, ignoring nulls.

    With ``percent``, it is the nearest-rank percentile: the smallest value with at least that share of values
    at or below it. Otherwise it is the median, averaging the two middle values when the count is even.
    """

    value: Column
    percent: int | None = None

    def of_sorted(self, values: Column) -> Column:
        """Return the quantile of a sorted array containing all of a group's values."""
        if self.percent is None:
            return sorted_median(values)
        return F.get(
            values,
            (F.ceil(F.size(values).cast("bigint") * self.percent / 100) - 1).cast(
                "int"
            ),
        )

    def by_ranking(
        self,
        df: DataFrame,
        keys: Sequence[str],
        output_col: str,
        weight: Column | None = None,
    ) -> DataFrame:
        """Return each group's keys and quantile, computed by ranking its distinct values in parallel pieces."""
        frequency = F.count("*") if weight is None else F.sum(weight)
        value_counts = (
            df.filter(self.value.isNotNull())
            .groupBy(*keys, self.value.alias("level"))
            .agg(frequency.alias("rows"))
        )
        value_counts = materialize(value_counts)
        pieces = SampledPieces(value_counts, keys, "level")
        value_counts = pieces.label(value_counts)
        totals = (
            value_counts.groupBy(*pieces.group)
            .agg(F.sum("rows").alias("total"))
            .withColumn("total", F.sum("total").over(pieces.series()))
        )
        min_value_sql = "min(level) FILTER (WHERE rank * 100 {} total * {})".format
        quantile_sql = (
            f"({min_value_sql('>=', 50)} + {min_value_sql('>', 50)}) / 2"
            if self.percent is None
            else min_value_sql(">=", self.percent)
        )
        ranked_df = pieces.with_running(
            value_counts, "rank", F.sum, F.col("rows")
        ).join(totals, pieces.group)
        return ranked_df.groupBy(*keys).agg(F.expr(quantile_sql).alias(output_col))


def aggregate_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    **quantiles: Quantile,
) -> DataFrame:
    """Group by the keys and compute the aggregates, then the named quantiles.

    Groups that fit in a task are sorted in memory; skewed groups are ranked in pieces.
    """
    regular_df, skewed_df = split_skewed_groups(materialize(df), keys)
    sorted_arrays = (
        F.sort_array(F.collect_list(quantile.value)).alias(name)
        for name, quantile in quantiles.items()
    )
    result = regular_df.groupBy(*keys).agg(*aggregates, *sorted_arrays)
    result = result.withColumns(
        {name: quantile.of_sorted(F.col(name)) for name, quantile in quantiles.items()}
    )
    if skewed_df is None:
        return result
    skewed_result = skewed_df.groupBy(*keys).agg(*aggregates)
    for name, quantile in quantiles.items():
        skewed_result = skewed_result.join(
            quantile.by_ranking(skewed_df, keys, name), list(keys), "left"
        )
    return result.unionByName(skewed_result)
