"""Mergeable price moments, represented as ``struct<n, mean, m2>``.

``m2`` is the sum of squared deviations from the mean, and a null struct represents the empty set.
Prices are large and their variance is tiny, so naive sums of squares would suffer catastrophic
cancellation. All merges use differences between means instead, which preserves precision and gives
exactly 0 for constant prices.

Columns are passed by name.
"""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def from_price(price_col: str) -> Column:
    return F.expr(f"struct(1L AS n, {price_col} AS mean, 0D AS m2)")


def from_stats() -> Column:
    """Build a moments struct from a row's ``tick_count``, ``avg_price`` and ``std_price``."""
    return F.expr(
        "struct(tick_count AS n, avg_price AS mean, nvl(std_price * std_price, 0) * (tick_count - 1) AS m2)"
    )


def to_stats(moments_col: str) -> list[Column]:
    """Convert a moments struct to ``tick_count``, ``avg_price`` and ``std_price`` columns."""
    return [
        F.expr(f"nvl({moments_col}.n, 0) AS tick_count"),
        F.expr(f"{moments_col}.mean AS avg_price"),
        F.expr(f"sqrt(try_divide({moments_col}.m2, {moments_col}.n - 1)) AS std_price"),
    ]


def combine(a: str, b: str) -> Column:
    """Merge two moments structs using the parallel variance algorithm (Chan, Golub and LeVeque, 1979)."""
    delta = f"({b}.mean - {a}.mean)"
    weight = f"({b}.n / ({a}.n + {b}.n))"
    return F.expr(f"""
        CASE WHEN {a} IS NULL THEN {b} WHEN {b} IS NULL THEN {a} ELSE struct(
            {a}.n + {b}.n AS n,
            {a}.mean + {delta} * {weight} AS mean,
            {a}.m2 + {b}.m2 + {delta} * {delta} * {a}.n * {weight} AS m2)
        END""")


def merge_stats() -> list[Column]:
    """Return aggregates that merge the ``tick_count``, ``avg_price`` and ``std_price`` of disjoint groups.

    The between-group sum of squares is ``sum(n * (mean - overall_mean) ** 2)``. It equals the co-moment of
    ``n * mean`` and ``mean``, minus ``overall_mean`` times the co-moment of ``n`` and ``mean``. Spark updates
    co-moments from running means, so this is a numerically stable single-pass aggregate that needs no sort.
    """
    min_mean = "min(avg_price)"
    overall_mean = f"if({min_mean} < max(avg_price), sum(tick_count * avg_price) / sum(tick_count), {min_mean})"
    m2_between = (
        f"if({min_mean} < max(avg_price), count(avg_price), 0) * "
        f"(covar_pop(tick_count * avg_price, avg_price) - {overall_mean} * covar_pop(tick_count, avg_price))"
    )
    m2_within = "sum(nvl(std_price * std_price, 0) * (tick_count - 1))"
    return [
        F.expr("sum(tick_count) AS tick_count"),
        F.expr(f"{overall_mean} AS avg_price"),
        F.expr(
            f"if(sum(tick_count) > 1, sqrt(({m2_within} + greatest({m2_between}, 0)) / (sum(tick_count) - 1)), NULL)"
        ).alias("std_price"),
    ]


def total(moments_col: str, shift_col: str, window_spec: WindowSpec) -> Column:
    """Merge all partial moments in a window frame, centering the sums on ``shift_col``, one of the partial means."""
    delta = f"({moments_col}.mean - {shift_col})"
    aggregates = [
        F.max(shift_col),
        F.expr(f"sum({moments_col}.n)"),
        F.expr(f"sum({moments_col}.n * {delta})"),
        F.expr(f"sum({moments_col}.m2 + {moments_col}.n * {delta} * {delta})"),
    ]
    shift, n, sum_deltas, sum_squares = (
        aggregate.over(window_spec) for aggregate in aggregates
    )
    mean_delta = sum_deltas / n
    m2 = F.greatest(sum_squares - sum_deltas * mean_delta, F.lit(0.0))
    return F.when(
        n > 0,
        F.struct(n.alias("n"), (shift + mean_delta).alias("mean"), m2.alias("m2")),
    )
