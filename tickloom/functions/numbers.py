"""Column expressions for validating, parsing and aggregating prices."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite.

    Uses a range check to allow Parquet predicate pushdown. NaN fails it because Spark sorts NaN above infinity.
    """
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def parse_decimal(text_col: str) -> Column:
    """Parse a decimal string as a double. Other input gives null, even ``1f`` or ``0x1p3``, which a cast accepts."""
    return F.when(F.col(text_col).rlike(_DECIMAL_PATTERN), F.col(text_col)).try_cast(
        "double"
    )


def normalize_negative_zero(value: Column) -> Column:
    """Convert -0.0 to 0.0, for use where doubles are compared bitwise."""
    return value + 0.0


def standard_score(
    value: Column | str, center: Column | str, scale: Column | str
) -> Column:
    """Return ``(value - center) / scale``, or null if any input is null or ``scale`` is 0."""
    return F.try_divide(F.try_subtract(value, center), scale)


def price_stats(price: Column | str = "price") -> list[Column]:
    """Return the ``tick_count``, ``avg_price`` and ``std_price`` (sample stddev; null for one tick) aggregates.

    Constant prices give exactly that price as the mean and a stddev of exactly 0. Otherwise, floating-point
    error could produce a stddev such as 1e-12 and a huge z-score where it should be null.
    """
    count, min_price = F.count(price), F.min(price)
    has_variance = min_price < F.max(price)
    return [
        count.alias("tick_count"),
        F.when(has_variance, F.avg(price)).otherwise(min_price).alias("avg_price"),
        F.when(has_variance, F.stddev_samp(price))
        .when(count > 1, 0.0)
        .alias("std_price"),
    ]
