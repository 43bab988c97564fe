"""Column expressions for arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sorted_median(values: Column) -> Column:
    """Return the median of a sorted array, averaging the two middle elements if its length is even."""
    size = F.size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) + F.get(values, F.shiftright(size, 1))
    ) / 2


def last_elements(values: Column, count: int) -> Column:
    """Return the last ``count`` elements, or the whole array if it is shorter."""
    return F.reverse(F.slice(F.reverse(values), 1, count))
