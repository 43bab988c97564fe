"""Apply a fitted linear model as a native SQL expression, so scoring stays in whole-stage codegen."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot_product(features_col: str, coefficients: Iterable[float]) -> Column:
    """Return the dot product of the array column ``features_col`` and the coefficients."""
    return F.expr(
        " + ".join(
            f"{features_col}[{i}] * {float(weight)!r}D"
            for i, weight in enumerate(coefficients)
        )
    )
