"""Measure mean reversion by regressing forward returns on z-scores."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import add_seconds
from tickloom.ladder import STANDARD_WINDOWS, WindowSet
from tickloom.operators.ticks import positive_ticks
from tickloom.operators.zscore import opening_prices, zscores

BASIS_POINTS = 10_000
# Below this z-score variance, the regression is ill-conditioned.
MIN_SCORE_VARIANCE = 1e-6


def fit_mean_reversion(
    ticks: DataFrame,
    windows: WindowSet = STANDARD_WINDOWS,
    horizon_seconds: int = 30,
    min_pairs: int = 10,
) -> DataFrame:
    """Fit a least-squares regression of forward return (in basis points) on z-score per symbol and window label.

    A negative ``slope`` indicates mean reversion.
    """
    ticks = positive_ticks(ticks)
    forward_prices = opening_prices(
        ticks, math.gcd(windows.grain, horizon_seconds)
    ).select(
        "symbol",
        add_seconds("window_end", -horizon_seconds).alias("window_end"),
        F.col("price").alias("later_price"),
    )
    return (
        zscores(ticks, windows)
        .filter(F.isnotnull("zscore_price"))
        .join(forward_prices, ["symbol", "window_end"])
        .selectExpr(
            "symbol",
            "window_label",
            "zscore_price AS x",
            f"{BASIS_POINTS} * (later_price / price - 1) AS y",
        )
        .groupBy("symbol", "window_label")
        .agg(
            F.count("*").alias("pair_count"),
            F.regr_slope("y", "x").alias("slope"),
            F.regr_intercept("y", "x").alias("intercept"),
            F.expr(
                "sqrt(greatest(0, var_pop(y) - regr_slope(y, x) * covar_pop(y, x)))"
            ).alias("rmse"),
            F.var_samp("x").alias("score_variance"),
        )
        .filter(
            (F.col("pair_count") >= min_pairs)
            & (F.col("score_variance") > MIN_SCORE_VARIANCE)
        )
        .drop("score_variance")
    )
