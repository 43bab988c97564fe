"""Forecast and cluster relative volatility."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.arrays import last_elements, sorted_median
from tickloom.functions.times import DAY, add_seconds
from tickloom.models.linear import dot_product
from tickloom.operators.moving import cell_stats
from tickloom.operators.ticks import positive_ticks
from tickloom.plans.pieces import CalendarPieces
from tickloom.plans.scratch import materialize

# Lookback lengths, in windows, for a symbol's long-run median and for the short-run medians used as features.
BASELINE_WINDOWS = 36
RECENT_WINDOWS = (1, 3, 12)


def window_volatility(ticks: DataFrame, window_seconds: int) -> DataFrame:
    """Compute ``log_volatility``, the log coefficient of variation, for each window in which the price changed."""
    return (
        cell_stats(positive_ticks(ticks), window_seconds)
        .filter("std_price > 0")
        .select(
            "symbol",
            add_seconds("event_time", window_seconds).alias("window_end"),
            F.expr("ln(std_price / avg_price) AS log_volatility"),
            "tick_count",
        )
    )


def forecast_volatility(
    ticks: DataFrame, train_before: datetime, window_seconds: int = 300
) -> DataFrame:
    """Compute a ``forecast`` for each window starting at or after ``train_before``, using only earlier windows.

    ``baseline`` is the value of the immediately preceding window; windows without one are dropped. Volatility
    reverts to a symbol's long-run median, so a ridge regression estimates how much of a recent deviation from
    that median persists. Deviations are clipped because a single bad tick can multiply a window's volatility.
    """
    partitioner = CalendarPieces(["symbol"], "window_end", DAY)
    windows = partitioner.label(materialize(window_volatility(ticks, window_seconds)))
    history = F.col("recent.log_volatility")
    window_start = add_seconds("window_end", -window_seconds)
    recent_medians = (
        sorted_median(F.sort_array(last_elements(history, lookback)))
        for lookback in RECENT_WINDOWS
    )
    samples = materialize(
        partitioner.with_recent(
            windows,
            "recent",
            F.struct("window_end", "log_volatility"),
            BASELINE_WINDOWS,
        )
        .withColumn("previous", F.try_element_at("recent", F.lit(-1)))
        .filter(F.col("previous.window_end") == window_start)
        .withColumn("usual", sorted_median(F.sort_array(history)))
        .select(
            "symbol",
            "window_end",
            "log_volatility",
            F.col("previous.log_volatility").alias("baseline"),
            "usual",
            F.array(*map(_clipped_deviation, recent_medians)).alias("features"),
        )
    )

    training = samples.filter(F.col("window_end") <= train_before).select(
        _clipped_deviation(F.col("log_volatility")).alias("label"),
        array_to_vector("features").alias("features"),
    )
    forecast = F.col("usual")
    if training.agg(F.min("label") < F.max("label")).first()[0]:
        model = LinearRegression(regParam=0.1, solver="normal", fitIntercept=False).fit(
            training
        )
        forecast += dot_product("features", model.coefficients)
    return samples.filter(window_start >= train_before).select(
        "symbol", "window_end", "log_volatility", "baseline", forecast.alias("forecast")
    )


def _clipped_deviation(level: Column) -> Column:
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), level - F.col("usual")))


def volatility_regimes(
    ticks: DataFrame, num_regimes: int = 4, window_seconds: int = 300, seed: int = 1
) -> DataFrame:
    """Assign each window a k-means ``regime`` by volatility and tick count, numbered by ascending mean volatility."""
    windows = materialize(window_volatility(ticks, window_seconds))
    features = [F.col("log_volatility"), F.ln("tick_count")]
    stats = windows.agg(
        *(
            F.array(F.avg(c), F.when(F.min(c) < F.max(c), F.stddev_pop(c)))
            for c in features
        )
    ).first()
    if not any(std for _, std in stats):
        return windows.withColumn("regime", F.lit(0))

    standardised = (
        (feature - mean) / std if std else F.lit(0.0)
        for feature, (mean, std) in zip(features, stats)
    )
    samples = windows.withColumn("features", array_to_vector(F.array(*standardised)))
    clustered = (
        KMeans(k=num_regimes, seed=seed, maxIter=100, tol=1e-3)
        .fit(samples)
        .transform(samples)
    )
    ranked_clusters = (
        clustered.groupBy("prediction")
        .agg(F.avg("log_volatility").alias("level"))
        .orderBy("level")
    )
    cluster_order = F.lit([row.prediction for row in ranked_clusters.take(num_regimes)])
    regime = F.array_position(cluster_order, F.col("prediction")) - 1
    return clustered.select(*windows.columns, regime.cast("int").alias("regime"))
