"""Window statistics that are robust to outlier prices.

They need all of a window's prices, not a summary. Windows that sampling shows to fit in a task are
computed in memory; skewed windows use an exact distributed method that never collects a window into one task.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tickloom.functions import moments
from tickloom.functions.arrays import sorted_median
from tickloom.functions.numbers import standard_score
from tickloom.functions.times import window_end
from tickloom.ladder import STANDARD_WINDOWS, WindowSet
from tickloom.operators.moving import (
    STATS_COLUMNS,
    group_by_cell,
    assign_windows,
    roll_up,
)
from tickloom.operators.zscore import opening_prices
from tickloom.plans.lookup import broadcast_if_small
from tickloom.plans.quantiles import Quantile
from tickloom.plans.sampling import split_skewed_groups
from tickloom.plans.scratch import materialize
from tickloom.schemas import WINDOW_KEY

# Scales the median absolute deviation (MAD) to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826

_CLIP_KEY = ["symbol", "window_end"]
_CLIPPED_STATS_TYPE = pa.struct(
    {
        "rounds": pa.int32(),
        "kept_count": pa.int64(),
        "removed_count": pa.int64(),
        "avg_price": pa.float64(),
        "std_price": pa.float64(),
    }
)


def robust_zscores(ticks: DataFrame, ladder: WindowSet = STANDARD_WINDOWS) -> DataFrame:
    """Compute robust z-scores for the second after each window, using the window's exact median and MAD."""
    non_skewed, skewed = split_skewed_groups(assign_windows(ticks, ladder), WINDOW_KEY)
    if skewed is None:
        # Collect prices once per time bucket so that they are exploded per window size only after the shuffle.
        buckets = group_by_cell(ticks, ladder.grain).agg(
            F.collect_list("price").alias("prices")
        )
        stats = _centres_in_memory(
            roll_up(
                buckets, ladder, F.flatten(F.collect_list("prices")).alias("prices")
            )
        )
    else:
        window_prices = non_skewed.groupBy(*WINDOW_KEY).agg(
            F.collect_list("price").alias("prices")
        )
        stats = _centres_in_memory(window_prices).unionByName(
            _centres_by_ranking(skewed)
        )
    score = standard_score("price", "median_price", F.col("mad_price") * MAD_TO_SIGMA)
    return stats.join(
        opening_prices(ticks, ladder.grain), ["symbol", "window_end"]
    ).select(
        *WINDOW_KEY, "price", "median_price", "mad_price", score.alias("robust_zscore")
    )


def _centres_in_memory(windows: DataFrame) -> DataFrame:
    """Compute each window's median and MAD from its ``prices`` array."""
    abs_deviations = F.transform(
        "prices", lambda price: F.abs(price - F.col("median_price"))
    )
    return (
        windows.withColumn("prices", F.sort_array("prices"))
        .withColumn("median_price", sorted_median(F.col("prices")))
        .withColumn("distances", F.sort_array(abs_deviations))
        .select(
            *WINDOW_KEY,
            "median_price",
            sorted_median(F.col("distances")).alias("mad_price"),
        )
    )


def _centres_by_ranking(prices: DataFrame) -> DataFrame:
    price_counts = materialize(prices.groupBy(*WINDOW_KEY, "price").count())
    weight = F.col("count")
    medians = Quantile(F.col("price")).by_ranking(
        price_counts, WINDOW_KEY, "median_price", weight
    )
    with_medians = price_counts.join(broadcast_if_small(medians), list(WINDOW_KEY))
    mad = Quantile(F.expr("abs(price - median_price)"))
    return mad.by_ranking(
        with_medians, [*WINDOW_KEY, "median_price"], "mad_price", weight
    )


def sigma_clipped_stats(
    ticks: DataFrame, window_seconds: int = 900, sigmas: float = 3.0
) -> DataFrame:
    """Compute statistics per symbol and window after iteratively removing prices beyond ``sigmas`` until convergence.

    Z-scores are rounded to 6 decimals, half to even, so that a price exactly at the threshold is retained.
    ``rounds`` counts the iterations that removed at least one price.
    """
    if sigmas < 1:
        raise ValueError(
            "a limit below one standard deviation could remove all prices of a window"
        )
    prices = ticks.select(
        "symbol", window_end("event_time", window_seconds).alias("window_end"), "price"
    )
    non_skewed, skewed = split_skewed_groups(prices, _CLIP_KEY)
    clipped = _clip_in_memory(non_skewed, sigmas)
    return (
        clipped
        if skewed is None
        else clipped.unionByName(_clip_iteratively(skewed, sigmas))
    )


def _clip_in_memory(prices: DataFrame, sigmas: float) -> DataFrame:
    @F.arrow_udf(from_arrow_type(_CLIPPED_STATS_TYPE))
    def clip(windows: pa.Array) -> pa.Array:
        return pa.array(
            [_clip(window.values.to_numpy(), sigmas) for window in windows],
            _CLIPPED_STATS_TYPE,
        )

    windows = prices.groupBy(*_CLIP_KEY).agg(F.collect_list("price").alias("prices"))
    return windows.withColumn("clipped", clip("prices")).select(*_CLIP_KEY, "clipped.*")


def _clip(prices: np.ndarray, sigmas: float) -> tuple:
    """Sigma-clip one window's prices and return the fields of ``_CLIPPED_STATS_TYPE``."""
    inliers, rounds = prices, 0
    while inliers.min() < inliers.max():
        mean, std = inliers.mean(), inliers.std(ddof=1)
        is_inlier = np.round(np.abs(inliers - mean) / std, 6) <= sigmas
        if is_inlier.all():
            return rounds, len(inliers), len(prices) - len(inliers), mean, std
        inliers, rounds = inliers[is_inlier], rounds + 1
    return (
        rounds,
        len(inliers),
        len(prices) - len(inliers),
        inliers[0],
        0.0 if len(inliers) > 1 else None,
    )


def _clip_iteratively(prices: DataFrame, sigmas: float) -> DataFrame:
    """Sigma-clip all windows together, on their distinct prices. A window converges once no price is removed."""
    price_counts = materialize(prices.groupBy(*_CLIP_KEY, "price").count())
    totals = price_counts.groupBy(*_CLIP_KEY).agg(F.sum("count").alias("total"))
    is_outlier = F.expr(
        f"nvl(rint(abs(try_divide(price - avg_price, std_price)) * 1e6) / 1e6 > {sigmas}, false)"
    )
    converged = []
    while not converged or not price_counts.isEmpty():
        stats = materialize(
            price_counts.selectExpr(
                "*", "count AS tick_count", "price AS avg_price", "0D AS std_price"
            )
            .groupBy(*_CLIP_KEY)
            .agg(
                *moments.merge_stats(),
                F.min("price").alias("low"),
                F.max("price").alias("high"),
            )
            .withColumn(
                "price", F.expr("if(high - avg_price > avg_price - low, high, low)")
            )
            .select(*_CLIP_KEY, *STATS_COLUMNS, is_outlier.alias("goes_on"))
        )
        converged.append(
            stats.where("NOT goes_on").withColumn("rounds", F.lit(len(converged)))
        )
        remaining = price_counts.join(
            broadcast_if_small(stats.where("goes_on")), _CLIP_KEY
        ).where(~is_outlier)
        price_counts = materialize(remaining.select(*price_counts.columns))
    return (
        reduce(DataFrame.unionByName, converged)
        .join(totals, _CLIP_KEY)
        .withColumns(
            {
                "kept_count": F.col("tick_count"),
                "removed_count": F.expr("total - tick_count"),
            }
        )
        .select(*_CLIP_KEY, *(field.name for field in _CLIPPED_STATS_TYPE))
    )
