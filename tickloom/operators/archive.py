"""Downsample expired ticks and compute reference prices from multiple feeds."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.arrays import sorted_median
from tickloom.functions.moments import merge_stats
from tickloom.operators.moving import group_by_cell
from tickloom.operators.ticks import positive_ticks, usable_ticks


def to_raw_tier(df: DataFrame) -> DataFrame:
    """Deduplicate archived rows by ``tick_id`` and add the ``raw`` tier columns used by ``downsample_expired``."""
    raw_tier_cols = {
        "tier": F.lit("raw"),
        "tick_count": F.lit(1).cast("bigint"),
        "std_price": F.lit(None).cast("double"),
    }
    return df.dropDuplicates(["tick_id"]).withColumns(raw_tier_cols)


def downsample_expired(
    archive: DataFrame, cutoff: datetime, window_seconds: int = 30
) -> DataFrame:
    """Replace archived rows older than the cutoff with one ``summary`` row per symbol and window.

    A summary holds the minimum tick id, latest arrival time, ``tick_count``, mean ``price`` and ``std_price``, so it
    can be rolled up into longer windows and merged with ticks that expire later. Expired rows that are unusable are
    dropped. Rows without an event time expire by arrival time.
    """
    is_expired = (F.coalesce("event_time", "arrived_at") < cutoff).eqNullSafe(True)
    expired = usable_ticks(archive.filter(is_expired)).withColumnRenamed(
        "price", "avg_price"
    )
    summaries = group_by_cell(expired, window_seconds).agg(
        F.min("tick_id").alias("tick_id"),
        F.max("arrived_at").alias("arrived_at"),
        *merge_stats(),
    )
    summaries = summaries.withColumnRenamed("avg_price", "price").withColumn(
        "tier", F.lit("summary")
    )
    return archive.filter(~is_expired).unionByName(summaries)


def reference_prices(**feeds: DataFrame) -> DataFrame:
    """Return each feed's last positive price (``<feed>_price``) and their median (``price``) per symbol and second.

    The median is robust to an outage or bad prices in one feed, and ``relative_spread`` measures disagreement between
    feeds. All feeds are unioned and aggregated once to avoid joins.
    """
    quotes = (
        positive_ticks(ticks).select(
            "symbol", "event_time", "tick_id", "price", F.lit(name).alias("feed")
        )
        for name, ticks in feeds.items()
    )
    latest_exprs = {
        f"{name}_price": f"max(if(feed = '{name}', struct(event_time, tick_id, price), NULL))"
        for name in feeds
    }
    by_second = group_by_cell(reduce(DataFrame.union, quotes), 1)
    return (
        by_second.agg(
            *(F.expr(f"{expr}.price AS {name}") for name, expr in latest_exprs.items())
        )
        .withColumn("quotes", F.sort_array(F.array_compact(F.array(*latest_exprs))))
        .withColumns(
            {"feed_count": F.size("quotes"), "price": sorted_median(F.col("quotes"))}
        )
        .withColumn(
            "relative_spread",
            (F.array_max("quotes") - F.array_min("quotes")) / F.col("price"),
        )
        .withColumnRenamed("event_time", "second_start")
        .drop("quotes")
    )
