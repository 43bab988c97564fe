"""Alert when a symbol's z-score breaches a threshold, and suppress repeat alerts while the breach continues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import is_finite
from tickloom.functions.times import MICROS_PER_SECOND, micros_between
from tickloom.ladder import STANDARD_WINDOWS, WindowSet
from tickloom.plans.trailing import assign_overlapping_blocks


def find_breaches(
    messages_df: DataFrame,
    threshold: float = 3.0,
    windows: WindowSet = STANDARD_WINDOWS,
) -> DataFrame:
    """Return each symbol, event time and window in the decoded messages where ``abs(zscore_price) >= threshold``."""

    def is_breach(entry: Column) -> Column:
        return (
            windows.has(entry["window"])
            & is_finite(entry.zscore_price)
            & (F.abs(entry.zscore_price) >= threshold)
        )

    breaches_df = messages_df.select(
        "symbol", "event_time", F.inline(F.filter("z_scores", is_breach))
    )
    return merge_breaches(breaches_df.withColumn("peak", F.abs("zscore_price")))


def merge_breaches(breached: DataFrame) -> DataFrame:
    """Deduplicate ``find_breaches`` rows by symbol, event time and window, keeping the highest ``peak``."""
    return breached.groupBy("symbol", "event_time", "window").agg(
        F.max("peak").alias("peak")
    )


def debounce_breaches(breached: DataFrame, quiet_seconds: int = 300) -> DataFrame:
    """Return the ``find_breaches`` events with no breach for the same symbol in the preceding ``quiet_seconds``.

    Within a time block of ``quiet_seconds``, only the first breach can qualify, and only the last breach
    of the previous block can suppress it. This allows an aggregation instead of a per-symbol sort.
    """
    events_df = breached.groupBy("symbol", "event_time").agg(
        F.count("*").cast("int").alias("window_count"),
        F.max("peak").alias("peak_abs_zscore"),
    )
    first_breach = F.min(
        F.when(
            ~F.col("is_guest"),
            F.struct("event_time", "window_count", "peak_abs_zscore"),
        )
    )
    previous_breach_time = F.max(F.when(F.col("is_guest"), F.col("event_time")))
    quiet_period_elapsed = F.isnull("before") | (
        micros_between("before", "first.event_time") > quiet_seconds * MICROS_PER_SECOND
    )
    return (
        assign_overlapping_blocks(events_df, "event_time", quiet_seconds)
        .groupBy("symbol", "block")
        .agg(first_breach.alias("first"), previous_breach_time.alias("before"))
        .filter(F.isnotnull("first") & quiet_period_elapsed)
        .select("symbol", "first.*")
    )
