"""Join a stream of ticks to a stream of published statistics on symbol and second.

Spark's stream-stream join sends all rows for a key to one task, which risks skew because a message may be resent
any number of times. Instead, ``gatherings.matched_seconds`` buffers both streams and emits each second's price
and messages together. The functions below then match them with a salted join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.zscore import score_entries
from tickloom.plans.lookup import salted_join

_JOIN_KEY = ["timestamp", "symbol"]


def priced_stats(prices_and_stats: DataFrame) -> DataFrame:
    """Inner join the ``matched_seconds`` messages to the ``price`` for the same symbol and second."""
    return _join_prices(prices_and_stats, "inner").select(
        "message_id", *_JOIN_KEY, "price", "stats"
    )


def unscored_stats(prices_and_stats: DataFrame) -> DataFrame:
    """Return the unmatched messages that ``priced_stats`` drops, with their entry counts."""
    return _join_prices(prices_and_stats, "left_anti").selectExpr(
        "message_id",
        "symbol",
        "timestamp AS window_end",
        "nvl(array_size(array_compact(stats)), 0) AS entry_count",
    )


def packed_zscores(prices_and_stats: DataFrame) -> DataFrame:
    """Compute ``timestamp, symbol, z_scores`` from ``matched_seconds`` rows, with one score per message entry.

    Duplicate messages are shuffled as a single row with a count, and are expanded only in the output array.
    """
    message_counts = (
        _messages(prices_and_stats)
        .groupBy(*_JOIN_KEY, "stats")
        .agg(F.count("*").cast("int").alias("copies"))
    )
    scores = F.transform(
        "messages",
        lambda msg: F.array_repeat(score_entries(msg.stats, "price"), msg.copies),
    )
    return (
        message_counts.filter("size(array_compact(stats)) > 0")
        .groupBy(*_JOIN_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("stats", "copies"))).alias("messages")
        )
        .join(_select_prices(prices_and_stats), _JOIN_KEY)
        .select(*_JOIN_KEY, F.flatten(F.flatten(scores)).alias("z_scores"))
    )


def _join_prices(prices_and_stats: DataFrame, how: str) -> DataFrame:
    return salted_join(
        _messages(prices_and_stats),
        _select_prices(prices_and_stats),
        _JOIN_KEY,
        "message_id",
        how,
    )


def _messages(prices_and_stats: DataFrame) -> DataFrame:
    return prices_and_stats.filter(F.isnotnull("message_id")).drop("price")


def _select_prices(prices_and_stats: DataFrame) -> DataFrame:
    return prices_and_stats.filter(F.isnull("message_id")).select(*_JOIN_KEY, "price")
