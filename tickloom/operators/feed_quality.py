"""Health checks on the pollers, the topics and the tick archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.defaults import LATENESS_SECONDS
from tickloom.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    floor_time,
    micros_between,
    seconds_between,
    window_end,
)
from tickloom.ladder import STANDARD_WINDOWS, WindowSet
from tickloom.operators.decode import unpack_stats
from tickloom.operators.documents import TOPIC_ORDER, filter_routable
from tickloom.operators.moving import group_by_cell, moving_stats
from tickloom.operators.ticks import (
    TICK_COLUMNS,
    is_usable,
    partition_ticks,
    usable_ticks,
)
from tickloom.plans.latest import latest_rows
from tickloom.plans.pieces import CalendarPieces, SampledPieces
from tickloom.plans.quantiles import Quantile, aggregate_with_quantiles
from tickloom.plans.runs import find_runs
from tickloom.plans.sampling import split_skewed_groups
from tickloom.plans.sizing import spread_by_size
from tickloom.schemas import WINDOW_KEY

_ID_OR_INSTANT = ("tick_id", "symbol", "event_time")


def poller_health(responses: DataFrame, window_seconds: int = 300) -> DataFrame:
    """Compute request, failure and throttle counts and the latency of successful requests per poller and window."""
    is_failed = _has_failed()
    latency_micros = F.when(~is_failed, micros_between("requested_at", "received_at"))
    return responses.groupBy(
        "poller_id", window_end("requested_at", window_seconds).alias("window_end")
    ).agg(
        F.count("*").alias("request_count"),
        F.count_if(is_failed).alias("failed_count"),
        F.count_if(F.col("http_status") == 429).alias("throttled_count"),
        (F.avg(latency_micros) / 1000).alias("avg_response_ms"),
        (F.max(latency_micros) / 1000).alias("max_response_ms"),
    )


def poller_outages(responses: DataFrame, min_failures: int = 2) -> DataFrame:
    """Find runs of consecutive failures per poller. The mean interval ``retry_seconds`` shows whether it backs off."""
    df = responses.select(
        "poller_id",
        "requested_at",
        "response_id",
        _has_failed().cast("int").alias("failed"),
    )
    partitioner = SampledPieces(df, ["poller_id"], "requested_at", "response_id")
    is_outage = (F.col("first.failed") == 1) & (F.col("size") >= min_failures)
    return find_runs(
        partitioner.label(df),
        partitioner,
        "failed",
        lambda prev, curr: prev.failed == curr.failed,
        is_outage,
    ).select(
        "poller_id",
        F.col("first.response_id").alias("first_response_id"),
        F.col("first.requested_at").alias("started_at"),
        F.col("last.requested_at").alias("ended_at"),
        F.col("size").alias("failed_count"),
        F.try_divide(
            seconds_between("started_at", "ended_at"), F.col("size") - 1
        ).alias("retry_seconds"),
    )


def _has_failed() -> Column:
    return F.isnull("http_status") | (F.col("http_status") >= 400)


def publish_lag(
    messages: DataFrame,
    window_seconds: int = 900,
    lateness_seconds: int = LATENESS_SECONDS,
) -> DataFrame:
    """Summarise the lag from event time to broker append time of decoded messages, per ``topic`` and event-time window.

    A message is premature if it was published before the allowed lateness elapsed, so it may be missing late ticks.
    """
    lag = F.col("lag")
    lags = messages.select(
        "topic",
        window_end("event_time", window_seconds).alias("window_end"),
        seconds_between("event_time", "appended_at").alias("lag"),
    )
    aggregates = [
        F.count("*").alias("message_count"),
        F.count_if(lag < lateness_seconds).alias("premature_count"),
        F.max(lag).alias("max_seconds"),
    ]
    return aggregate_with_quantiles(
        lags,
        ["topic", "window_end"],
        aggregates,
        median_seconds=Quantile(lag),
        p95_seconds=Quantile(lag, percent=95),
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges per ``topic`` and partition, with the append times before and after each gap."""
    partitioner = SampledPieces(
        messages, ["topic", "partition_no"], "log_offset", "message_id"
    )
    return (
        partitioner.with_neighbour(
            partitioner.label(messages), "before", F.struct("log_offset", "appended_at")
        )
        .filter("log_offset - before.log_offset > 1")
        .selectExpr(
            "topic",
            "partition_no",
            "before.log_offset + 1 AS first_lost",
            "log_offset - 1 AS last_lost",
            "log_offset - before.log_offset - 1 AS lost_count",
            "before.appended_at AS before_at",
            "appended_at AS after_at",
        )
    )


def feed_gaps(ticks: DataFrame, window_seconds: int = 30) -> DataFrame:
    """Find gaps longer than one window between a symbol's ticks, with the number of empty windows in each.

    Such a gap cannot fit inside one window, so only each window's first and last event time is needed.
    """
    buckets = group_by_cell(ticks, window_seconds).agg(
        F.struct(
            F.min("event_time").alias("first"), F.max("event_time").alias("last")
        ).alias("times")
    )
    partitioner = CalendarPieces(["symbol"], "event_time", DAY)
    empty_seconds = F.unix_seconds("event_time") - F.unix_seconds(
        window_end("before.last", window_seconds)
    )
    return (
        partitioner.with_neighbour(partitioner.label(buckets), "before", F.col("times"))
        .filter(
            micros_between("before.last", "times.first")
            > window_seconds * MICROS_PER_SECOND
        )
        .select(
            "symbol",
            F.col("before.last").alias("gap_start"),
            F.col("times.first").alias("gap_end"),
            seconds_between("before.last", "times.first").alias("gap_seconds"),
            (empty_seconds / window_seconds).cast("bigint").alias("empty_windows"),
        )
    )


def stale_price_runs(
    ticks: DataFrame, min_seconds: int = 30, max_gap_seconds: int = 30
) -> DataFrame:
    """Find runs of at least ``min_seconds`` in which a symbol's consecutive ticks have the same price."""

    def is_same_run(prev: Column, curr: Column) -> Column:
        return (prev.price == curr.price) & (
            micros_between(prev.event_time, curr.event_time)
            <= max_gap_seconds * MICROS_PER_SECOND
        )

    partitioner = partition_ticks(ticks)
    meets_min_duration = (
        micros_between("first.event_time", "last.event_time")
        >= min_seconds * MICROS_PER_SECOND
    )
    df = partitioner.label_thinned(ticks.select(*TICK_COLUMNS))
    return find_runs(
        df, partitioner, "price", is_same_run, meets_min_duration
    ).selectExpr(
        "first.tick_id AS first_tick_id",
        "symbol",
        "first.event_time AS started_at",
        "last.event_time AS ended_at",
        "first.price",
        "size AS tick_count",
    )


def tick_conflicts(archive: DataFrame) -> DataFrame:
    """Count rewritten, unusable, resent, conflicting and clean archive rows per arrival hour.

    Rows are counted at four increasingly coarse levels: row, id, quote (symbol, time and price) and instant
    (symbol and time), each in the hour of its first arrival. The categories are the differences between
    these counts, so no sort is needed. Nearly all keys are unique, so map-side aggregation would only waste
    memory. They are repartitioned into tasks of bounded size instead. Only skewed ids and instants, detected
    by sampling, are pre-aggregated before the shuffle.
    """
    kinds = F.when(is_usable(), F.lit(["usable", "quote"])).otherwise(
        F.lit(["unusable"])
    )
    arrivals = archive.select(
        *TICK_COLUMNS,
        floor_time("arrived_at", HOUR).alias("hour"),
        F.explode(kinds).alias("kind"),
    )
    ids_and_quotes = arrivals.selectExpr(
        "kind",
        "hour",
        "if(kind = 'quote', NULL, tick_id) AS tick_id",
        *(
            f"if(kind = 'quote', {name}, NULL) AS {name}"
            for name in ("symbol", "event_time", "price")
        ),
    )
    non_skewed, skewed = split_skewed_groups(ids_and_quotes, _ID_OR_INSTANT)
    key_counts = _first_arrivals(spread_by_size(non_skewed, _ID_OR_INSTANT, fan_out=3))
    if skewed is not None:
        key_counts = key_counts.unionByName(_first_arrivals(skewed))
    return (
        key_counts.groupBy("hour_start")
        .pivot("kind", ["unusable", "usable", "quote", "instant"])
        .agg(F.count("copies").alias("count"), F.sum("copies").alias("rows"))
        .fillna(0)
        .selectExpr(
            "hour_start",
            "unusable_rows + usable_rows AS row_count",
            "unusable_rows + usable_rows - unusable_count - usable_count AS rewritten",
            "unusable_count AS unusable",
            "usable_count - quote_count AS resent",
            "quote_count - instant_count AS conflicting",
            "instant_count AS clean",
        )
    )


def _first_arrivals(ids_and_quotes: DataFrame) -> DataFrame:
    """Return the ``kind``, row count (``copies``) and first arrival hour (``hour_start``) per id, quote and instant."""
    kinds = F.when(F.col("kind") == "quote", F.lit(["quote", "instant"])).otherwise(
        F.array("kind")
    )
    quote_price = F.expr("if(kind = 'quote', price, NULL)")
    id_hour = F.expr("if(symbol IS NULL, hour, NULL)")
    return (
        ids_and_quotes.withColumn("kind", F.explode(kinds))
        .groupBy("kind", *_ID_OR_INSTANT, quote_price, id_hour)
        .agg(F.min("hour").alias("hour_start"), F.count("*").alias("copies"))
        .select("kind", "hour_start", "copies")
    )


def audit_stats(
    ticks: DataFrame,
    stats_messages: DataFrame,
    window_set: WindowSet = STANDARD_WINDOWS,
) -> DataFrame:
    """Join each window's latest published statistics, from decoded messages, with those recomputed from the ticks."""
    entries = filter_routable(unpack_stats(stats_messages), window_set).withColumn(
        "window_end", floor_time("window_end", 1)
    )
    stats_struct = F.struct("avg_price", "std_price")
    published = latest_rows(entries, WINDOW_KEY, TOPIC_ORDER).select(
        *WINDOW_KEY, stats_struct.alias("published")
    )
    recomputed = moving_stats(ticks, window_set).select(
        *WINDOW_KEY, stats_struct.alias("recomputed")
    )
    return published.join(recomputed, list(WINDOW_KEY), "full").selectExpr(
        *WINDOW_KEY,
        "CASE WHEN recomputed IS NULL THEN 'published_only' WHEN published IS NULL THEN 'ticks_only' "
        "ELSE 'both' END AS presence",
        "published.avg_price AS published_avg",
        "published.std_price AS published_std",
        "recomputed.avg_price AS recomputed_avg",
        "recomputed.std_price AS recomputed_std",
    )
