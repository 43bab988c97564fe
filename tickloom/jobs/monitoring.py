"""Jobs that monitor the live feed."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tickloom.defaults import LATENESS_SECONDS
from tickloom.jobs.ingest import read_tick_stream
from tickloom.operators.decode import decode_ticks
from tickloom.options import StreamOptions
from tickloom.sources import Sink, Topic, VersionedTable, last_write_wins
from tickloom.streaming import gatherings, windows
from tickloom.streaming.closing import build_watermarked_job
from tickloom.streaming.runner import StreamingJob


def latest_price_table(path: str) -> VersionedTable:
    schema = "symbol string, tick_id bigint, event_time timestamp, price double, tick_count bigint"
    return VersionedTable(path, schema, last_write_wins("symbol"))


def keep_latest_prices(
    spark: SparkSession, ticks: Topic, table: VersionedTable, options: StreamOptions
) -> StreamingJob:
    """Upsert the latest price for each symbol in a micro-batch."""
    latest_prices_df = windows.get_latest_prices(
        read_tick_stream(spark, ticks, options)
    )
    return StreamingJob.of(
        spark,
        options,
        prices=table.stream_writer(latest_prices_df).outputMode("update"),
    )


def write_feed_sessions(
    spark: SparkSession,
    ticks: Topic,
    sessions: Sink,
    options: StreamOptions,
    silence_seconds: int = 30,
    lateness_seconds: int = LATENESS_SECONDS,
) -> StreamingJob:
    """Write each polling session once an inactivity gap closes it."""
    decoded_df = decode_ticks(ticks.read_stream(spark, options))
    return build_watermarked_job(
        decoded_df,
        gatherings.feed_sessions(silence_seconds),
        sessions.write,
        options,
        lateness_seconds,
    )


def delay_table(path: str) -> VersionedTable:
    schema = (
        "window_end timestamp, tick_count bigint, over_allowance bigint, "
        "p50_micros bigint, p95_micros bigint, p99_micros bigint"
    )
    return VersionedTable(path, schema, last_write_wins("window_end"))


def track_delays(
    spark: SparkSession,
    ticks: Topic,
    table: VersionedTable,
    options: StreamOptions,
    window_seconds: int = 900,
    lateness_seconds: int = LATENESS_SECONDS,
) -> StreamingJob:
    """Upsert the p50, p95 and p99 delivery delays for comparison with the allowed lateness.

    Each window's quantile sketch stays in state, so messages are counted regardless of partition lag.
    """
    delays_df = windows.compute_delay_quantiles(
        read_tick_stream(spark, ticks, options), window_seconds, lateness_seconds
    )
    return StreamingJob.of(
        spark, options, delays=table.stream_writer(delays_df).outputMode("update")
    )
