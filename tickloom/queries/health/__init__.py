"""Health and data quality queries for the pollers, topics and archive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs import monitoring
from tickloom.operators import decode, feed_quality, lateness
from tickloom.operators.sketches import price_levels
from tickloom.queries import inputs
from tickloom.schemas import FEED_SESSION
from tickloom.sources import Folder


def poller_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request rate, failures and response times per poller and five-minute window."""
    return feed_quality.poller_health(inputs.poll_responses(data_dir).read(spark))


def poller_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each poller's runs of consecutive failed requests, with the retry rate."""
    return feed_quality.poller_outages(inputs.poll_responses(data_dir).read(spark))


def publish_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag between a window's end and the publication of its statistics and z-scores."""
    topic_dfs = (
        decode.accepted_rows(decoder(inputs.messages(spark, data_dir, name))).select(
            F.lit(name).alias("topic"), "event_time", "appended_at"
        )
        for name, decoder in (
            ("stats_messages", decode.decode_stats),
            ("zscore_messages", decode.decode_zscores),
        )
    )
    return feed_quality.publish_lag(reduce(DataFrame.unionByName, topic_dfs))


def lost_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic's missing offset ranges, which consumers that tolerate data loss skip silently."""
    topic_dfs = (
        inputs.messages(spark, data_dir, name).withColumn("topic", F.lit(name))
        for name in ("tick_messages", "stats_messages", "zscore_messages")
    )
    return feed_quality.find_offset_gaps(reduce(DataFrame.unionByName, topic_dfs))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each symbol's feed that are long enough to leave windows empty."""
    return feed_quality.feed_gaps(inputs.read_archived_ticks(spark, data_dir))


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's runs of ticks with an unchanged price, which produce null z-scores."""
    return feed_quality.stale_price_runs(inputs.read_archived_ticks(spark, data_dir))


def approx_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly and cumulative distinct price counts per symbol to detect stale feeds."""
    return price_levels(inputs.read_archived_ticks(spark, data_dir))


def tick_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid rows, duplicate writes, resent ticks and conflicting prices per arrival hour."""
    return feed_quality.tick_conflicts(inputs.read_archive_rows(spark, data_dir))


def late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ticks that exceeded the allowed lateness, and how many of their windows had closed."""
    return lateness.late_ticks(inputs.read_archived_ticks(spark, data_dir))


def lateness_allowance_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dropped ticks and affected windows for each candidate value of allowed lateness."""
    return lateness.allowance_loss(inputs.read_archived_ticks(spark, data_dir))


def fast_clock_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols with forward clock skew, and count the on-time ticks treated as late because of it."""
    return lateness.detect_fast_clocks(inputs.read_archived_ticks(spark, data_dir))


def stats_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the published statistics with those recomputed from the tick topic."""
    ticks = decode.decode_ticks(inputs.messages(spark, data_dir, "tick_messages"))
    stats = decode.decode_stats(inputs.messages(spark, data_dir, "stats_messages"))
    return feed_quality.audit_stats(
        decode.message_ticks(ticks), decode.accepted_rows(stats)
    )


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the latest price per symbol from the tick topic."""
    out_dir, options = inputs.prepare_backlog_run(spark, "latest-price")
    table = monitoring.latest_price_table(f"{out_dir}/prices")
    monitoring.keep_latest_prices(
        spark, inputs.topic(data_dir, "tick_messages"), table, options
    ).run()
    return table.read(spark).withColumnRenamed("tick_id", "message_id")


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each symbol's tick stream into periods of continuous polling."""
    out_dir, options = inputs.prepare_backlog_run(spark, "feed-sessions")
    sink = Folder(f"{out_dir}/sessions", FEED_SESSION)
    monitoring.write_feed_sessions(
        spark, inputs.topic(data_dir, "tick_messages"), sink, options
    ).run()
    return sink.read(spark)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track approximate median and tail delivery latency on the tick topic."""
    out_dir, options = inputs.prepare_backlog_run(spark, "delay-quantiles")
    table = monitoring.delay_table(f"{out_dir}/delays")
    monitoring.track_delays(
        spark, inputs.topic(data_dir, "tick_messages"), table, options
    ).run()
    return table.read(spark)
