"""Window statistics queries."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.jobs import stats
from tickloom.jobs.ingest import message_quarantine
from tickloom.operators import decode, moving, robust, sketches
from tickloom.operators.ewma import ewma
from tickloom.operators.zscore import bucket_prices
from tickloom.plans.scratch import fresh_path
from tickloom.queries import inputs
from tickloom.sources import Folder, TopicFolder, read_table
from tickloom.streaming.windows import with_is_closed

# Ticks that arrive at or after this timestamp form the incremental batch in moving_stats_incremental.
INCREMENT_START = datetime(2026, 3, 17, 0, 7, 10, tzinfo=timezone.utc)


def moving_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the tick topic into window statistics and publish them in messages grouped by window end."""
    out_dir, options = inputs.prepare_backlog_run(spark, "moving-stats")
    topic = TopicFolder(f"{out_dir}/stats")
    quarantine = message_quarantine(f"{out_dir}/quarantine")
    stats.publish_stats(
        spark, inputs.topic(data_dir, "tick_messages"), topic, quarantine, options
    ).run()
    messages = inputs.published(
        spark,
        topic,
        f"timestamp timestamp, symbol string, stats {schemas.STATS_ENTRIES}",
    )
    entries = messages.select(
        "timestamp", "symbol", F.size("stats").alias("entry_count"), F.inline("stats")
    )
    return entries.select(
        "timestamp", "symbol", "window", "entry_count", "avg_price", "std_price"
    )


def stats_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the statistics topic into one typed row per window entry."""
    decoded = decode.decode_stats(inputs.messages(spark, data_dir, "stats_messages"))
    return decode.unpack_stats(decoded).drop("appended_at")


def second_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the archive to one mean price per symbol and second."""
    return bucket_prices(inputs.read_archived_ticks(spark, data_dir)).withColumnRenamed(
        "event_time", "second_start"
    )


def moving_stats_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill window statistics for the whole archive, partitioned by window label."""
    table = stats.stats_table(fresh_path(spark, "stats-backfill"))
    stats.backfill_stats(inputs.read_archived_ticks(spark, data_dir), table)
    return table.read(spark).select(
        "symbol", "window_label", "window_start", "window_end", *moving.STATS_COLUMNS
    )


def moving_stats_incremental(
    spark: SparkSession, data_dir: str, new_from: datetime = INCREMENT_START
) -> DataFrame:
    """Backfill statistics for arrivals before ``new_from``, then merge in the rest without rereading earlier ticks."""
    table = stats.stats_table(fresh_path(spark, "stats-incremental"))
    ticks = inputs.read_archived_ticks(spark, data_dir)
    is_new = F.col("arrived_at") >= new_from
    stats.backfill_stats(ticks.filter(~is_new), table)
    stats.merge_new_ticks(ticks.filter(is_new), table, f"from-{new_from:%Y%m%dT%H%M%S}")
    return table.read(spark).drop("window_start")


def moving_stats_by_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for every window configured in the ``ladder_rungs`` table."""
    stats_df = moving.stats_by_rung(
        inputs.read_archived_ticks(spark, data_dir),
        read_table(spark, data_dir, "ladder_rungs"),
    )
    return stats_df.select(
        "rung_id",
        "ladder_name",
        "window_label",
        "symbol",
        "window_end",
        *moving.STATS_COLUMNS,
    )


def sliding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sliding-window statistics for every window length, with a 30-second slide interval."""
    return moving.sliding_stats(inputs.read_archived_ticks(spark, data_dir))


def ewma_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially weighted moving average and standard deviation at each tick."""
    return ewma(inputs.read_archived_ticks(spark, data_dir))


def sigma_clipped_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 15-minute statistics after iteratively removing prices beyond three standard deviations."""
    return robust.sigma_clipped_stats(inputs.read_archived_ticks(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per symbol for the long windows."""
    return sketches.price_quantiles(inputs.read_archived_ticks(spark, data_dir))


def stream_live_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of window statistics that is updated while the windows are still open."""
    out_dir, options = inputs.prepare_backlog_run(spark, "live-stats")
    table = stats.live_stats_table(f"{out_dir}/stats")
    stats.keep_live_stats(
        spark, inputs.topic(data_dir, "tick_messages"), table, options
    ).run()
    return with_is_closed(table.read(spark))


def stream_on_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for windows that close on broker time, routing late ticks to a separate sink."""
    out_dir, options = inputs.prepare_backlog_run(spark, "on-time-stats")
    sink = Folder(f"{out_dir}/stats", schemas.WINDOW_STATS)
    late_sink = Folder(f"{out_dir}/late", schemas.LATE_TICK)
    stats.write_on_time_stats(
        spark, inputs.topic(data_dir, "tick_messages"), sink, late_sink, options
    ).run()
    return sink.read(spark)


def stream_late_tick_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window statistics in order of arrival, dropping and counting the ticks whose window had closed."""
    out_dir, options = inputs.prepare_backlog_run(spark, "late-tick-drop")
    table = stats.strict_stats_table(f"{out_dir}/stats")
    stats.drop_late_ticks(
        spark, inputs.topic(data_dir, "tick_messages"), table, options
    ).run()
    return with_is_closed(table.read(spark))
