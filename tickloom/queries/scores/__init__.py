"""Z-score queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.times import HOUR
from tickloom.jobs import scores
from tickloom.jobs.ingest import message_quarantine
from tickloom.ladder import HOURLY_WINDOWS
from tickloom.operators import zscore
from tickloom.operators.robust import robust_zscores
from tickloom.operators.ticks import series_as_ticks
from tickloom.queries import inputs
from tickloom.sources import Folder, TopicFolder, read_table


def zscore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the tick and statistics topics and publish z-scores for each matched second."""
    out_dir, options = inputs.prepare_backlog_run(spark, "zscores")
    topic = TopicFolder(f"{out_dir}/scores")
    quarantine = message_quarantine(f"{out_dir}/quarantine")
    scores.publish_zscores(
        spark, *_tick_and_stats_topics(data_dir), topic, quarantine, options
    ).run()
    messages = inputs.published(
        spark,
        topic,
        f"timestamp timestamp, symbol string, z_scores {schemas.ZSCORE_ENTRIES}",
    )
    return messages.select("timestamp", "symbol", F.inline("z_scores"))


def price_stats_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a stream-stream join of each second's mean price with the nested statistics used to score it."""
    out_dir, options = inputs.prepare_backlog_run(spark, "priced-stats")
    sink = Folder(f"{out_dir}/matches", schemas.PRICED_STATS)
    scores.watch_priced_stats(
        spark, *_tick_and_stats_topics(data_dir), sink, options
    ).run()
    return sink.read(spark)


def stream_unscored_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report statistics messages that produce no z-score because there is no tick in the same second."""
    out_dir, options = inputs.prepare_backlog_run(spark, "unscored-stats")
    sink = Folder(f"{out_dir}/unscored", schemas.UNSCORED_STATS)
    scores.report_unscored_stats(
        spark, *_tick_and_stats_topics(data_dir), sink, options
    ).run()
    return sink.read(spark)


def stream_tick_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores from the tick topic in a single streaming query."""
    out_dir, options = inputs.prepare_backlog_run(spark, "tick-zscores")
    sink = scores.zscore_folder(f"{out_dir}/scores")
    scores.write_tick_zscores(
        spark, inputs.topic(data_dir, "tick_messages"), sink, options
    ).run()
    return sink.read(spark).drop("avg_price", "std_price")


def zscore_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill z-scores from the archive, scoring the first second after each window against that window."""
    return zscore.zscores(inputs.read_archived_ticks(spark, data_dir))


def zscore_every_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every second against the latest completed window of each length."""
    return zscore.zscores_every_second(inputs.read_archived_ticks(spark, data_dir))


def tick_trailing_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each tick against its symbol's trailing five-minute window."""
    return zscore.trailing_zscores(inputs.read_archived_ticks(spark, data_dir))


def robust_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the first second after each window using the median and median absolute deviation (MAD)."""
    return robust_zscores(inputs.read_archived_ticks(spark, data_dir))


def event_series_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores for the events table, using the hourly window set and one-hour buckets."""
    series = series_as_ticks(
        read_table(spark, data_dir, "events"),
        key="event_type",
        value="value",
        time="ts",
    )
    return zscore.zscores(series, HOURLY_WINDOWS, bucket_seconds=HOUR)


def _tick_and_stats_topics(data_dir: str) -> tuple[TopicFolder, TopicFolder]:
    return inputs.topic(data_dir, "tick_messages"), inputs.topic(
        data_dir, "stats_messages"
    )
