"""Queries for the wait time until the next higher and the next lower price."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import MICROS_PER_SECOND
from tickloom.jobs.ingest import message_quarantine
from tickloom.jobs.waits import (
    publish_early_waits,
    publish_live_waits,
    publish_waits,
    waits_table,
)
from tickloom.models.next_move import predict_next_moves
from tickloom.operators import rallies, waits
from tickloom.operators.next_change import SIDES, next_change, next_ticks
from tickloom.queries import inputs
from tickloom.sources import TopicFolder


def next_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the seconds until the next higher and lower price for each tick on the topic (20-second horizon)."""
    out_dir, options = inputs.prepare_backlog_run(spark, "next-change")
    higher_topic = TopicFolder(f"{out_dir}/higher")
    lower_topic = TopicFolder(f"{out_dir}/lower")
    quarantine = message_quarantine(f"{out_dir}/quarantine")
    publish_waits(
        spark,
        inputs.topic(data_dir, "tick_messages"),
        higher_topic,
        lower_topic,
        quarantine,
        options,
    ).run()
    higher_df = inputs.published(
        spark, higher_topic, "symbol string, timestamp timestamp, higher_window double"
    )
    return higher_df.join(
        inputs.published(spark, lower_topic, "lower_window double"), "message_id"
    ).drop("value")


def stream_next_change_early(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish provisional wait times per tick immediately, emit corrections, and keep the latest values in a table."""
    out_dir, options = inputs.prepare_backlog_run(spark, "early-next-change")
    updates_topic = TopicFolder(f"{out_dir}/updates")
    table = waits_table(f"{out_dir}/answers")
    quarantine = message_quarantine(f"{out_dir}/quarantine")
    publish_early_waits(
        spark,
        inputs.topic(data_dir, "tick_messages"),
        updates_topic,
        table,
        quarantine,
        options,
    ).run()
    return (
        table.read(spark)
        .drop("price")
        .withColumnsRenamed({"tick_id": "message_id", "event_time": "timestamp"})
    )


def every_tick_waits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every tick on the higher and lower topics in order of arrival, from a 20-second memory per symbol."""
    out_dir, options = inputs.prepare_backlog_run(spark, "live-waits")
    topics = {side: TopicFolder(f"{out_dir}/{side}") for side in SIDES}
    quarantine = message_quarantine(f"{out_dir}/quarantine")
    publish_live_waits(
        spark,
        inputs.topic(data_dir, "tick_messages"),
        *topics.values(),
        quarantine,
        options,
    ).run()
    higher_df, lower_df = (
        inputs.published(
            spark, topic, f"symbol string, timestamp timestamp, {side}_window double"
        ).selectExpr(
            "message_id",
            f"'{side}' AS topic",
            "symbol",
            "timestamp",
            f"{side}_window AS wait",
        )
        for side, topic in topics.items()
    )
    # Corrections can only reduce a wait time, so the minimum is the tick's latest value.
    grouped_by_tick = higher_df.union(lower_df).groupBy(
        "message_id", "topic", "symbol", "timestamp"
    )
    return grouped_by_tick.agg(F.min("wait").alias("wait_seconds"))


def next_change_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each archived tick with the seconds until the next higher and lower price (20-second horizon)."""
    return next_change(inputs.read_archived_ticks(spark, data_dir))


def next_change_unbounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seconds until the next higher and lower price for each tick, with an unbounded horizon."""
    return next_ticks(
        inputs.read_archived_ticks(spark, data_dir),
        horizon_seconds=None,
        details=["tick_id"],
    ).selectExpr(
        "tick_id",
        "symbol",
        "higher_tick_id",
        f"higher_micros / {MICROS_PER_SECOND} AS higher_seconds",
        "lower_tick_id",
        f"lower_micros / {MICROS_PER_SECOND} AS lower_seconds",
    )


def next_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise higher and lower wait times and the first move's direction per symbol and five-minute window."""
    return waits.wait_summary(inputs.read_archived_ticks(spark, data_dir))


def next_change_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-symbol survival curves: the share of ticks still awaiting a higher or lower price at 1-20 seconds."""
    return waits.wait_survival(inputs.read_archived_ticks(spark, data_dir))


def zscore_vs_next_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the direction of the next price change by z-score."""
    return waits.moves_by_zscore(inputs.read_archived_ticks(spark, data_dir))


def rally_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse each tick's chain of next higher prices to measure the rally's size and duration."""
    return rallies.rally_chains(inputs.read_archived_ticks(spark, data_dir))


def next_move_classifier(
    spark: SparkSession, data_dir: str, train_before: datetime = inputs.TRAINING_END
) -> DataFrame:
    """Train a classifier on recent prices to predict whether a tick's next move is upward, and score later ticks."""
    return predict_next_moves(inputs.read_archived_ticks(spark, data_dir), train_before)
