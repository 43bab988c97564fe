"""Queries that validate, publish and archive ticks."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.payloads import parse_json_members, unquote_json_string
from tickloom.jobs import ingest, upkeep
from tickloom.operators import decode
from tickloom.plans.scratch import fresh_path
from tickloom.queries import inputs
from tickloom.schemas import QUOTE
from tickloom.sources import Folder, TopicFolder

# Archived ticks before this timestamp have expired.
RETENTION_CUTOFF = datetime(2026, 3, 17, tzinfo=timezone.utc)

_JSON_TYPE = """CASE left(json_value, 1) WHEN '"' THEN 'string' WHEN '[' THEN 'array' WHEN '{' THEN 'object'
    WHEN 'n' THEN 'null' WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END"""


def extract_ticks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid poll responses as JSON ticks, timestamped with the poller's clock."""
    out_dir, options = inputs.prepare_backlog_run(spark, "extract-ticks")
    topic = TopicFolder(f"{out_dir}/ticks")
    quarantine = ingest.response_quarantine(f"{out_dir}/quarantine")
    ingest.extract_ticks(
        spark, inputs.poll_responses(data_dir), topic, quarantine, options
    ).run()
    messages = inputs.published(
        spark, topic, "symbol string, price double, timestamp string"
    )
    return messages.selectExpr(
        "message_id AS response_id",
        "symbol",
        "price",
        "timestamp(timestamp) AS timestamp",
        "value",
    )


def poll_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine poll responses that yield no tick, with the rejection reason."""
    quarantine = ingest.response_quarantine(fresh_path(spark, "poll-rejects"))
    quarantine.write(
        decode.rejected_rows(
            decode.decode_responses(inputs.poll_responses(data_dir).read(spark))
        ),
        "backlog",
    )
    return quarantine.read(spark).select(
        "response_id", "poller_id", "requested_symbol", "received_at", "reason"
    )


def tick_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine tick messages that cannot be decoded, with the rejection reason, partition and offset."""
    quarantine = ingest.message_quarantine(fresh_path(spark, "tick-quarantine"))
    quarantine.write(
        decode.rejected_rows(
            decode.decode_ticks(inputs.messages(spark, data_dir, "tick_messages"))
        ),
        "backlog",
    )
    return quarantine.read(spark).selectExpr(
        "message_id",
        "partition_no",
        "log_offset",
        "reason",
        "nvl(length(payload), 0) AS payload_bytes",
    )


def tick_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the tick topic into a typed archive partitioned by date and hour."""
    out_dir, options = inputs.prepare_backlog_run(spark, "tick-archive")
    archive = ingest.tick_archive(f"{out_dir}/archive")
    quarantine = ingest.message_quarantine(f"{out_dir}/quarantine")
    ingest.archive_ticks(
        spark, inputs.topic(data_dir, "tick_messages"), archive, quarantine, options
    ).run()
    return archive.read(spark).withColumnRenamed("tick_id", "message_id")


def tick_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish archived ticks to a topic in the live message format."""
    topic = TopicFolder(fresh_path(spark, "republished-ticks"))
    ingest.republish_ticks(
        inputs.read_archived_ticks(spark, data_dir), topic, "archive"
    )
    messages = inputs.published(
        spark, topic, "symbol string, price double, timestamp string"
    )
    return messages.selectExpr(
        "message_id AS tick_id", "symbol", "price", "timestamp", "value"
    )


def stream_tick_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent ticks while streaming from the topic."""
    out_dir, options = inputs.prepare_backlog_run(spark, "tick-dedup")
    sink = Folder(f"{out_dir}/ticks", QUOTE)
    ingest.deduplicate_ticks(
        spark, inputs.topic(data_dir, "tick_messages"), sink, options
    ).run()
    return sink.read(spark)


def quote_passthrough_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid poll responses with all their fields, and return one row per published field."""
    out_dir, options = inputs.prepare_backlog_run(spark, "quote-passthrough")
    topic = TopicFolder(f"{out_dir}/ticks")
    quarantine = ingest.response_quarantine(f"{out_dir}/quarantine")
    ingest.extract_ticks(
        spark,
        inputs.poll_responses(data_dir),
        topic,
        quarantine,
        options,
        all_fields=True,
    ).run()
    fields = F.explode(parse_json_members(F.col("payload").cast("string"))).alias(
        "field_name", "json_value"
    )
    return (
        topic.read(spark)
        .select(F.col("message_id").alias("response_id"), fields)
        .withColumn("json_type", F.expr(_JSON_TYPE))
        .withColumn("text_value", unquote_json_string(F.col("json_value")))
        .withColumn(
            "number_value", F.expr("if(json_type = 'number', double(json_value), NULL)")
        )
        .select(
            "response_id",
            "field_name",
            "json_type",
            "text_value",
            "number_value",
            "json_value",
        )
    )


def tick_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess quarantined tick messages, publishing the repairable ones and recording the rest as unrepairable."""
    out_dir = fresh_path(spark, "tick-repair")
    quarantined = decode.rejected_rows(
        decode.decode_ticks(inputs.messages(spark, data_dir, "tick_messages"))
    )
    repair_log = upkeep.repair_ledger(f"{out_dir}/ledger")
    upkeep.repair_ticks(quarantined, TopicFolder(f"{out_dir}/ticks"), repair_log)
    return repair_log.read(spark).select(
        "message_id", "status", "repairs", "symbol", "price", "event_time"
    )


def tick_retention_job(
    spark: SparkSession, data_dir: str, cutoff: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Replace the archive's expired ticks with 30-second rollups, from which all windows can still be derived."""
    archive = upkeep.tiered_archive(fresh_path(spark, "tiered-archive"))
    upkeep.fill_archive(inputs.read_archive_rows(spark, data_dir), archive, "start")
    upkeep.expire_ticks(spark, archive, cutoff)
    columns = (
        "tick_id",
        "tier",
        "symbol",
        "event_time",
        "arrived_at",
        "tick_count",
        "price",
        "std_price",
    )
    return archive.read(spark).select(*columns)


def feed_consolidation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the three collectors' feeds into one reference price per symbol and second."""
    table = upkeep.reference_table(fresh_path(spark, "reference-prices"))
    responses = inputs.poll_responses(data_dir).read(spark)
    messages = inputs.messages(spark, data_dir, "tick_messages")
    upkeep.consolidate_feeds(
        responses, messages, inputs.read_archive_rows(spark, data_dir), table
    )
    return table.read(spark)
