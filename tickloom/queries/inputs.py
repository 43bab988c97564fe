"""Helpers that expose the tables in a data directory as DataFrames and job sources."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.operators.ticks import usable_ticks
from tickloom.options import StreamOptions
from tickloom.plans.scratch import fresh_path
from tickloom.sources import Folder, Topic, TopicFolder, read_table

# Models are trained on ticks before this timestamp and applied to the rest.
TRAINING_END = datetime(2026, 3, 17, tzinfo=timezone.utc)


def read_archive_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_ticks", schemas.TICK)


def read_archived_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_ticks(read_archive_rows(spark, data_dir))


def read_stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zscore_documents", schemas.DOCUMENT)


def poll_responses(data_dir: str) -> Folder:
    return Folder(f"{data_dir}/poll_responses.parquet", schemas.POLL_RESPONSE)


def topic(data_dir: str, table: str) -> TopicFolder:
    return TopicFolder(f"{data_dir}/{table}.parquet")


def messages(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return topic(data_dir, table).read(spark)


def prepare_backlog_run(spark: SparkSession, name: str) -> tuple[str, StreamOptions]:
    """Return a unique output directory and stream options that make a job process all available input and stop."""
    out_dir = fresh_path(spark, name)
    return out_dir, StreamOptions(
        f"{out_dir}/checkpoint", first_offsets="earliest", drain=True
    )


def published(spark: SparkSession, source: Topic, fields: str) -> DataFrame:
    """Read each ``message_id`` and JSON ``value`` from a topic, plus columns parsed with the DDL schema ``fields``."""
    messages_df = source.read(spark).selectExpr(
        "message_id", "string(payload) AS value"
    )
    return messages_df.select("*", F.inline(F.array(F.from_json("value", fields))))
