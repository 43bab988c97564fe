"""Jobs that ingest ticks into the tick topic and the archive."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.functions.times import utc_date, utc_hour
from tickloom.operators import decode
from tickloom.operators.encode import full_tick_messages, tick_messages
from tickloom.operators.ticks import TICK_COLUMNS
from tickloom.options import StreamOptions
from tickloom.plans.scratch import cached
from tickloom.sources import Folder, Sink, Topic
from tickloom.sources.base import write_batches
from tickloom.streaming.runner import StreamingJob
from tickloom.streaming.windows import first_sightings


def response_quarantine(path: str) -> Folder:
    """Return the quarantine for rejected poll responses and their raw bodies, partitioned by reason."""
    return Folder(path, f"{schemas.POLL_RESPONSE}, reason string", ("reason",))


def message_quarantine(path: str) -> Folder:
    """Return the quarantine for rejected messages, partitioned by reason.

    Each row holds the raw payload and the expected record ``kind``. Writes use named batches, so multiple jobs
    can share one quarantine.
    """
    return Folder(path, f"{schemas.MESSAGE}, kind string, reason string", ("reason",))


def tick_archive(path: str) -> Folder:
    """Return the archive of typed ticks, partitioned by UTC event date and hour."""
    return Folder(path, schemas.ARCHIVED_TICK, ("event_date", "event_hour"))


def read_tick_stream(
    spark: SparkSession, ticks: Topic, options: StreamOptions
) -> DataFrame:
    """Read a stream of ticks from a topic, dropping messages that are not valid ticks."""
    return decode.message_ticks(decode.decode_ticks(ticks.read_stream(spark, options)))


def extract_ticks(
    spark: SparkSession,
    responses: Folder,
    ticks: Topic,
    quarantine: Sink,
    options: StreamOptions,
    all_fields: bool = False,
) -> StreamingJob:
    """Validate poll responses and publish them as ticks, using the poller's timestamp as the event time.

    Every response in the folder is either published or quarantined. With ``all_fields``, additional response
    fields are passed through unchanged, so new fields reach consumers without a code change.
    """

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        with cached(batch_df):
            ticks_df = decode.response_ticks(batch_df, "response_body AS body")
            ticks.write(
                full_tick_messages(ticks_df) if all_fields else tick_messages(ticks_df),
                batch_name,
            )
            quarantine.write(decode.rejected_rows(batch_df), batch_name)

    responses_df = responses.read_stream(
        spark, replace(options, first_offsets="earliest")
    )
    decoded_df = decode.prune_raw_column(
        decode.decode_responses(responses_df),
        "response_body",
        spared=~F.col("is_plain"),
    )
    return StreamingJob.of(
        spark, options, ticks=write_batches(decoded_df, process_batch)
    )


def archive_ticks(
    spark: SparkSession,
    ticks: Topic,
    archive: Sink,
    quarantine: Sink,
    options: StreamOptions,
) -> StreamingJob:
    """Decode the tick topic into the typed archive. Every message is either archived or quarantined."""

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        with cached(batch_df):
            archive_df = decode.message_ticks(batch_df).withColumns(
                {
                    "event_date": utc_date("event_time"),
                    "event_hour": utc_hour("event_time"),
                }
            )
            # Rebalance to coalesce late ticks into few files while still splitting the current hour across many tasks.
            archive.write(
                archive_df.hint("rebalance", "event_date", "event_hour"), batch_name
            )
            quarantine.write(decode.rejected_rows(batch_df), batch_name)

    decoded_df = decode.prune_raw_column(
        decode.decode_ticks(ticks.read_stream(spark, options))
    )
    return StreamingJob.of(
        spark, options, archive=write_batches(decoded_df, process_batch)
    )


def deduplicate_ticks(
    spark: SparkSession, ticks: Topic, distinct: Sink, options: StreamOptions
) -> StreamingJob:
    """Write each tick on first arrival and drop later duplicates, even if their payloads are formatted differently."""
    deduplicated_df = first_sightings(read_tick_stream(spark, ticks, options))
    return StreamingJob.of(
        spark,
        options,
        distinct=write_batches(deduplicated_df, distinct.write).outputMode("update"),
    )


def republish_ticks(archived: DataFrame, ticks: Topic, batch: str) -> None:
    """Replay archived ticks to a topic, once per tick ID, so downstream jobs can reprocess them."""
    ticks.write(tick_messages(archived.select(*TICK_COLUMNS).distinct()), batch)
