"""Batch maintenance jobs that repair quarantined ticks, expire archived ticks and consolidate feeds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import schemas
from tickloom.operators import decode
from tickloom.operators.archive import to_raw_tier, reference_prices, downsample_expired
from tickloom.operators.encode import tick_messages
from tickloom.operators.repair import repair_messages
from tickloom.operators.ticks import usable_ticks
from tickloom.plans.scratch import materialize
from tickloom.sources import Folder, Topic, VersionedTable, last_write_wins
from tickloom.sources.base import new_batch_name
from tickloom.sources.folders import select_schema_columns


def repair_ledger(path: str) -> Folder:
    """Return the ledger of messages processed by ``repair_ticks``, with raw payloads, partitioned by ``status``."""
    return Folder(
        path,
        f"{schemas.MESSAGE}, repairs array<string>, {schemas.QUOTE}, status string",
        ("status",),
    )


def repair_ticks(quarantined: DataFrame, ticks: Topic, ledger: Folder) -> None:
    """Publish the quarantined tick messages that can be repaired, and record every outcome in the ``repair_ledger``.

    Reruns are idempotent: messages already in the ledger are skipped, and the batch name is derived from message IDs.
    """
    invalid_df = select_schema_columns(
        quarantined.filter("kind = 'tick' AND reason != 'late'"), schemas.MESSAGE
    )
    unprocessed_df = invalid_df.dropDuplicates(["message_id"]).join(
        ledger.read(invalid_df.sparkSession), "message_id", "left_anti"
    )
    results_df = materialize(repair_messages(unprocessed_df))
    batch_name = (
        f"repairs-{results_df.agg(F.bit_xor(F.xxhash64('message_id'))).first()[0]}"
    )
    ticks.write(
        tick_messages(
            results_df.filter("status = 'repaired'").withColumnRenamed(
                "message_id", "tick_id"
            )
        ),
        batch_name,
    )
    ledger.write(results_df, batch_name)


def tiered_archive(path: str) -> VersionedTable:
    """Return the archive of recent raw ticks and downsampled expired ticks, partitioned by ``tier``."""
    schema = f"{schemas.TICK}, tick_count bigint, std_price double, tier string"
    return VersionedTable(path, schema, last_write_wins("tier", "tick_id"), ("tier",))


def fill_archive(rows: DataFrame, archive: VersionedTable, batch: str) -> None:
    """Add ticks, including invalid ones, to a ``tiered_archive``. Idempotent for a given ``batch`` name."""
    archive.write(to_raw_tier(rows), batch)


def expire_ticks(
    spark: SparkSession,
    archive: VersionedTable,
    cutoff: datetime,
    window_seconds: int = 30,
) -> None:
    """Atomically replace ``tiered_archive`` rows older than the cutoff with downsampled aggregates.

    Afterwards, the directories that still contain the expired rows are ``superseded``.
    """
    archive.replace(
        downsample_expired(archive.read(spark), cutoff, window_seconds),
        new_batch_name(),
    )


def reference_table(path: str) -> VersionedTable:
    schema = (
        "symbol string, second_start timestamp, poll_price double, topic_price double, archive_price double, "
        "feed_count int, price double, relative_spread double"
    )
    return VersionedTable(path, schema, last_write_wins("symbol", "second_start"))


def consolidate_feeds(
    responses: DataFrame,
    messages: DataFrame,
    archived: DataFrame,
    table: VersionedTable,
) -> None:
    """Overwrite the ``reference_table`` with one price per symbol and second from the poll, topic and archive feeds."""
    prices_df = reference_prices(
        poll=decode.response_ticks(
            decode.decode_responses(responses.filter(F.isnotnull("received_at")))
        ),
        topic=decode.message_ticks(decode.decode_ticks(messages)),
        archive=usable_ticks(archived),
    )
    table.replace(prices_df, new_batch_name())
