"""Jobs that compute window statistics."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.defaults import LATENESS_SECONDS
from tickloom.jobs.ingest import read_tick_stream
from tickloom.ladder import STANDARD_WINDOWS, WindowSet
from tickloom.operators import decode
from tickloom.operators.encode import keyed_messages, pack_stats
from tickloom.operators.lateness import stats_in_arrival_order
from tickloom.operators.moving import merge_increment, moving_stats, window_start
from tickloom.options import StreamOptions
from tickloom.plans.scratch import cached
from tickloom.schemas import WINDOW_KEY, WINDOW_STATS
from tickloom.sources import Sink, Topic, VersionedTable, last_write_wins
from tickloom.sources.base import micro_batch_name, new_batch_name, write_batches
from tickloom.streaming import gatherings, windows
from tickloom.streaming.carry import BatchStateStore
from tickloom.streaming.closing import build_watermarked_job
from tickloom.streaming.runner import StreamingJob


def publish_stats(
    spark: SparkSession,
    ticks: Topic,
    stats: Topic,
    quarantine: Sink,
    options: StreamOptions,
    ladder: WindowSet = STANDARD_WINDOWS,
    lateness_seconds: int = LATENESS_SECONDS,
) -> StreamingJob:
    """Publish one message per symbol and window end, containing the statistics of all windows ending at that time.

    Windows with the same end time close together, so packing them needs no extra state. A tick that arrives after
    one of its windows was published is still counted in the others, and is also quarantined as ``late``.
    """

    def process_batch(closed_windows_df: DataFrame, batch_name: str) -> None:
        stats.write(keyed_messages(pack_stats(closed_windows_df, ladder)), batch_name)

    decoded_df = decode.decode_ticks(ticks.read_stream(spark, options))
    aggregation = gatherings.window_stats(ladder)
    return build_watermarked_job(
        decoded_df,
        aggregation,
        process_batch,
        options,
        lateness_seconds,
        aggregation.quarantining(quarantine),
    )


def stats_table(path: str) -> VersionedTable:
    """Return the window statistics table, partitioned by window label.

    ``action`` records the last change an incremental merge made to the row, if any.
    """
    schema = f"{WINDOW_STATS}, window_start timestamp, action string"
    return VersionedTable(path, schema, last_write_wins(*WINDOW_KEY), ("window_label",))


def backfill_stats(
    ticks: DataFrame, table: VersionedTable, ladder: WindowSet = STANDARD_WINDOWS
) -> None:
    """Overwrite the ``stats_table`` with statistics computed from the given ticks."""
    stats_df = moving_stats(ticks, ladder).withColumns(
        {"window_start": window_start(ladder), "action": F.lit("kept")}
    )
    table.replace(stats_df, new_batch_name())


def merge_new_ticks(
    ticks: DataFrame,
    table: VersionedTable,
    increment: str,
    ladder: WindowSet = STANDARD_WINDOWS,
) -> None:
    """Merge new ticks into the ``stats_table``. Idempotent for a given ``increment`` name."""
    spark = ticks.sparkSession
    if not table.has(spark, increment):
        changed_df = merge_increment(table.read(spark), ticks, ladder)
        table.write(
            changed_df.withColumn("window_start", window_start(ladder)), increment
        )


def live_stats_table(path: str) -> VersionedTable:
    """Return the target table for ``keep_live_stats``. Read it through ``windows.with_is_closed``."""
    return VersionedTable(
        path, f"{WINDOW_STATS}, last_tick_at timestamp", windows.merge_shares
    )


def keep_live_stats(
    spark: SparkSession,
    ticks: Topic,
    table: VersionedTable,
    options: StreamOptions,
    ladder: WindowSet = STANDARD_WINDOWS,
) -> StreamingJob:
    """Upsert statistics for every window a micro-batch changes, without waiting for the window to close.

    Each micro-batch merges its partial aggregates into the table, so ticks are counted however late they arrive.
    """

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        table.write(windows.compute_partial_window_stats(batch_df, ladder), batch_name)

    return StreamingJob.of(
        spark,
        options,
        stats=write_batches(read_tick_stream(spark, ticks, options), upsert_batch),
    )


def write_on_time_stats(
    spark: SparkSession,
    ticks: Topic,
    stats: Sink,
    late: Sink,
    options: StreamOptions,
    ladder: WindowSet = STANDARD_WINDOWS,
    lateness_seconds: int = LATENESS_SECONDS,
) -> StreamingJob:
    """Write statistics for windows that close on broker time, and send ticks that missed a window to ``late``."""

    def write_late_ticks(
        batch_df: DataFrame, has_closed: Callable[[Column], Column], batch_name: str
    ) -> None:
        ticks_df = decode.message_ticks(batch_df)
        late.write(
            gatherings.missed_windows(ticks_df, has_closed, ladder, lateness_seconds),
            batch_name,
        )

    decoded_df = decode.decode_ticks(ticks.read_stream(spark, options))
    aggregation = gatherings.on_time_stats(ladder, lateness_seconds)
    return build_watermarked_job(
        decoded_df,
        aggregation,
        stats.write,
        options,
        lateness_seconds,
        write_late_ticks,
    )


def strict_stats_table(path: str) -> VersionedTable:
    """Return the target table for ``drop_late_ticks``: a ``live_stats_table`` plus a per-window ``dropped_count``."""
    merge_fn = partial(windows.merge_shares, totals=["dropped_count"])
    return VersionedTable(
        path, f"{WINDOW_STATS}, dropped_count bigint, last_tick_at timestamp", merge_fn
    )


def drop_late_ticks(
    spark: SparkSession,
    ticks: Topic,
    table: VersionedTable,
    options: StreamOptions,
    ladder: WindowSet = STANDARD_WINDOWS,
    lateness_seconds: int = LATENESS_SECONDS,
) -> StreamingJob:
    """Maintain window statistics, dropping and counting ticks that arrive after their window has closed.

    Spark's watermark only advances between micro-batches, so the rows it drops depend on batch boundaries.
    This job instead checks each tick against the maximum event time seen before it arrived.
    """
    options.require_arrival_order()
    state_store = BatchStateStore(
        f"{options.checkpoint}/newest", "event_time timestamp"
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_max_df = state_store.before(batch_df.sparkSession, batch_id)
        with cached(batch_df):
            partial_stats_df = stats_in_arrival_order(
                batch_df, previous_max_df.scalar(), ladder, lateness_seconds
            )
            table.write(partial_stats_df, micro_batch_name(batch_df, batch_id))
            state_store.leave(
                previous_max_df.union(batch_df.select("event_time")).agg(
                    F.max("event_time").alias("event_time")
                ),
                batch_id,
            )

    return StreamingJob.of(
        spark,
        options,
        stats=read_tick_stream(spark, ticks, options).writeStream.foreachBatch(
            upsert_batch
        ),
    )
