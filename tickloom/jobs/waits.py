"""Jobs that publish wait times: the time from each tick to the next higher and the next lower price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.defaults import HORIZON_SECONDS, LATENESS_SECONDS
from tickloom.operators import decode
from tickloom.operators.encode import wait_messages
from tickloom.operators.live_waits import waits_in_arrival_order
from tickloom.operators.next_change import SIDES, wait_windows
from tickloom.options import StreamOptions
from tickloom.plans.scratch import cached
from tickloom.schemas import TICK
from tickloom.sources import Console, Sink, Topic, VersionedTable
from tickloom.sources.base import micro_batch_name, write_batches
from tickloom.streaming import gatherings
from tickloom.streaming.carry import BatchStateStore
from tickloom.streaming.closing import build_watermarked_job
from tickloom.streaming.next_change import (
    WAIT_RESULT_SCHEMA,
    find_nearby_results,
    compute_result_updates,
    last_answers,
)
from tickloom.streaming.runner import StreamingJob


def publish_waits(
    spark: SparkSession,
    ticks: Topic,
    higher: Sink,
    lower: Sink,
    quarantine: Sink,
    options: StreamOptions,
    horizon_seconds: int = HORIZON_SECONDS,
    lateness_seconds: int = LATENESS_SECONDS,
    show: bool = False,
) -> StreamingJob:
    """Publish each tick's final wait times for a higher and a lower price, one message on each of the two topics.

    A tick is buffered until the feed advances past its horizon by more than the allowed lateness. A tick that arrives
    after later ticks were finalized is evaluated against those still buffered, and is also quarantined as ``late``
    because its wait times may be overestimated. ``show`` also prints the messages.
    """

    def process_batch(results_df: DataFrame, batch_name: str) -> None:
        with cached(results_df):
            for side, sink in (("higher", higher), ("lower", lower)):
                sink.write(wait_messages(results_df, side), batch_name)
                if show:
                    Console().write(wait_messages(results_df, side), batch_name)

    decoded_df = decode.decode_ticks(
        ticks.read_stream(spark, options, tolerate_loss=True)
    )
    aggregation = gatherings.final_waits(horizon_seconds)
    return build_watermarked_job(
        decoded_df,
        aggregation,
        process_batch,
        options,
        lateness_seconds,
        aggregation.quarantining(quarantine),
    )


def waits_table(path: str) -> VersionedTable:
    """Return the table holding the latest wait-time result for each tick."""
    return VersionedTable(path, WAIT_RESULT_SCHEMA, last_answers)


def publish_early_waits(
    spark: SparkSession,
    ticks: Topic,
    updates: Sink,
    table: VersionedTable,
    quarantine: Sink,
    options: StreamOptions,
    horizon_seconds: int = HORIZON_SECONDS,
) -> StreamingJob:
    """Publish provisional wait times as soon as a tick arrives, and a correction whenever they change.

    Results are upserted into a ``waits_table``, which also serves as the job's state, so ticks are processed
    however late they arrive.
    """

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        new_ticks_df = decode.message_ticks(batch_df)
        with (
            cached(batch_df),
            cached(
                find_nearby_results(
                    table.read(batch_df.sparkSession), new_ticks_df, horizon_seconds
                )
            ) as nearby_df,
            cached(
                compute_result_updates(nearby_df, new_ticks_df, horizon_seconds)
            ) as results_df,
        ):
            # Write the table last: once it contains the results, a replayed batch has no updates left to publish.
            updates.write(wait_messages(results_df, "higher", "lower"), batch_name)
            quarantine.write(decode.rejected_rows(batch_df), batch_name)
            table.write(results_df, batch_name)

    decoded_df = decode.prune_raw_column(
        decode.decode_ticks(ticks.read_stream(spark, options, tolerate_loss=True))
    )
    return StreamingJob.of(
        spark, options, waits=write_batches(decoded_df, process_batch)
    )


def publish_live_waits(
    spark: SparkSession,
    ticks: Topic,
    higher: Sink,
    lower: Sink,
    quarantine: Sink,
    options: StreamOptions,
    horizon_seconds: int = HORIZON_SECONDS,
) -> StreamingJob:
    """Publish each tick's wait times to both topics on arrival, however late, and again whenever they change.

    Results come from ``waits_in_arrival_order``, so state is limited to the most recent horizon for each symbol.
    """
    options.require_arrival_order()
    state_store = BatchStateStore(
        f"{options.checkpoint}/remembered",
        f"{TICK}, sent_higher double, sent_lower double",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = micro_batch_name(batch_df, batch_id)
        state_df = state_store.before(batch_df.sparkSession, batch_id)
        with cached(batch_df):
            ticks_df = state_df.unionByName(
                decode.message_ticks(batch_df), allowMissingColumns=True
            )
            waits_df = waits_in_arrival_order(ticks_df, horizon_seconds).select(
                "*", *wait_windows(horizon_seconds)
            )
            min_wait_cols = {
                f"{side}_window": F.least(f"{side}_window", f"sent_{side}")
                for side in SIDES
            }
            with cached(waits_df.withColumns(min_wait_cols)) as results_df:
                for side, sink in zip(SIDES, (higher, lower)):
                    sink.write(
                        wait_messages(
                            results_df.filter(f"NOT {side}_window <=> sent_{side}"),
                            side,
                        ),
                        batch_name,
                    )
                quarantine.write(decode.rejected_rows(batch_df), batch_name)
                published_df = results_df.withColumns(
                    {f"sent_{side}": F.col(f"{side}_window") for side in SIDES}
                )
                state_store.leave(
                    published_df.filter("is_remembered").select(state_df.columns),
                    batch_id,
                )

    decoded_df = decode.prune_raw_column(
        decode.decode_ticks(ticks.read_stream(spark, options, tolerate_loss=True))
    )
    return StreamingJob.of(
        spark, options, waits=decoded_df.writeStream.foreachBatch(process_batch)
    )
