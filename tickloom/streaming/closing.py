"""Jobs that aggregate across micro-batches and emit each result once, after event time passes its due time.

Spark's built-in watermark advances between the micro-batches of a backlog, dropping rows from lagging partitions.
It also loses an idle input's event time on restart, rounds to milliseconds, starts at the Unix epoch and does not
expose dropped rows. Instead, each micro-batch runs as a batch job that reduces its messages to mergeable partial
aggregates. Partials for open results are stored as a table alongside the checkpoint, with event-time metadata.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import MICROS_PER_SECOND
from tickloom.operators import decode
from tickloom.options import StreamOptions
from tickloom.plans.scratch import cached
from tickloom.sources import Sink
from tickloom.sources.base import micro_batch_name
from tickloom.sources.files import METADATA_FILE, Location, ManagedFolder, publish
from tickloom.streaming.runner import StreamingJob

# Sentinel earlier than any valid timestamp, in microseconds.
_MIN_TIME_MICROS = -(1 << 62)

# Called with a micro-batch's decoded messages, a predicate for whether a due time has closed, and the batch name.
SideOutput = Callable[[DataFrame, Callable[[Column], Column], str], None]

_log = logging.getLogger(__name__)


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class AggregationSpec:
    """Defines how a job aggregates messages into results.

    Attributes:
        shares: Reduces one micro-batch's decoded messages to partial aggregates.
        due: The event time the stream must reach for a partial aggregate or result to be complete.
        first_due: The ``due`` time of the earliest result that a message contributes to.
        merge: Combines partial aggregates from multiple micro-batches.
        results: Computes final results from merged partial aggregates.
        clock: The message timestamp used to advance the watermark.
        kinds: The message kinds whose event times must all pass a result's due time before it is emitted.
        memory_seconds: How long to retain partial aggregates of closed results for use by open ones.
        answers_late: Whether a late message produces its own result instead of being dropped.
    """

    shares: Callable[[DataFrame], DataFrame]
    due: Column
    first_due: Column
    merge: Callable[[DataFrame], DataFrame] = _identity
    results: Callable[[DataFrame], DataFrame] = _identity
    clock: Column = field(default_factory=lambda: F.col("event_time"))
    kinds: Sequence[str] = ("tick",)
    memory_seconds: int = 0
    answers_late: bool = False

    def quarantining(self, quarantine: Sink) -> SideOutput:
        """Return a side output that quarantines rejected messages and those ``late`` for at least one result."""

        def write_rejected(
            decoded_df: DataFrame,
            is_closed: Callable[[Column], Column],
            batch_name: str,
        ) -> None:
            quarantine.write(
                decode.rejected_rows(
                    decode.reject_where(decoded_df, is_closed(self.first_due), "late")
                ),
                batch_name,
            )

        return write_rejected


def build_watermarked_job(
    decoded_df: DataFrame,
    spec: AggregationSpec,
    write_batch: Callable[[DataFrame, str], None],
    options: StreamOptions,
    lateness_seconds: int,
    side_output: SideOutput | None = None,
) -> StreamingJob:
    """Build a job that emits each result to ``write_batch`` once event time is ``lateness_seconds`` past its due time.

    Drain mode uses the maximum event time ever seen and emits nothing until the last micro-batch, so results do not
    depend on batch boundaries. Live mode uses the maximum event time in each input's most recent batch, so one bad
    future timestamp does not keep the watermark ahead. A message is late if a result with the same or a later due
    time has already been emitted. Late message counts are logged.
    """
    if options.batch_limit and not options.drain:
        raise ValueError(
            "a live job cannot tell a backlog from late messages: drain it with batch_limit, then resume"
        )
    state_store = _StepStore(
        f"{options.checkpoint}/open",
        spec,
        write_batch,
        options.drain,
        lateness_seconds,
        side_output,
    )

    def process_batch(messages_df: DataFrame, batch_id: int) -> None:
        state_store.gather(messages_df, batch_id)
        if not options.batch_limit:
            state_store.close(messages_df.sparkSession, batch_id)

    spark = decoded_df.sparkSession
    writer = decoded_df.writeStream.foreachBatch(process_batch)
    return StreamingJob.of(
        spark, options, lambda: state_store.close_last(spark), results=writer
    )


class _StepMetadata(NamedTuple):
    """Metadata for one step (micro-batch). Open state spans ``first_step`` to this step; times are in microseconds."""

    batch: str
    schema: str
    first_step: int
    closed_until: int
    greatest: dict[str, int]
    newest: dict[str, int]


@dataclass
class _StepStore:
    """Stores aggregation state in one folder per micro-batch. Interrupted work is retried with the same batch name."""

    path: str
    gathering: AggregationSpec
    write: Callable[[DataFrame, str], None]
    is_drain: bool
    lateness_seconds: int
    side_output: SideOutput | None
    made_here: dict[int, ManagedFolder] = field(default_factory=dict)

    def gather(self, messages_df: DataFrame, batch_id: int) -> None:
        spark = messages_df.sparkSession
        spec = self.gathering
        batch_name = micro_batch_name(messages_df, batch_id)
        if self._file(spark, batch_id, METADATA_FILE).exists():
            return
        prev_state, prev_step_closed = self._state_after(spark, batch_id - 1)

        def is_closed(due_time: Column, retention_seconds: int = 0) -> Column:
            return (
                F.unix_micros(due_time)
                <= prev_state.closed_until - retention_seconds * MICROS_PER_SECOND
            )

        is_late = is_closed(spec.first_due)
        first_step = prev_state.first_step
        with cached(decode.prune_raw_column(messages_df, spared=is_late)) as decoded_df:
            latest_times = prev_state.newest | self._read_clocks(decoded_df, is_late)
            if self.side_output:
                self.side_output(decoded_df, is_closed, batch_name)
            partials_df = spec.shares(decoded_df).filter(
                ~is_closed(spec.due) | spec.answers_late
            )
            if prev_step_closed:
                retained_df = self._shares(spark, batch_id - 1, prev_state).filter(
                    ~is_closed(spec.due, spec.memory_seconds)
                )
                partials_df, first_step = (
                    spec.merge(retained_df.unionByName(partials_df)),
                    batch_id,
                )
            max_times = {
                kind: max(prev_state.greatest[kind], latest_times[kind])
                for kind in spec.kinds
            }
            metadata = _StepMetadata(
                batch_name,
                partials_df.schema.toDDL(),
                first_step,
                prev_state.closed_until,
                max_times,
                latest_times,
            )
            self.made_here[batch_id] = publish(
                partials_df, self.path, f"step-{batch_id}", note=metadata
            )
        for step in [step for step in self.made_here if step < prev_state.first_step]:
            self.made_here.pop(step).discard()

    def close(self, spark: SparkSession, batch_id: int) -> int:
        """Emit the results due after this micro-batch, and return the latest due time emitted so far."""
        spec = self.gathering
        closing_marker = self._file(spark, batch_id, "_closing")
        closed_marker = self._file(spark, batch_id, "_closed")
        if (closed_until := closed_marker.read_note()) is not None:
            return closed_until
        metadata = _StepMetadata(
            *self._file(spark, batch_id, METADATA_FILE).read_note()
        )
        if (watermark := closing_marker.read_note()) is None:
            watermark = (
                min((metadata.greatest if self.is_drain else metadata.newest).values())
                - self.lateness_seconds * MICROS_PER_SECOND
            )
            closing_marker.write_note(
                watermark := max(watermark, metadata.closed_until)
            )
        partials_df = self._shares(spark, batch_id, metadata)
        due_micros = F.unix_micros(spec.due)
        should_emit = (due_micros <= watermark) & (
            (due_micros > metadata.closed_until) | spec.answers_late
        )
        closed_until = metadata.closed_until
        if (
            max_due_micros := partials_df.filter(should_emit)
            .agg(F.max(due_micros))
            .first()[0]
        ) is not None:
            self.write(spec.results(partials_df).filter(should_emit), metadata.batch)
            closed_until = max(closed_until, max_due_micros)
        closed_marker.write_note(closed_until)
        return closed_until

    def close_last(self, spark: SparkSession) -> None:
        if step_folders := Location(spark, self.path).names("step-"):
            self.close(
                spark, max(int(name.removeprefix("step-")) for name in step_folders)
            )

    def _state_after(
        self, spark: SparkSession, batch_id: int
    ) -> tuple[_StepMetadata, bool]:
        """Return the step's current metadata and whether it was closed, completing any interrupted close."""
        if batch_id < 0:
            initial_times = dict.fromkeys(self.gathering.kinds, _MIN_TIME_MICROS)
            return (
                _StepMetadata(
                    "", "", 0, _MIN_TIME_MICROS, initial_times, initial_times
                ),
                False,
            )
        metadata = _StepMetadata(
            *self._file(spark, batch_id, METADATA_FILE).read_note()
        )
        if not self._file(spark, batch_id, "_closing").exists():
            return metadata, False
        return metadata._replace(closed_until=self.close(spark, batch_id)), True

    def _read_clocks(self, messages_df: DataFrame, is_late: Column) -> dict[str, int]:
        by_kind = decode.accepted_rows(messages_df).groupBy("kind")
        kind_stats = by_kind.agg(
            F.unix_micros(F.max(self.gathering.clock)), F.count_if(is_late)
        ).collect()
        if late_count := sum(count for _, _, count in kind_stats):
            _log.warning(
                "%d messages came too late for the job at %s", late_count, self.path
            )
        return {kind: micros for kind, micros, _ in kind_stats if micros is not None}

    def _shares(
        self, spark: SparkSession, batch_id: int, metadata: _StepMetadata
    ) -> DataFrame:
        folders = [
            f"{self.path}/step-{step}"
            for step in range(metadata.first_step, batch_id + 1)
        ]
        partials_df = spark.read.schema(metadata.schema).parquet(*folders)
        return partials_df if len(folders) == 1 else self.gathering.merge(partials_df)

    def _file(self, spark: SparkSession, batch_id: int, name: str) -> Location:
        return Location(spark, f"{self.path}/step-{batch_id}/{name}")
