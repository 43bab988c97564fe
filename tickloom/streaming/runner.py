"""Run a job's streaming queries as a single unit."""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.options import StreamOptions
from tickloom.session import RECOMMENDED_SETTINGS, default_settings
from tickloom.sources.files import Location

# Maximum time to wait for a query to finish its current micro-batch during shutdown.
GRACE_SECONDS = 30

_POLL_SECONDS = 0.02
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

STATE_STORE_SETTINGS = {
    # State spills to disk instead of filling the heap, and a commit uploads only what changed.
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would require a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a mounted file system, the default checkpoint file manager spawns several processes per file rename.
MOUNTED_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
}


class _Stage(NamedTuple):
    """Queries that start together, and the callbacks to run once they have drained their input."""

    writers: tuple[DataStreamWriter, ...]
    after_drain: tuple[Callable[[], None], ...]


@dataclass(frozen=True)
class StreamingJob:
    """Streaming queries that run and stop together. Downstream stages read the output of upstream stages."""

    spark: SparkSession
    stages: tuple[_Stage, ...]
    options: StreamOptions

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        options: StreamOptions,
        *after_drain: Callable[[], None],
        **writers: DataStreamWriter,
    ) -> StreamingJob:
        """Create a single-stage job. Each query checkpoints to a subdirectory named after it."""
        interval = f"{round(options.interval_seconds * 1000)} milliseconds"
        trigger = (
            {"availableNow": True} if options.drain else {"processingTime": interval}
        )
        stage_writers = []
        for name, writer in writers.items():
            checkpoint = f"{options.checkpoint}/{name}"
            stage_writers.append(
                writer.queryName(checkpoint)
                .option("checkpointLocation", checkpoint)
                .trigger(**trigger)
            )
        return cls(spark, (_Stage(tuple(stage_writers), after_drain),), options)

    def then(self, *downstream_jobs: StreamingJob) -> StreamingJob:
        """Return a copy of this job with one more stage, built from mutually independent single-stage jobs."""
        writers, after_drain = zip(
            *(stage for job in downstream_jobs for stage in job.stages)
        )
        return StreamingJob(
            self.spark,
            (*self.stages, _Stage(sum(writers, ()), sum(after_drain, ()))),
            self.options,
        )

    def run(self, stop_event: threading.Event | None = None) -> list[StreamingQuery]:
        """Run until the input is drained, ``stop_event`` is set or a query fails, in which case its error is raised.

        All queries are always stopped on exit. They are returned so that callers can read their progress reports.
        """
        stop_event = stop_event or threading.Event()
        queries: list[StreamingQuery] = []
        with ExitStack() as stack:
            for stage in self.stages:
                if stop_event.is_set():
                    break
                with default_settings(self.spark, self._settings()):
                    for writer in stage.writers:
                        queries.append(writer.start())
                        stack.callback(_stop_gracefully, queries[-1])
                if self.options.drain:
                    _await_termination(queries, stop_event)
                    with default_settings(self.spark, self._settings()):
                        for callback in (
                            () if stop_event.is_set() else stage.after_drain
                        ):
                            callback()
            _await_termination(queries, stop_event)
        return queries

    def _settings(self) -> dict[str, str]:
        """Return the defaults that a query copies at startup. Explicit session settings take precedence."""
        settings = RECOMMENDED_SETTINGS | STATE_STORE_SETTINGS
        # Each state partition adds a task and a commit to every micro-batch, so use one partition per core.
        settings["spark.sql.shuffle.partitions"] = str(
            self.spark.sparkContext.defaultParallelism
        )
        if Location(self.spark, self.options.checkpoint).is_mounted():
            settings |= MOUNTED_CHECKPOINT_SETTINGS
        return settings


def _stop_gracefully(query: StreamingQuery) -> None:
    """Stop the query once its current micro-batch commits. A batch exceeding the grace period is replayed on restart."""

    def get_progress_timestamp() -> str | None:
        progress = query.lastProgress
        return progress and progress.timestamp

    deadline = time.monotonic() + GRACE_SECONDS
    initial_timestamp = query.isActive and get_progress_timestamp()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_progress_timestamp() == initial_timestamp
    ):
        if time.monotonic() > deadline:
            break
        time.sleep(_POLL_SECONDS)
    query.stop()


def _await_termination(
    queries: Sequence[StreamingQuery], stop_event: threading.Event
) -> None:
    while True:
        terminated = [query for query in queries if not query.isActive]
        for query in terminated:
            query.awaitTermination()
        if len(terminated) == len(queries) or stop_event.wait(_POLL_SECONDS):
            return
