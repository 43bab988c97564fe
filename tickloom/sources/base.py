"""Base interfaces for sources and sinks."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tickloom.options import StreamOptions


class Sink(ABC):
    """A destination that accepts rows in named batches."""

    @abstractmethod
    def write(self, df: DataFrame, batch_name: str) -> None:
        """Write a batch. After a failure, Spark replays the same rows with the same batch name."""

    def stream_writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends the stream to this sink."""
        return write_batches(stream_df, self.write)


class Topic(Sink):
    """A message log. Writes take ``message_id`` and ``value`` columns; reads return ``schemas.MESSAGE`` rows."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""

    @abstractmethod
    def read_stream(
        self, spark: SparkSession, options: StreamOptions, tolerate_loss: bool = False
    ) -> DataFrame:
        """Read the topic as a stream. With ``tolerate_loss``, continue if messages expire before they are read."""


@dataclass(frozen=True)
class Console(Sink):
    """Prints the first rows of each batch, untruncated."""

    max_rows: int = 20

    def write(self, df: DataFrame, batch_name: str) -> None:
        df.show(self.max_rows, truncate=False)

    def stream_writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.format("console").options(
            numRows=self.max_rows, truncate=False
        )


def write_batches(
    stream_df: DataFrame, write_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Return a ``foreachBatch`` writer that calls ``write_batch`` with each micro-batch and its name."""
    return stream_df.writeStream.foreachBatch(
        lambda df, batch_id: write_batch(df, micro_batch_name(df, batch_id))
    )


def micro_batch_name(df: DataFrame, batch_id: int) -> str:
    """Return a micro-batch name that is stable across replays and unique even after a checkpoint reset."""
    return f"{df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def new_batch_name() -> str:
    return uuid.uuid4().hex
