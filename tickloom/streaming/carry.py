"""File-based state persisted between micro-batches.

Spark's state stores send all rows for a key to one task. When the state is a high-volume symbol's raw ticks,
it is stored as a table alongside the checkpoint instead, so each micro-batch can run a batch operator that
splits the skewed key across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.files import ManagedFolder, publish
from tickloom.sources.folders import empty_dataframe


class BatchStateStore:
    """Stores one state snapshot per micro-batch, so a replay starts from the same state as the first attempt."""

    def __init__(self, path: str, schema: str):
        self._path = path
        self._schema = schema
        self._made_here: dict[int, ManagedFolder] = {}

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Load the state saved by the previous micro-batch."""
        if batch_id == 0:
            return empty_dataframe(spark, self._schema)
        return spark.read.schema(self._schema).parquet(
            f"{self._path}/after-{batch_id - 1}"
        )

    def leave(self, state_df: DataFrame, batch_id: int) -> None:
        """Save state for the next micro-batch, and delete this run's snapshot that is no longer needed for replay."""
        if snapshot := publish(state_df, self._path, f"after-{batch_id}"):
            self._made_here[batch_id] = snapshot
        if batch_id - 2 in self._made_here:
            self._made_here.pop(batch_id - 2).discard()
