"""Materialization helpers for intermediate results that are computed once and survive executor failures."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import default_settings

# Shuffle files are no longer needed once the table has been written.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tickloom-"))
    return sc.getCheckpointDir()


def fresh_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the application's checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to truncate its lineage, for reused results and iterative algorithms."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame) -> DataFrame:
    """Materialize the DataFrame as a temporary Parquet table that is deleted when the application exits.

    Compared with ``materialize``, this adds compression, column pruning and accurate size statistics for the planner.
    """
    spark = frame.sparkSession
    path = fresh_path(spark, "table")
    with default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        frame.write.parquet(path, compression="zstd")
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(
        hadoop_path
    )
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context. Lineage is preserved, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def evaluate_once(frame: DataFrame, *col_names: str) -> DataFrame:
    """Evaluate the given expensive columns only once per row, moving them to the end of the schema.

    Catalyst inlines a projected expression into every filter that uses it, which would parse a payload
    several times. A single-row generator prevents this by blocking predicate pushdown.
    """
    other_cols = (name for name in frame.columns if name not in col_names)
    return frame.selectExpr(
        *other_cols, f"inline(array(struct({', '.join(col_names)})))"
    )
