"""Scale shuffle partition counts with input size. This affects only how work is distributed, not the results."""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import DataFrame

# Target input file bytes per task. The target is divided by the fan-out when each row produces several groups.
BYTES_PER_TASK_SETTING = "spark.tickloom.bytesPerTask"
DEFAULT_BYTES_PER_TASK = 16 << 20

_MEASURED_FILES = 256


def spread_by_size(rows: DataFrame, keys: Sequence[str], fan_out: int) -> DataFrame:
    """Repartition by ``keys`` for an aggregation that produces up to ``fan_out`` groups per row of the input files.

    A task holds all its groups in memory. Spark caps the task count at the session's shuffle partitions and
    coalesces them by compressed size, so partitions grow with the input. This function scales the partition count
    instead. Small inputs and inputs that are not file-based use Spark's default partition count.
    """
    spark = rows.sparkSession
    bytes_per_task = int(
        spark.conf.get(BYTES_PER_TASK_SETTING, str(DEFAULT_BYTES_PER_TASK))
    )
    num_partitions = math.ceil(_file_bytes(rows) * fan_out / bytes_per_task)
    if num_partitions <= 1:
        return rows.repartition(*keys)
    return rows.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def _file_bytes(rows: DataFrame) -> float:
    """Estimate the total input size from file metadata, using an evenly spaced sample if there are many files."""
    spark = rows.sparkSession
    files = sorted(rows.inputFiles())
    if not files:
        return 0
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    uri_cls = spark._jvm.java.net.URI
    hadoop_conf = spark._jsc.hadoopConfiguration()
    paths = (
        path_cls(uri_cls(file))
        for file in files[:: math.ceil(len(files) / _MEASURED_FILES)]
    )
    return len(files) * fmean(
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() for path in paths
    )
