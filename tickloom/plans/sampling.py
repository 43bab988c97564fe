"""Detect groups that are too large for one task by sampling a fixed fraction of the rows.

The sample only determines how work is partitioned. Results never depend on it.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.plans.lookup import broadcast_if_small
from tickloom.plans.scratch import materialize

# Approximate maximum number of rows of a series that one task scans in order.
ROWS_PER_PIECE_SETTING = "spark.tickloom.rowsPerPiece"
DEFAULT_ROWS_PER_PIECE = 500_000

# Approximate maximum number of values per group to collect into an array.
VALUES_PER_GROUP_SETTING = "spark.tickloom.valuesPerGroup"
DEFAULT_VALUES_PER_GROUP = 1_000_000

SAMPLES_PER_PIECE = 256
_SEED = 17


class Sample(NamedTuple):
    """Sampled rows and the number of samples that represent one piece."""

    rows: DataFrame
    per_piece: int


def rows_per_piece(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_PIECE_SETTING, str(DEFAULT_ROWS_PER_PIECE)))


def values_per_group(spark: SparkSession) -> int:
    return int(spark.conf.get(VALUES_PER_GROUP_SETTING, str(DEFAULT_VALUES_PER_GROUP)))


def take_sample(df: DataFrame, piece_size: int) -> Sample:
    """Take a uniform sample sized for pieces of ``piece_size`` rows."""
    samples_per_piece = min(SAMPLES_PER_PIECE, piece_size)
    return Sample(df.sample(samples_per_piece / piece_size, _SEED), samples_per_piece)


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of groups that fit in one task and the rows of skewed groups (``None`` if all fit)."""
    group_hash = F.xxhash64(*keys)
    sample = take_sample(
        df.select(group_hash.alias("crowded_group")), values_per_group(df.sparkSession)
    )
    group_counts = sample.rows.groupBy("crowded_group").count()
    skewed_groups = materialize(
        group_counts.filter(F.col("count") > sample.per_piece).drop("count")
    )
    if skewed_groups.isEmpty():
        return df, None
    skewed_groups = broadcast_if_small(skewed_groups)
    join_condition = group_hash == F.col("crowded_group")
    return df.join(skewed_groups, join_condition, "left_anti"), df.join(
        skewed_groups, join_condition, "left_semi"
    )
