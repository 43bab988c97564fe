"""Verify that high-cardinality aggregations scale task count, rather than task size, with the input."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import TICK_SCHEMA, timestamp_at, make_table
from tests.compare import assert_matches_sql
from tickloom.plans.sizing import BYTES_PER_TASK_SETTING, spread_by_size
from tickloom.queries import catalogue
from tickloom.session import default_settings


@pytest.fixture(autouse=True)
def small_tasks(spark) -> Iterator[None]:
    with default_settings(
        spark,
        {BYTES_PER_TASK_SETTING: "16000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield


def write_ticks(data_dir: Path, num_ticks: int) -> Path:
    data_dir.mkdir()
    rows = [
        (i, f"S{i % 200}", float(i % 17), timestamp_at(7 * i), timestamp_at(7 * i + 1))
        for i in range(num_ticks)
    ]
    pq.write_table(make_table(rows, TICK_SCHEMA), data_dir / "price_ticks.parquet")
    return data_dir


def max_rows_per_partition(df: DataFrame) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize(
    "lengths", [[5, 30, 3600], [7, 11, 3600]], ids=["nested", "long cycle"]
)
def test_windows_per_partition_stay_bounded_as_input_grows(spark, tmp_path, lengths):
    window_config = {
        "rung_id": [1, 2, 3],
        "ladder_name": ["own"] * 3,
        "window_label": list("abc"),
        "window_seconds": lengths,
    }
    max_partition_sizes = []
    for num_ticks in (1000, 8000):
        data_dir = write_ticks(tmp_path / f"{num_ticks} ticks", num_ticks)
        pq.write_table(pa.table(window_config), data_dir / "ladder_rungs.parquet")
        max_partition_sizes.append(
            max_rows_per_partition(
                catalogue()["moving_stats_by_ladder"](spark, str(data_dir))
            )
        )
    assert max_partition_sizes[1] < 2 * max_partition_sizes[0]
    assert_matches_sql(spark, "moving_stats_by_ladder", data_dir)


def test_size_estimate_includes_unsampled_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tickloom.plans.sizing._MEASURED_FILES", 3)
    for i in range(10):
        (tmp_path / f"{i}% of it.txt").write_text("x" * 16000)
    assert (
        spread_by_size(
            spark.read.text(str(tmp_path)), ["value"], fan_out=2
        ).rdd.getNumPartitions()
        == 20
    )


def max_tasks_per_stage(spark: SparkSession, query_name: str, data_dir: Path) -> int:
    """Check the query against its reference SQL and return the highest task count of any stage."""
    spark_context = spark.sparkContext
    tracker = spark_context.statusTracker()
    spark_context.setLocalProperty("spark.jobGroup.id", str(data_dir))
    try:
        assert_matches_sql(spark, query_name, data_dir)
    finally:
        spark_context.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(data_dir)))
    return max(
        stage.numTasks
        for job in jobs
        for stage in map(tracker.getStageInfo, job.stageIds)
        if stage
    )


def test_tick_conflicts_task_count_scales_with_input_size(spark, tmp_path):
    small_input_tasks = max_tasks_per_stage(
        spark, "tick_conflicts", write_ticks(tmp_path / "small", 1000)
    )
    large_input_tasks = max_tasks_per_stage(
        spark, "tick_conflicts", write_ticks(tmp_path / "large", 8000)
    )
    assert large_input_tasks > 6 * small_input_tasks


def test_hot_ids_and_timestamps_do_not_cause_partition_skew(
    spark, small_pieces, tmp_path, monkeypatch
):
    repartitioned_dfs = []

    def spy_spread_by_size(df: DataFrame, *args, **kwargs) -> DataFrame:
        repartitioned_dfs.append(spread_by_size(df, *args, **kwargs))
        return repartitioned_dfs[-1]

    monkeypatch.setattr(
        "tickloom.operators.feed_quality.spread_by_size", spy_spread_by_size
    )
    rows = [(-1, "COPIED", 1.0, timestamp_at(0), timestamp_at(0))] * 500 + [
        (-2, "COPIED", 1.0, timestamp_at(1), timestamp_at(0))
    ]
    rows += [
        (i, "STUCK", float(i % 300), timestamp_at(0), timestamp_at(20 * i))
        for i in range(500)
    ]
    pq.write_table(make_table(rows, TICK_SCHEMA), tmp_path / "price_ticks.parquet")
    assert assert_matches_sql(spark, "tick_conflicts", tmp_path) == 3
    assert max_rows_per_partition(*repartitioned_dfs) < 250
