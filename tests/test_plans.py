"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import values
from tickloom.operators import decode
from tickloom.plans import lookup
from tickloom.plans.scratch import shared_folder
from tickloom.queries import catalogue, inputs
from tickloom.session import default_settings

# Expected (tick scan count, shuffle count) for each query.
PLAN_BUDGETS = {
    "second_avg_price": (1, 1),
    "zscore_backfill": (1, 2),
    "sliding_stats": (1, 2),
    "price_candles": (1, 2),
    "approx_price_quantiles": (1, 2),
    "sigma_clipped_stats": (1, 1),
    "next_change_backfill": (1, 1),
    "tick_trailing_zscore": (1, 1),
}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", PLAN_BUDGETS)
def test_ticks_are_scanned_once_with_column_pruning_and_predicate_pushdown(
    spark, data_root, plan_of, name
):
    plan = plan_of(catalogue()[name](spark, str(data_root / "sf0.1")))
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert (operators.count("Scan"), operators.count("Exchange")) == PLAN_BUDGETS[name]
    assert not [
        op
        for op in operators
        if "Join" in op or op in ("CartesianProduct", "BatchEvalPython")
    ]
    assert re.search(r"PushedFilters: .*LessThan\(price", plan)
    assert "arrived_at" not in plan and "SinglePartition" not in plan


def test_conflicts_are_counted_in_one_scan(spark, data_root, plan_of):
    plan = plan_of(catalogue()["tick_conflicts"](spark, str(data_root / "sf0.001")))
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert (
        operators.count("Scan"),
        operators.count("Exchange"),
        operators.count("Sort"),
    ) == (1, 3, 0)


def test_filtering_decoded_ticks_does_not_reparse_json(spark, data_root, plan_of):
    messages_df = inputs.topic(str(data_root / "sf0.001"), "tick_messages").read(spark)
    assert (
        plan_of(
            decode.message_ticks(decode.decode_ticks(messages_df)).filter("price > 0")
        ).count("from_json")
        == 1
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    df = spark.range(1000).withColumn("key", F.lit(1))
    lookup_df = spark.range(3).toDF("key")
    with default_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        partition_sizes = (
            lookup.salted_join(df, lookup_df, ["key"], "id")
            .groupBy(F.spark_partition_id())
            .count()
            .toArrow()["count"]
        )
    assert sum(partition_sizes.to_pylist()) == 1000
    assert max(partition_sizes.to_pylist()) < 500


def test_counted_lookup_salts_hot_keys_and_preserves_all_rows(spark, monkeypatch):
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 10)
    monkeypatch.setattr(lookup, "_HOT_KEYS", 1)
    df = spark.range(1000).selectExpr(
        "id", "CASE WHEN id >= 100 THEN -1 WHEN id >= 50 THEN -2 ELSE id END AS key"
    )
    lookup_df = (
        df.groupBy("key")
        .agg(F.count("*").alias("uses"), F.min("id").alias("least"))
        .filter("key != 7")
    )
    with default_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        actual = values(
            lookup.look_up_counted(df, lookup_df, "key", "id", "left"),
            "id",
            "least",
            "spark_partition_id()",
        )
    assert [row[:2] for row in actual] == list(
        enumerate([*range(7), None, *range(8, 50), *[50] * 50, *[100] * 900])
    )
    assert max(Counter(row[2] for row in actual).values()) < 500


def test_broadcasts_only_tables_within_size_threshold(spark, plan_of, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 1000)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for length, should_broadcast in ((10, True), (1000, False)):
            lookup_df = lookup.broadcast_if_small(
                spark.range(2).withColumn("symbol", F.lit("x" * length))
            )
            assert (
                "Broadcast" in plan_of(spark.range(9).join(lookup_df, "id"))
            ) == should_broadcast


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
