"""Incrementally compute the wait time until the next higher and lower price.

Each micro-batch runs the batch operator over its new ticks and the previously processed ticks they may affect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import add_seconds, floor_time
from tickloom.operators.next_change import SIDES, next_ticks, wait_windows
from tickloom.operators.ticks import TICK_COLUMNS

WAIT_RESULT_SCHEMA = "tick_id bigint, symbol string, price double, event_time timestamp, higher_window double, lower_window double"

_WINDOW_COLUMNS = [f"{side}_window" for side in SIDES]


def find_nearby_results(
    stored_results: DataFrame, new_ticks: DataFrame, horizon_seconds: int
) -> DataFrame:
    """Return stored results that may be within one horizon before or after a new tick for the same symbol.

    The time range filter lets the scan skip older files.
    """
    min_time, max_time = (
        F.timestamp_micros(F.lit(micros).cast("bigint"))
        for micros in new_ticks.agg(
            F.unix_micros(F.min("event_time")), F.unix_micros(F.max("event_time"))
        ).first()
    )
    in_range = F.col("event_time").between(
        add_seconds(min_time, -horizon_seconds), add_seconds(max_time, horizon_seconds)
    )
    bucket = floor_time("event_time", horizon_seconds)
    nearby_buckets = F.array(
        *(add_seconds(bucket, offset * horizon_seconds) for offset in (-1, 0, 1))
    )
    affected_keys = new_ticks.select(
        "symbol", F.explode(nearby_buckets).alias("block")
    ).distinct()
    return (
        stored_results.filter(in_range)
        .withColumn("block", bucket)
        .join(affected_keys, affected_keys.columns, "left_semi")
        .drop("block")
    )


def compute_result_updates(
    nearby_results: DataFrame, new_ticks: DataFrame, horizon_seconds: int
) -> DataFrame:
    """Return results for the new ticks, plus updates to any rows from ``find_nearby_results`` that they change.

    A new tick can only shorten a wait time, so the ticks that follow a stored tick do not need to be rescanned.
    """
    ticks = nearby_results.select(*TICK_COLUMNS).union(new_ticks.select(*TICK_COLUMNS))
    results = next_ticks(ticks, horizon_seconds).select(
        *TICK_COLUMNS, *wait_windows(horizon_seconds)
    )
    if nearby_results.isEmpty():
        return results
    return (
        results.join(
            nearby_results.select("tick_id", F.struct(*_WINDOW_COLUMNS).alias("old")),
            "tick_id",
            "left",
        )
        .withColumns(
            {column: F.least(column, f"old.{column}") for column in _WINDOW_COLUMNS}
        )
        .filter(~F.struct(*_WINDOW_COLUMNS).eqNullSafe(F.col("old")))
        .drop("old")
    )


def last_answers(answers: DataFrame) -> DataFrame:
    """Return each tick's latest result, which is its shortest wait. Filters on tick columns push down to the scan."""
    return answers.groupBy(*TICK_COLUMNS).agg(
        *(F.min(column).alias(column) for column in _WINDOW_COLUMNS)
    )
