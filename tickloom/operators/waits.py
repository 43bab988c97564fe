"""Reports on the wait time until the next price change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.defaults import HORIZON_SECONDS
from tickloom.functions.times import MICROS_PER_SECOND, micros_between, window_end
from tickloom.ladder import STANDARD_WINDOWS, WindowSet
from tickloom.operators.next_change import SIDES, matches_first, next_ticks
from tickloom.operators.ticks import partition_ticks
from tickloom.operators.zscore import window_scores
from tickloom.plans.lookup import broadcast_if_small


def wait_summary(
    ticks: DataFrame, window_seconds: int = 300, horizon_seconds: int = HORIZON_SECONDS
) -> DataFrame:
    """Count which side matches first and average the waits per symbol and window, using the horizon if unmatched."""
    mean_waits = (
        F.expr(
            f"avg(nvl({side}_micros, {horizon_seconds * MICROS_PER_SECOND})) / {MICROS_PER_SECOND} AS avg_{side}_window"
        )
        for side in SIDES
    )
    return (
        next_ticks(ticks, horizon_seconds)
        .groupBy("symbol", window_end("event_time", window_seconds).alias("window_end"))
        .agg(
            F.count("*").alias("tick_count"),
            *(F.count_if(matches_first(side)).alias(f"{side}_first") for side in SIDES),
            F.count_if(F.isnull("higher_micros") & F.isnull("lower_micros")).alias(
                "unchanged"
            ),
            *mean_waits,
        )
    )


def wait_survival(
    ticks: DataFrame, horizon_seconds: int = HORIZON_SECONDS
) -> DataFrame:
    """Compute the fraction of ticks still unmatched per symbol, side and whole second up to the horizon.

    Ticks less than a horizon before their symbol's last one are excluded, since their wait may be right-censored.
    """
    pieces = partition_ticks(ticks)
    # Replicate each symbol's last event time per partition, so that the join has no hot key if it must shuffle.
    last_times = (
        pieces.label(ticks)
        .groupBy(*pieces.group)
        .agg(F.max("event_time").alias("last_time"))
        .withColumn("last_time", F.max("last_time").over(pieces.series()))
    )
    wait_seconds_exprs = (
        f"'{side}', ({side}_micros + {MICROS_PER_SECOND - 1}) DIV {MICROS_PER_SECOND}"
        for side in SIDES
    )
    histogram = (
        next_ticks(ticks, horizon_seconds, pieces)
        .join(broadcast_if_small(last_times), pieces.group)
        .filter(
            micros_between("event_time", "last_time")
            >= horizon_seconds * MICROS_PER_SECOND
        )
        .selectExpr(
            "symbol", f"stack(2, {', '.join(wait_seconds_exprs)}) AS (side, waited)"
        )
        .groupBy("symbol", "side", "waited")
        .agg(F.count("*").alias("ticks"))
    )
    return (
        histogram.withColumn(
            "wait_seconds", F.explode(F.sequence(F.lit(1), F.lit(horizon_seconds)))
        )
        .groupBy("symbol", "side", "wait_seconds")
        .agg(
            F.sum("ticks").alias("observed_count"),
            F.expr("sum(if(waited <= wait_seconds, ticks, 0))").alias("changed_count"),
        )
        .withColumn("share_waiting", F.expr("1 - changed_count / observed_count"))
    )


def moves_by_zscore(
    ticks: DataFrame,
    ladder: WindowSet = STANDARD_WINDOWS,
    horizon_seconds: int = HORIZON_SECONDS,
) -> DataFrame:
    """Count scored ticks by the direction of their next move, per window label and integer z-score band (-4 to 3)."""
    indicators = {"case_count": F.lit(1)} | {
        f"{side}_first": matches_first(side).cast("int") for side in SIDES
    }
    band = F.expr("int(greatest(-4, least(3, floor(round(zscore_price, 6)))))")
    return (
        window_scores(next_ticks(ticks, horizon_seconds), ladder, **indicators)
        .filter(F.isnotnull("zscore_price"))
        .groupBy("window_label", band.alias("z_band"))
        .agg(*(F.sum(name).alias(name) for name in indicators))
        .withColumn("undecided", F.expr("case_count - higher_first - lower_first"))
    )
