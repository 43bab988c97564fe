"""Reports on stored z-scores. Inputs have one row per ``symbol``, ``window_label`` and ``scored_at``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, MICROS_PER_SECOND, floor_time, micros_between
from tickloom.ladder import STANDARD_WINDOWS, WindowSet
from tickloom.plans.pieces import SampledPieces
from tickloom.plans.quantiles import Quantile, aggregate_with_quantiles
from tickloom.plans.runs import find_runs
from tickloom.plans.scratch import materialize

# Minimum absolute z-score that counts as an anomaly.
ANOMALY_ZSCORE = 2.0


def pivot_zscores(
    documents: DataFrame, windows: WindowSet = STANDARD_WINDOWS
) -> DataFrame:
    """Pivot to one row per symbol and timestamp, with a ``z_<label>`` per window and a ``labels_present`` count."""
    score_columns = (
        F.max(F.when(F.col("window_label") == label, F.col("zscore_price"))).alias(
            f"z_{label}"
        )
        for label in windows.labels
    )
    return (
        documents.filter(windows.has(F.col("window_label")))
        .groupBy("symbol", "scored_at")
        .agg(*score_columns, F.count("*").cast("int").alias("labels_present"))
    )


def top_anomalies(scores: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` z-scores by absolute value for each window label and hour.

    Spark applies the per-group limit in each task before the shuffle.
    """
    rank_window = Window.partitionBy("window_label", "hour_start").orderBy(
        F.abs("zscore_price").desc(), "scored_at", "document_id"
    )
    return (
        scores.withColumn("hour_start", floor_time("scored_at", HOUR))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .select(
            "window_label",
            "hour_start",
            "position",
            "document_id",
            "symbol",
            "scored_at",
            "zscore_price",
        )
    )


def find_episodes(
    scores: DataFrame,
    windows: WindowSet = STANDARD_WINDOWS,
    threshold: float = ANOMALY_ZSCORE,
) -> DataFrame:
    """Find runs of same-sign anomalies in consecutive windows for each symbol and window label."""

    def is_same_episode(a: Column, b: Column) -> Column:
        step_micros = (
            windows.seconds_of(F.col("window_label")).cast("bigint") * MICROS_PER_SECOND
        )
        return ((a.zscore_price > 0) == (b.zscore_price > 0)) & (
            micros_between(a.scored_at, b.scored_at) == step_micros
        )

    is_anomaly = windows.has(F.col("window_label")) & (
        F.abs("zscore_price") >= threshold
    )
    anomalies = materialize(
        scores.filter(is_anomaly).select(
            "symbol", "window_label", "scored_at", "zscore_price"
        )
    )
    partitioner = SampledPieces(anomalies, ["symbol", "window_label"], "scored_at")
    return find_runs(
        partitioner.label(anomalies), partitioner, "zscore_price", is_same_episode
    ).selectExpr(
        "symbol",
        "window_label",
        "first.scored_at AS started_at",
        "last.scored_at AS ended_at",
        "size AS score_count",
        "if(first.zscore_price > 0, 'up', 'down') AS direction",
        "sign(first.zscore_price) * peak AS peak_zscore",
    )


def calibration_stats(documents: DataFrame) -> DataFrame:
    """Report how often scores are missing or extreme for each symbol and window label.

    Includes the exact median z-score and the exact 95th percentile of absolute z-scores.
    """
    zscore = F.col("zscore_price")
    abs_zscore = F.abs("zscore_price")
    return aggregate_with_quantiles(
        documents.select("symbol", "window_label", "zscore_price"),
        ["symbol", "window_label"],
        [
            F.count("*").alias("document_count"),
            F.count(zscore).alias("score_count"),
            *(
                F.avg((abs_zscore >= threshold).cast("int")).alias(
                    f"share_beyond_{threshold}"
                )
                for threshold in (2, 3)
            ),
        ],
        median_zscore=Quantile(zscore),
        p95_abs=Quantile(abs_zscore, percent=95),
    )


def market_breadth(scores: DataFrame, threshold: float = ANOMALY_ZSCORE) -> DataFrame:
    """Count anomalous symbols in each direction and compute the exact median score per window label and timestamp."""
    zscore = F.col("zscore_price")
    return aggregate_with_quantiles(
        scores.select("window_label", "scored_at", "zscore_price"),
        ["window_label", "scored_at"],
        [
            F.count("*").alias("symbol_count"),
            F.count_if(zscore >= threshold).alias("above_count"),
            F.count_if(zscore <= -threshold).alias("below_count"),
        ],
        median_zscore=Quantile(zscore),
    )
