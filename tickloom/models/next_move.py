"""Predict whether a tick's next price change is upward."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.defaults import HORIZON_SECONDS
from tickloom.models.linear import dot_product
from tickloom.operators.next_change import matches_first, next_ticks
from tickloom.operators.ticks import TICK_COLUMNS, partition_ticks
from tickloom.plans.scratch import materialize

# Number of previous ticks used to build the features.
LOOKBACK_TICKS = 12


def predict_next_moves(
    ticks: DataFrame, train_before: datetime, horizon_seconds: int = HORIZON_SECONDS
) -> DataFrame:
    """Return the true ``label`` and predicted probability ``p_higher`` for each tick at or after ``train_before``.

    The label is 1 if the first price change within the horizon is upward, 0 if it is downward, and null otherwise.
    Quotes oscillate around a slow-moving mean, so a price above recent prices tends to fall next. A logistic
    regression models this effect, trained on ticks whose label was known before ``train_before``.
    """
    partitioner = partition_ticks(ticks)
    label = F.when(matches_first("higher"), 1).when(matches_first("lower"), 0)
    label_known_at = F.timestamp_micros(
        F.unix_micros("event_time") + F.least("higher_micros", "lower_micros")
    )
    labelled = next_ticks(ticks, horizon_seconds, partitioner).select(
        *TICK_COLUMNS,
        "piece",
        label.alias("label"),
        (label_known_at < train_before).alias("is_settled"),
    )
    labelled = materialize(labelled)

    def with_features(df: DataFrame) -> DataFrame:
        return partitioner.with_recent(
            df, "recent", F.col("price"), LOOKBACK_TICKS
        ).withColumn("features", _build_features())

    # The features have bounded cardinality, so the aggregated training set is bounded regardless of the tick count.
    history = with_features(labelled.filter(F.col("event_time") < train_before))
    training = materialize(
        history.filter("is_settled AND label IS NOT NULL")
        .groupBy("label", "features")
        .count()
    )
    log_odds = F.lit(0.0)
    if training.agg(F.min("label") < F.max("label")).first()[0]:
        estimator = LogisticRegression(
            weightCol="count", regParam=0.01, tol=1e-4, fitIntercept=False
        )
        model = estimator.fit(
            training.withColumn("features", array_to_vector("features"))
        )
        log_odds = dot_product("features", model.coefficients)
    holdout = with_features(labelled).filter(F.col("event_time") >= train_before)
    return holdout.select(
        "tick_id", "symbol", "label", (1 / (1 + F.exp(-log_odds))).alias("p_higher")
    )


def _build_features() -> Column:
    """Return the sign of the price change over each lag. Signs are scale-invariant and robust to outliers."""
    signs = (
        f"tinyint(nvl(sign(price - try_element_at(recent, -{lag})), 0))"
        for lag in range(1, LOOKBACK_TICKS + 1)
    )
    return F.expr(f"array({', '.join(signs)})")
