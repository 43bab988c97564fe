"""Reports and alerts on published z-scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.scores import publish_alerts
from tickloom.operators import anomalies
from tickloom.operators.documents import latest_documents, latest_scores
from tickloom.queries import inputs
from tickloom.sources import TopicFolder


def zscore_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the six collections to wide format, with one row per symbol and timestamp."""
    return anomalies.pivot_zscores(
        latest_documents(inputs.read_stored_documents(spark, data_dir))
    )


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most extreme z-scores per window length and hour."""
    return anomalies.top_anomalies(
        latest_scores(inputs.read_stored_documents(spark, data_dir))
    )


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive extreme z-scores with the same sign into episodes."""
    return anomalies.find_episodes(
        latest_scores(inputs.read_stored_documents(spark, data_dir))
    )


def zscore_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often scores are missing or extreme per symbol and window, for tuning alert thresholds."""
    return anomalies.calibration_stats(
        latest_documents(inputs.read_stored_documents(spark, data_dir))
    )


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate z-scores across symbols per timestamp to distinguish market-wide moves from isolated anomalies."""
    return anomalies.market_breadth(
        latest_scores(inputs.read_stored_documents(spark, data_dir))
    )


def stream_zscore_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a symbol's z-scores become extreme, suppressing repeats while they remain so."""
    out_dir, options = inputs.prepare_backlog_run(spark, "zscore-alerts")
    alerts_topic = TopicFolder(f"{out_dir}/alerts")
    publish_alerts(
        spark, inputs.topic(data_dir, "zscore_messages"), alerts_topic, options
    ).run()
    alert_schema = (
        "symbol string, timestamp timestamp, window_count int, peak_abs_zscore double"
    )
    alerts = inputs.published(spark, alerts_topic, alert_schema)
    return alerts.drop("message_id", "value").withColumnRenamed(
        "timestamp", "alerted_at"
    )
