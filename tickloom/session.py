"""SparkSession setup for the jobs. The library also works with an externally created session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default encoding, this supports predicate pushdown, so time filters can skip Parquet row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Arrow batches of ticks are already bounded by row count. Disabling the byte limit avoids per-row size checks.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
}

# Disable the Spark UI and clean up checkpoints that a long-running job no longer references.
_CONTEXT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "tickloom", settings: Mapping[str, str] = RECOMMENDED_SETTINGS
) -> SparkSession:
    """Get or create a session, applying any ``settings`` not already set through ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=_CONTEXT_SETTINGS)
        .getOrCreate()
    )
    _apply_missing_settings(spark, settings)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any ``settings`` not already set on the session, and unset them on exit."""
    applied_keys = _apply_missing_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _apply_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys
