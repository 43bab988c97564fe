"""Queries for resampled prices, technical indicators and market models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.models import backtest, reversion, volatility
from tickloom.operators import indicators, resample
from tickloom.queries import inputs


def price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build OHLC candles per symbol for the six window lengths."""
    return resample.candles(inputs.read_archived_ticks(spark, data_dir))


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted average price (TWAP) per minute, so that polling bursts do not bias the mean."""
    twap_df = resample.time_weighted_prices(inputs.read_archived_ticks(spark, data_dir))
    return twap_df.withColumnRenamed("period_start", "minute_start")


def price_grid_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample ticks to a one-second grid, forward-filling prices across short gaps."""
    return resample.forward_fill_grid(inputs.read_archived_ticks(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized volatility from one-second returns for the six window lengths."""
    return indicators.realized_volatility(inputs.read_archived_ticks(spark, data_dir))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crossovers between each symbol's one-minute and five-minute moving averages."""
    return indicators.crossovers(inputs.read_archived_ticks(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum intraday drawdown per symbol."""
    return indicators.max_drawdowns(inputs.read_archived_ticks(spark, data_dir))


def mean_reversion_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the 30-second forward return on the z-score, per symbol and window length."""
    return reversion.fit_mean_reversion(inputs.read_archived_ticks(spark, data_dir))


def volatility_forecast(
    spark: SparkSession, data_dir: str, train_before: datetime = inputs.TRAINING_END
) -> DataFrame:
    """Train a model and forecast each symbol's relative standard deviation in the next five-minute window."""
    return volatility.forecast_volatility(
        inputs.read_archived_ticks(spark, data_dir), train_before
    )


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster five-minute windows into four regimes by volatility and tick activity."""
    return volatility.volatility_regimes(inputs.read_archived_ticks(spark, data_dir))


def zscore_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a mean-reversion strategy on stored z-scores and archived prices, and return every trade."""
    return backtest.simulate_trades(
        inputs.read_stored_documents(spark, data_dir),
        inputs.read_archived_ticks(spark, data_dir),
    )
