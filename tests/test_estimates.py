"""Compare sketch estimates with exact results and evaluate models on held-out data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import BASE_TIME, timestamp_at
from tickloom.ladder import label_seconds
from tickloom.models.next_move import predict_next_moves
from tickloom.models.volatility import forecast_volatility
from tickloom.operators import decode
from tickloom.queries import health, inputs, market, stats, waits


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def compute_window_ends(timestamps: pd.Series, label: str) -> pd.Series:
    duration = pd.Timedelta(seconds=label_seconds(label))
    return timestamps.dt.floor(duration) + duration


def assert_near_rank(
    observations: pd.Series, estimate: float, quantile: float, tolerance: float
) -> None:
    min_rank = (observations < estimate).sum() + 1
    max_rank = (observations <= estimate).sum()
    max_rank_error = tolerance * len(observations) + 1
    assert min_rank <= max_rank, "the estimate is none of the values"
    assert (
        min_rank - max_rank_error
        <= quantile * len(observations)
        <= max_rank + max_rank_error
    )


def test_price_quantile_rank_error_is_within_one_percent(spark, data_dir):
    ticks = to_pandas(inputs.read_archived_ticks(spark, data_dir))
    estimates = to_pandas(stats.approx_price_quantiles(spark, data_dir))
    for label in ("15m", "30m", "1h"):
        prices_by_window = dict(
            list(
                ticks.groupby(
                    ["symbol", compute_window_ends(ticks.event_time, label)]
                ).price
            )
        )
        for row in estimates[estimates.window_label == label].itertuples():
            prices = prices_by_window.pop((row.symbol, row.window_end))
            assert row.tick_count == len(prices)
            for percentile in (5, 25, 50, 75, 95):
                assert_near_rank(
                    prices, getattr(row, f"p{percentile:02d}"), percentile / 100, 0.01
                )
        assert not prices_by_window


def test_delay_quantile_rank_error_is_within_tolerance(spark, data_dir):
    ticks = to_pandas(
        decode.message_ticks(
            decode.decode_ticks(inputs.topic(data_dir, "tick_messages").read(spark))
        )
    )
    delay_micros = (ticks.arrived_at - ticks.event_time) // pd.Timedelta(microseconds=1)
    delays_by_window = dict(
        list(delay_micros.groupby(compute_window_ends(ticks.arrived_at, "15m")))
    )
    for row in to_pandas(health.approx_delay_quantiles(spark, data_dir)).itertuples():
        delays = delays_by_window.pop(row.window_end)
        assert (row.tick_count, row.over_allowance) == (
            len(delays),
            (delays > 10_000_000).sum(),
        )
        for percentile in (50, 95, 99):
            assert_near_rank(
                delays, getattr(row, f"p{percentile}_micros"), percentile / 100, 0.002
            )
    assert not delays_by_window


def test_approx_distinct_price_counts_are_within_five_percent(spark, data_dir):
    ticks = to_pandas(inputs.read_archived_ticks(spark, data_dir))
    hours = ticks.event_time.dt.floor("1h")
    estimates = to_pandas(health.approx_price_levels(spark, data_dir))
    assert estimates.tick_count.sum() == len(ticks)
    for row in estimates.itertuples():
        for estimate, hour_filter in (
            (row.hour_levels, hours.eq),
            (row.levels_so_far, hours.le),
        ):
            exact_count = ticks.price[
                (ticks.symbol == row.symbol) & hour_filter(row.hour_start)
            ].nunique()
            assert abs(estimate - exact_count) <= 0.05 * exact_count + 2


def test_next_move_classifier_beats_random_baseline(spark, data_dir):
    predictions = to_pandas(waits.next_move_classifier(spark, data_dir))
    assert predictions.p_higher.between(0, 1).all()
    predictions = predictions.dropna(subset="label")
    n_pos = (predictions.label == 1).sum()
    n_neg = (predictions.label == 0).sum()
    roc_auc = (
        predictions.p_higher.rank()[predictions.label == 1].sum()
        - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert roc_auc >= 0.62
    assert ((predictions.p_higher - predictions.label) ** 2).mean() <= 0.245


def test_volatility_forecast_beats_previous_window_baseline(spark, data_dir):
    forecasts = to_pandas(market.volatility_forecast(spark, data_dir))
    mae = (
        forecasts[["forecast", "baseline"]]
        .sub(forecasts.log_volatility, axis=0)
        .abs()
        .mean()
    )
    assert len(forecasts) >= 200
    assert mae.forecast <= 0.95 * mae.baseline


@pytest.mark.parametrize(
    ("predict", "key", "prediction"),
    [
        (predict_next_moves, ["tick_id"], "p_higher"),
        (forecast_volatility, ["symbol", "window_end"], "forecast"),
    ],
)
def test_predictions_have_no_lookahead_bias(spark, data_root, predict, key, prediction):
    ticks_df = inputs.read_archived_ticks(spark, str(data_root / "sf0.001"))
    prefix_predictions = to_pandas(
        predict(ticks_df.where(F.col("event_time") < timestamp_at(450)), BASE_TIME)
    ).set_index(key)[prediction]
    full_predictions = to_pandas(predict(ticks_df, BASE_TIME)).set_index(key)[
        prediction
    ]
    assert len(prefix_predictions) > 0
    np.testing.assert_allclose(
        prefix_predictions, full_predictions[prefix_predictions.index], rtol=1e-6
    )


def test_regime_clusters_are_compact_and_ordered_by_volatility(spark, data_dir):
    windows = to_pandas(market.volatility_regimes(spark, data_dir))
    features = pd.DataFrame(
        {"volatility": windows.log_volatility, "activity": np.log(windows.tick_count)}
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(windows.regime).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.sort_values("volatility").index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == windows.regime).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(features)), windows.regime].sum()
        <= (features.to_numpy() ** 2).sum() / 2
    )
