"""Per-tick exponentially weighted mean and standard deviation."""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.ticks import TICK_COLUMNS, partition_ticks
from tickloom.plans.arrow import (
    apply_to_pieces,
    deduplicate_and_sort,
    is_run_start,
    with_columns,
)

_STATE_FIELDS = {"mean": "double", "variance": "double"}
_SUMMARY_FIELDS = _STATE_FIELDS | {"share": "double"}


def ewma(ticks: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Compute ``ewm_price`` and ``ewm_std`` for each tick over its symbol's full history up to that tick.

    With ``d = price - m``, each tick updates ``m += alpha * d`` and ``v = (1 - alpha) * (v + alpha * d * d)``.
    These are a weighted mean and variance, which can be merged from partial aggregates. Each partition (``piece``)
    of a long series is therefore summarised independently, the summaries are merged into the exact initial state
    of every partition, and the partitions are then processed in parallel.
    """
    if not 0 < alpha < 1:
        raise ValueError("alpha must lie strictly between 0 and 1")
    partitioner = partition_ticks(ticks)
    df = partitioner.label_thinned(ticks.select(*TICK_COLUMNS))
    if partitioner.is_split:
        summaries = apply_to_pieces(
            partitioner.of_split_series(df),
            partitioner,
            partial(_summarise_piece, alpha),
            _SUMMARY_FIELDS,
        )
        initial_states = summaries.groupBy("symbol").applyInArrow(
            _initial_states, "symbol string, piece int, mean double, variance double"
        )
        df = partitioner.attach(df, initial_states)
    else:
        df = df.withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in _STATE_FIELDS.items()}
        )
    smoothed = apply_to_pieces(df, partitioner, partial(_smooth, alpha), _STATE_FIELDS)
    return smoothed.selectExpr(
        "tick_id",
        "symbol",
        "event_time",
        "mean AS ewm_price",
        "sqrt(variance) AS ewm_std",
    )


def _split_by_symbol(piece: pa.Table) -> tuple[pa.Table, list[np.ndarray]]:
    """Return the first row and the price array of each symbol in a sorted partition."""
    start_indices = np.flatnonzero(is_run_start(piece["series"].to_numpy()))
    return piece.take(start_indices), np.split(
        piece["price"].to_numpy(), start_indices[1:]
    )


def _summarise_piece(alpha: float, piece: pa.Table) -> pa.Table:
    """Return each symbol's first tick with the weighted mean and variance of its prices in this partition.

    ``share`` is the weight of those prices in the state at the end of the partition.
    """

    def summarise_prices(prices: np.ndarray) -> tuple[float, float, float]:
        weights = (1 - alpha) ** np.arange(len(prices))[::-1]
        mean = prices[-1] + np.average(prices - prices[-1], weights=weights)
        return (
            mean,
            np.average((prices - mean) ** 2, weights=weights),
            1 - (1 - alpha) ** len(prices),
        )

    first_rows, price_arrays = _split_by_symbol(deduplicate_and_sort(piece))
    return with_columns(
        first_rows,
        **dict(
            zip(
                _SUMMARY_FIELDS,
                np.transpose([summarise_prices(prices) for prices in price_arrays]),
            )
        ),
    )


def _initial_states(summaries: pa.Table) -> pa.Table:
    """Compute each partition's initial state from one symbol's per-partition summaries."""
    summaries = summaries.sort_by("piece")
    mean = summaries["price"][0].as_py()
    variance = 0.0
    means, variances = [], []
    for summary in summaries.select(list(_SUMMARY_FIELDS)).to_pylist():
        means.append(mean)
        variances.append(variance)
        delta = summary["mean"] - mean
        weight = summary["share"]
        mean += weight * delta
        variance = (1 - weight) * (
            variance + weight * delta * delta
        ) + weight * summary["variance"]
    return with_columns(
        summaries.select(["symbol", "piece"]), mean=means, variance=variances
    )


def _smooth(alpha: float, piece: pa.Table) -> pa.Table:
    """Replace each row's initial state (null for a symbol's first partition) with the state after that tick.

    The recurrence runs on price differences, so rounding errors scale with the spread rather than the price level.
    """

    def apply_ewm(initial_value: float, values: np.ndarray) -> np.ndarray:
        return (
            pd.Series(np.append(initial_value, values))
            .ewm(alpha=alpha, adjust=False)
            .mean()
            .to_numpy()[1:]
        )

    piece = deduplicate_and_sort(piece)
    first_rows, price_arrays = _split_by_symbol(piece)
    states = []
    for initial_state, prices in zip(
        first_rows.select(list(_STATE_FIELDS)).to_pylist(), price_arrays
    ):
        price_diffs = np.diff(
            prices,
            prepend=(
                prices[0] if initial_state["mean"] is None else initial_state["mean"]
            ),
        )
        residuals = apply_ewm(0.0, price_diffs / alpha)
        states.append(
            (
                prices - (1 - alpha) * residuals,
                apply_ewm(initial_state["variance"] or 0.0, (1 - alpha) * residuals**2),
            )
        )
    return with_columns(piece, **dict(zip(_STATE_FIELDS, np.hstack(states))))
