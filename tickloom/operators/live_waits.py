"""Wait times to the next higher and lower price, as seen by a streaming consumer with bounded state per symbol.

A tick stays in state from its arrival until a later arrival of its symbol has an event time more than a horizon
after its own. Two ticks can match only if they are in state at the same time. Late ticks therefore always get a
result, and event time advances independently for each symbol.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.defaults import HORIZON_SECONDS
from tickloom.functions.times import MICROS_PER_SECOND
from tickloom.operators.next_change import SIDES, MaxSegmentTree, next_instant_indices
from tickloom.plans.arrow import apply_to_pieces, with_columns
from tickloom.plans.pieces import SampledPieces

_ADDED_COLUMNS = {
    "higher_micros": "bigint",
    "lower_micros": "bigint",
    "is_remembered": "boolean",
}


def waits_in_arrival_order(
    ticks: DataFrame, horizon_seconds: int = HORIZON_SECONDS
) -> DataFrame:
    """Add ``higher_micros``, ``lower_micros`` and ``is_remembered`` (still in state after the last arrival).

    Arrival order is ``arrived_at``, then ``tick_id``. High-volume symbols are split into range partitions (pieces).
    A tick still in state at the end of its partition is replicated to the following ones until it is evicted.
    """
    horizon = horizon_seconds * MICROS_PER_SECOND
    pieces = SampledPieces(ticks, ["symbol"], "arrived_at", "tick_id")
    rows = pieces.label(ticks)
    search = partial(_search_piece, horizon)
    if not pieces.is_split:
        return apply_to_pieces(rows, pieces, search, _ADDED_COLUMNS).drop("piece")
    matches = apply_to_pieces(
        rows.unionByName(_replicate_boundary_rows(rows, pieces, horizon)),
        pieces,
        search,
        _ADDED_COLUMNS,
    )
    return matches.groupBy(ticks.columns).agg(
        *(F.min(name).alias(name) for name in _ADDED_COLUMNS)
    )


def _replicate_boundary_rows(
    rows: DataFrame, pieces: SampledPieces, horizon: int
) -> DataFrame:
    rows = pieces.of_split_series(rows)
    event_micros = F.unix_micros("event_time")
    max_times = rows.groupBy(*pieces.group).agg(F.max(event_micros).alias("peak"))
    max_times = max_times.groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct("piece", "peak"))).alias("peaks")
    )
    eviction_piece = F.get(
        F.filter("ahead", lambda later: later.peak > event_micros + horizon), 0
    ).piece
    return (
        pieces.spread(rows)
        .withColumn(
            "newest_since", F.max(event_micros).over(pieces.within(reverse=True))
        )
        .filter(F.col("newest_since") <= event_micros + horizon)
        .join(max_times, "symbol")
        .withColumn(
            "ahead", F.filter("peaks", lambda later: later.piece > F.col("piece"))
        )
        .withColumn("last_piece", F.coalesce(eviction_piece, F.lit(pieces.count)))
        .withColumn(
            "piece",
            F.explode(
                F.filter("ahead.piece", lambda piece: piece <= F.col("last_piece"))
            ),
        )
        .select(rows.columns)
    )


def _search_piece(horizon: int, piece: pa.Table) -> pa.Table:
    series = piece["symbol"].combine_chunks().dictionary_encode().indices.to_numpy()
    time_order = np.lexsort([piece["event_time"].to_numpy(), series])
    piece = piece.take(time_order)
    series = series[time_order]
    times = piece["event_time"].to_numpy()
    prices = piece["price"].to_numpy()
    padded_series = np.append(series, -1)

    # Each series has the same index range in both sort orders. Times are compared by rank, which is exact as a double.
    arrival_order = np.lexsort(
        [piece["tick_id"].to_numpy(), piece["arrived_at"].to_numpy(), series]
    )
    time_rank, expiry_rank = np.searchsorted(
        np.sort(times), [times, times + horizon], side="right"
    )
    arrival_pos = np.argsort(arrival_order)
    eviction_pos = MaxSegmentTree(time_rank[arrival_order]).first_above(
        expiry_rank, arrival_pos + 1
    )

    new_columns = {"is_remembered": padded_series[eviction_pos] != series}
    for side, sign in SIDES.items():
        tree = MaxSegmentTree(sign * prices)
        waits = np.zeros(len(times), np.int64)
        pending = np.arange(len(times))
        starts = next_instant_indices(series, times)
        while len(pending):
            match = tree.first_above(sign * prices[pending], starts)
            wait = times.take(match, mode="clip") - times[pending]
            in_horizon = (padded_series[match] == series[pending]) & (wait <= horizon)
            pending = pending[in_horizon]
            match = match[in_horizon]
            wait = wait[in_horizon]
            overlaps = (arrival_pos[match] < eviction_pos[pending]) & (
                arrival_pos[pending] < eviction_pos[match]
            )
            waits[pending[overlaps]] = wait[overlaps]
            pending = pending[~overlaps]
            starts = match[~overlaps] + 1
        new_columns[f"{side}_micros"] = pa.array(waits, mask=waits == 0)
    return with_columns(piece, **new_columns)
