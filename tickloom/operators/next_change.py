"""For each tick, find the first later tick of its symbol with a higher price, and the first with a lower one.

Equal prices and equal timestamps never match; ties between candidates are broken by the lowest id.

A range join would pair every tick with all ticks inside its horizon, which is quadratic in the tick
rate. Instead each symbol's series is split into range partitions (pieces) of bounded size, each searched in
O(n log n) with numpy. Matches across partition boundaries are handled in one of two ways:

* Normally the horizon is shorter than a partition. The first ticks of each partition are then replicated
  to the previous one, and the whole operator is one shuffle.
* Without a horizon, or where a burst packs several partitions into one horizon, ticks left
  unmatched in their partition are matched against the running highs and lows of later partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.defaults import HORIZON_SECONDS
from tickloom.functions.times import MICROS_PER_SECOND
from tickloom.operators.ticks import TICK_COLUMNS, partition_ticks
from tickloom.plans.arrow import (
    apply_to_pieces,
    deduplicate_and_sort,
    is_run_start,
    with_columns,
)
from tickloom.plans.pieces import SampledPieces
from tickloom.plans.scratch import materialize

# Negating prices turns the search for a lower price into a search for a higher one.
SIDES = {"higher": 1, "lower": -1}

# Fields available for a match: the wait time, and the matched tick's id and price.
MATCH_FIELDS = {"micros": "bigint", "tick_id": "bigint", "price": "double"}


def next_change(ticks: DataFrame, horizon_seconds: int = HORIZON_SECONDS) -> DataFrame:
    """Return each tick's wait times, ``higher_window`` and ``lower_window``, in seconds rounded half up to 3 decimals.

    Where nothing matches within the horizon, inclusive, the wait is the horizon and ``found_higher``
    or ``found_lower`` is false.
    """
    found_flags = (
        F.isnotnull(f"{side}_micros").alias(f"found_{side}") for side in SIDES
    )
    matched = next_ticks(ticks, horizon_seconds)
    return matched.select(
        "tick_id", "symbol", "event_time", *wait_windows(horizon_seconds), *found_flags
    )


def wait_windows(horizon_seconds: int) -> list[Column]:
    """Build the ``higher_window`` and ``lower_window`` columns for the output of ``next_ticks``."""
    return [
        F.expr(
            f"nvl(({side}_micros + 500) DIV 1000 / 1000, {horizon_seconds}) AS {side}_window"
        )
        for side in SIDES
    ]


def next_ticks(
    ticks: DataFrame,
    horizon_seconds: int | None,
    pieces: SampledPieces | None = None,
    details: Sequence[str] = (),
) -> DataFrame:
    """Return each tick with its ``piece`` and wait times ``higher_micros`` and ``lower_micros``, null if unmatched.

    Including ``tick_id`` or ``price`` in ``details`` adds ``higher_tick_id``, ``lower_price`` and so on.
    Pass ``pieces`` from ``partition_ticks`` to reuse the same partitioning downstream.
    """
    pieces = pieces or partition_ticks(ticks)
    fields = ["micros", *details]
    horizon = None if horizon_seconds is None else horizon_seconds * MICROS_PER_SECOND
    rows = pieces.label_thinned(ticks.select(*TICK_COLUMNS))
    if not pieces.is_split:
        matches = _search_pieces(rows, pieces, horizon, fields)
    elif horizon is not None and not pieces.cuts_closer_than(horizon):
        with_lookback = pieces.with_first_piece(
            rows.withColumnRenamed("piece", "home"), "furthest", -horizon
        )
        replicated = with_lookback.selectExpr(
            *TICK_COLUMNS,
            "posexplode(sequence(home, furthest, -1)) AS (steps_back, piece)",
        )
        matches = _search_pieces(replicated, pieces, horizon, fields).filter(
            "steps_back = 0"
        )
    else:
        local_matches = materialize(_search_pieces(rows, pieces, horizon, fields))
        matches = _search_later_pieces(local_matches, pieces, horizon, fields)
    return matches.select(
        *TICK_COLUMNS,
        "piece",
        *(f"{side}_{field}" for side in SIDES for field in fields),
    )


def matches_first(side: str) -> Column:
    """Return whether a row of ``next_ticks`` has a match on this side strictly before any on the other. Never null."""
    (other,) = SIDES.keys() - {side}
    return F.expr(
        f"{side}_micros IS NOT NULL AND ({other}_micros IS NULL OR {side}_micros < {other}_micros)"
    )


class MaxSegmentTree:
    """A range-maximum segment tree, padded with infinity so that searches with no match terminate."""

    def __init__(self, values: np.ndarray):
        self._size = 1 << len(values).bit_length()
        self._tree = tree = np.full(2 * self._size, np.inf)
        tree[self._size : self._size + len(values)] = values
        for depth in reversed(range(len(values).bit_length())):
            children = tree[2 << depth : 4 << depth]
            tree[1 << depth : 2 << depth] = np.maximum(children[::2], children[1::2])

    def first_above(self, thresholds: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """For each i, return the first index >= ``starts[i]`` whose value exceeds ``thresholds[i]``, else the length.

        The searches are vectorized: each moves right and up to the first subtree with a greater value, then descends.
        """
        node = starts + self._size
        active = np.arange(len(thresholds))
        while (active := active[self._tree[node[active]] <= thresholds[active]]).size:
            right = node[active] + 1
            node[active] = right // (right & -right)
        active = np.arange(len(thresholds))
        while (active := active[node[active] < self._size]).size:
            left = 2 * node[active]
            node[active] = left + (self._tree[left] <= thresholds[active])
        return node - self._size


def first_above(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each i, return the first index >= ``starts[i]`` whose value exceeds ``values[i]``, else the length."""
    return MaxSegmentTree(values).first_above(values, starts)


def next_instant_indices(series: np.ndarray, times: np.ndarray) -> np.ndarray:
    """For each row, return the index of the next row with a different series or time. Rows must be sorted by both."""
    is_new_instant = is_run_start(series, times)
    return np.append(np.flatnonzero(is_new_instant), len(times))[
        np.cumsum(is_new_instant)
    ]


def _search_pieces(
    rows: DataFrame, pieces: SampledPieces, horizon: int | None, fields: list[str]
) -> DataFrame:
    """Within each partition, find matches and flag the ticks that set a new running high or low for their symbol."""

    def search(piece: pa.Table) -> pa.Table:
        piece = deduplicate_and_sort(piece)
        series, times, prices = (
            piece[name].to_numpy() for name in ("series", "event_time", "price")
        )
        starts = next_instant_indices(series, times)
        series_boundaries = np.flatnonzero(is_run_start(series))[1:]
        new_columns = {}
        for side, sign in SIDES.items():
            signed_prices = sign * prices
            match = first_above(signed_prices, starts)
            waits = times.take(match, mode="clip") - times
            unmatched = (np.append(series, -1)[match] != series) | (
                waits > (np.inf if horizon is None else horizon)
            )
            for field in fields:
                values = (
                    waits
                    if field == "micros"
                    else piece[field].to_numpy().take(match, mode="clip")
                )
                new_columns[f"{side}_{field}"] = pa.array(values, mask=unmatched)
            running_max = np.concatenate(
                [
                    np.maximum.accumulate(part)
                    for part in np.split(signed_prices, series_boundaries)
                ]
            )
            new_columns[f"{side}_record"] = is_run_start(series, running_max)
        return with_columns(piece, **new_columns)

    match_schema = {
        f"{side}_{field}": MATCH_FIELDS[field] for side in SIDES for field in fields
    }
    return apply_to_pieces(
        rows,
        pieces,
        search,
        match_schema | {f"{side}_record": "boolean" for side in SIDES},
    )


def _search_later_pieces(
    local_matches: DataFrame,
    pieces: SampledPieces,
    horizon: int | None,
    fields: list[str],
) -> DataFrame:
    """Fill in matches from later partitions. Ticks that need no lookup are not shuffled again.

    A ``stage`` is one partition, or all the partitions filled by a single timestamp.
    """
    needs_lookup = (
        F.isnull("higher_micros") | F.isnull("lower_micros")
    ) & pieces.continues()
    unmatched_ticks = local_matches.filter(needs_lookup)

    join_key = ["symbol", "piece", "price"]
    queries = pieces.with_first_piece(
        _explode_sides(unmatched_ticks, "{side}_micros IS NULL"), "stage"
    )
    extrema = pieces.with_first_piece(
        _explode_sides(
            local_matches.filter(pieces.continues(reverse=True)), "{side}_record"
        ),
        "stage",
    )
    tick = F.struct(F.unix_micros("event_time").alias("micros"), "tick_id", "price")
    candidates = _first_later_records(
        queries.select(*join_key, "sign", "stage").distinct(),
        extrema.select(*join_key, "sign", "stage", tick.alias("tick")),
        (pieces.count - 1).bit_length(),
    )
    earliest_matches = candidates.groupBy(*join_key).agg(
        *(
            F.min(F.when(F.col("sign") == sign, F.col("match"))).alias(side)
            for side, sign in SIDES.items()
        )
    )

    filled_columns = {}
    for side in SIDES:
        match = F.col(side).withField(
            "micros", F.col(f"{side}.micros") - F.unix_micros("event_time")
        )
        if horizon is not None:
            match = F.when(match["micros"] <= horizon, match)
        filled_columns |= {
            f"{side}_{field}": F.coalesce(f"{side}_{field}", match[field])
            for field in fields
        }
    resolved_ticks = (
        unmatched_ticks.join(earliest_matches, join_key, "left")
        .withColumns(filled_columns)
        .drop(*SIDES)
    )
    return local_matches.filter(~needs_lookup).unionByName(resolved_ticks)


def _explode_sides(rows: DataFrame, condition: str) -> DataFrame:
    """Explode each row into one per side for which the condition holds, adding that side's ``sign``."""
    signs = (
        F.when(F.expr(condition.format(side=side)), sign)
        for side, sign in SIDES.items()
    )
    return rows.withColumn("sign", F.explode(F.array(*signs))).filter(
        F.isnotnull("sign")
    )


def _first_later_records(
    queries: DataFrame, extrema: DataFrame, stage_bits: int
) -> DataFrame:
    """Return a few ``match`` candidates per query; their minimum is the first later high or low beyond its price.

    Stages are the leaves of a binary tree, so any two have exactly one lowest common ancestor (``fork``).
    A query is replicated to the ancestors where its path goes left, and an extremum to those where it goes right.
    At each ancestor, a running minimum in price order finds the earliest extremum beyond each query's price.
    """
    node_rows = materialize(
        queries.unionByName(extrema, allowMissingColumns=True)
        .withColumn("height", F.explode(F.lit(list(range(stage_bits)))))
        .filter("getbit(stage, height) = int(tick IS NOT NULL)")
        .withColumns(
            {
                "fork": F.expr("shiftright(stage, height + 1)"),
                "depth": F.expr("-sign * price"),
            }
        )
    )
    node_pieces = SampledPieces(
        node_rows, ["symbol", "sign", "height", "fork"], "depth", "stage"
    )
    node_rows = node_pieces.label(node_rows.withColumnRenamed("piece", "home"))
    matches = node_pieces.with_running(node_rows, "match", F.min, F.col("tick")).filter(
        F.isnull("tick")
    )
    return matches.withColumn("piece", F.col("home"))
