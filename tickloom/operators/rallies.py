"""Rallies: chains that link each tick to its next higher price until there is none within the horizon."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.defaults import HORIZON_SECONDS
from tickloom.functions.times import MICROS_PER_SECOND
from tickloom.operators.next_change import next_ticks
from tickloom.operators.ticks import TICK_COLUMNS, partition_ticks
from tickloom.plans.arrow import apply_to_pieces, with_columns
from tickloom.plans.lookup import salted_join
from tickloom.plans.scratch import materialize

# Traversal state of a chain. An open chain ends at a tick in a later partition and may continue from there.
_CHAIN_FIELDS = {
    "hops": "bigint",
    "micros": "bigint",
    "end_tick_id": "bigint",
    "end_price": "double",
    "is_open": "boolean",
}


def rally_chains(ticks: DataFrame, horizon_seconds: int = HORIZON_SECONDS) -> DataFrame:
    """Return each tick with the ``hops``, ``end_tick_id``, ``end_price`` and ``rally_seconds`` of its rally.

    Chains are resolved by pointer doubling: first within each partition, then between the few ticks at
    which chains enter a partition. Both phases take a logarithmic number of steps.
    """
    pieces = partition_ticks(ticks)
    edges = next_ticks(ticks, horizon_seconds, pieces, details=("tick_id", "price"))
    edges = edges.select(
        *TICK_COLUMNS, "piece", "higher_tick_id", "higher_micros", "higher_price"
    )
    chains = apply_to_pieces(
        edges, pieces, _follow_chains_in_piece, _CHAIN_FIELDS
    ).select("tick_id", "symbol", *_CHAIN_FIELDS)
    if pieces.is_split:
        chains = materialize(chains)
        open_chains = chains.filter("is_open")
        entry_ids = open_chains.selectExpr("end_tick_id AS tick_id").distinct()
        entry_chains = materialize(chains.join(entry_ids, "tick_id", "left_semi"))
        while not entry_chains.filter("is_open").isEmpty():
            entry_chains = materialize(_extend_chains(entry_chains, entry_chains))
        chains = _extend_chains(chains, entry_chains)
    seconds = F.col("micros") / MICROS_PER_SECOND
    return chains.select(
        "tick_id",
        "symbol",
        "hops",
        "end_tick_id",
        "end_price",
        seconds.alias("rally_seconds"),
    )


def _follow_chains_in_piece(piece: pa.Table) -> pa.Table:
    piece = piece.sort_by("tick_id")
    ids = piece["tick_id"].to_numpy()
    prices = piece["price"].to_numpy()
    has_next = piece["higher_tick_id"].is_valid().to_numpy()
    next_ids, next_waits, next_prices = (
        piece[f"higher_{field}"].fill_null(0).to_numpy()
        for field in ("tick_id", "micros", "price")
    )
    next_idx = np.searchsorted(ids, next_ids)
    has_local_next = has_next & (ids.take(next_idx, mode="clip") == next_ids)

    tail = np.where(has_local_next, next_idx, np.arange(len(ids)))
    hops = has_local_next.astype(np.int64)
    while has_local_next[tail].any():
        tail, hops = tail[tail], hops + hops[tail]

    times = piece["event_time"].to_numpy()
    is_open = has_next[tail]
    return with_columns(
        piece,
        hops=hops + is_open,
        micros=times[tail] - times + next_waits[tail],
        end_tick_id=np.where(is_open, next_ids[tail], ids[tail]),
        end_price=np.where(is_open, next_prices[tail], prices[tail]),
        is_open=is_open,
    )


def _extend_chains(chains: DataFrame, successors: DataFrame) -> DataFrame:
    """Append to each open chain the chain that starts at its end. The join is salted, as many may share an end."""
    successors = successors.select(
        F.col("tick_id").alias("end_tick_id"), F.struct(*_CHAIN_FIELDS).alias("onward")
    )
    extended = salted_join(
        chains.filter("is_open"), successors, ["end_tick_id"], "tick_id"
    ).selectExpr(
        "tick_id",
        "symbol",
        "hops + onward.hops AS hops",
        "micros + onward.micros AS micros",
        "onward.end_tick_id",
        "onward.end_price",
        "onward.is_open",
    )
    return chains.filter("NOT is_open").unionByName(extended)
