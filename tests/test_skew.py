"""Test batch queries on skewed and empty tables, with range partitions small enough to split every hot key."""

from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    DOCUMENT_SCHEMA,
    MESSAGE_SCHEMA,
    TICK_SCHEMA,
    timestamp_at,
    make_table,
)
from tests.compare import assert_matches_sql
from tickloom.operators.ticks import partition_ticks
from tickloom.plans import sampling
from tickloom.plans.arrow import apply_to_pieces
from tickloom.queries import inputs

TIME_PARTITIONED_QUERIES = [
    "zscore_backfill",
    "zscore_every_second",
    "sliding_stats",
    "price_candles",
    "price_grid_fill",
    "realized_volatility",
    "moving_average_crossovers",
    "feed_gaps",
    "tick_conflicts",
    "volatility_regimes",
]


def skewed_ticks(rng: random.Random) -> pa.Table:
    """Build ticks with a bursty hot symbol, tied timestamps, flat and falling prices, duplicates and edge cases."""
    quotes, base_price = [], 60_000.0
    hot_key_times = [rng.uniform(-400, 400) for _ in range(400)] + [
        rng.uniform(30, 31) for _ in range(150)
    ]
    for seconds in sorted(hot_key_times + [60.0] * 150):
        base_price += rng.choice([0, 0, 0.01, -0.01, 0.03, -0.03])
        quotes.append(("BUSY", base_price * rng.choice([1] * 60 + [10]), seconds))
    quotes += [("PEGGED", 0.1, 2.0 * i - 100) for i in range(150)]
    quotes += [("FALLING", 500.0 - i, 1.5 * i) for i in range(150)] + [
        ("FALLING", 470.0, 3 * 86400.0)
    ]
    quotes += [("RESENT", 7.0, 10.0)] * 120 + [
        ("RESENT", 8.0, 30.0),
        ("RESENT", 6.0, 30.000001),
    ]
    for symbol in ("", " busy", "BÜSY"):
        quotes += [
            (symbol, rng.choice([-2.5, -0.0, 0.0, 3.0]), rng.randrange(-90, 90, 5))
            for _ in range(12)
        ]
    rng.shuffle(quotes)

    rows = [
        (
            i - 50,
            symbol,
            price,
            timestamp_at(seconds),
            timestamp_at(round(seconds + rng.choice([0, 0, 0, -1, 12, 70]))),
        )
        for i, (symbol, price, seconds) in enumerate(quotes)
    ]
    rows += [rows[0]] * 120 + rng.sample(rows, 40)
    invalid_rows = [
        (None, 1.0, timestamp_at(1)),
        ("BUSY", None, timestamp_at(1)),
        ("BUSY", math.nan, timestamp_at(1)),
        ("BUSY", math.inf, None),
    ]
    return make_table(
        rows
        + [(10**12 + i, *row, timestamp_at(2)) for i, row in enumerate(invalid_rows)],
        TICK_SCHEMA,
    )


def skewed_documents(rng: random.Random) -> pa.Table:
    """Build documents with a hot symbol, a hot timestamp, a chain of overlapping symbols and duplicate keys."""
    scores = [
        ("BUSY", 30 * i, rng.choice([None, math.nan, 0.5, rng.gauss(0, 3)]))
        for i in range(-150, 150)
    ]
    scores += [(f"CROWD{i}", 0, round(rng.gauss(0, 2), 1)) for i in range(150)]
    scores += [
        (f"CHAIN{i * 37 % 101}", 30 * (2 * i + j - 3), 2.5)
        for i in range(100)
        for j in range(4)
    ]
    scores += [("COPIED", 60, rng.gauss(0, 3)) for _ in range(150)] + [(None, 0, 9.0)]
    rows = [
        (
            i,
            timestamp_at(seconds).isoformat(),
            symbol,
            "30s",
            score,
            timestamp_at(rng.randrange(5)),
        )
        for i, (symbol, seconds, score) in enumerate(scores)
    ]
    return make_table(
        [
            *rows,
            (-1, "noon", "BUSY", "30s", 9.0, timestamp_at(0)),
            (-2, None, "BUSY", "1m", 9.0, timestamp_at(0)),
        ],
        DOCUMENT_SCHEMA,
    )


def skewed_messages(rng: random.Random) -> pa.Table:
    offsets = (
        [(0, offset) for offset in rng.sample(range(400), 300)]
        + [(0, 200)] * 3
        + [(1, 7), (2, -5), (2, 2**40)]
    )
    return make_table(
        (
            (i, partition, offset, timestamp_at(offset % 97), None)
            for i, (partition, offset) in enumerate(offsets)
        ),
        MESSAGE_SCHEMA,
    )


def write_tables(data_dir: Path, row_limit: int | None = None) -> Path:
    rng = random.Random(5)
    tables = {
        "price_ticks": skewed_ticks(rng),
        "zscore_documents": skewed_documents(rng),
    }
    tables |= {
        f"{message_type}_messages": skewed_messages(rng)
        for message_type in ("tick", "stats", "zscore")
    }
    for name, table in tables.items():
        pq.write_table(table[:row_limit], data_dir / f"{name}.parquet")
    return data_dir


@pytest.fixture(scope="module")
def lopsided(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("lopsided"))


@pytest.mark.parametrize("name", ["volatility_forecast", "volatility_regimes"])
def test_empty_tables(spark, tmp_path, name):
    assert_matches_sql(spark, name, write_tables(tmp_path, row_limit=0))


@pytest.fixture
def tiny_budgets(monkeypatch) -> None:
    """Lower the limits to force a boundary table instead of literals, multiple lookup joins and shared tasks."""
    monkeypatch.setattr("tickloom.plans.pieces.MAX_FETCHED_SAMPLES", 10)
    monkeypatch.setattr("tickloom.plans.pieces.MAX_TASKS", 3)
    monkeypatch.setattr("tickloom.plans.cuts.BITS_PER_JOIN", 4)


@pytest.mark.parametrize(
    "name", ["next_change_backfill", "ewma_price", "tick_trailing_zscore", "late_ticks"]
)
def test_partition_boundary_table_preserves_results(
    spark, small_pieces, tiny_budgets, lopsided, name
):
    assert assert_matches_sql(spark, name, lopsided) > 0


@pytest.mark.parametrize("budgets", ["small_pieces", "tiny_budgets"])
def test_partition_size_is_bounded_for_hot_keys_and_duplicates(
    spark, small_pieces, lopsided, request, budgets
):
    request.getfixturevalue(budgets)
    ticks_df = inputs.read_archived_ticks(spark, str(lopsided))
    partitions = partition_ticks(ticks_df)
    added_columns = {"held": "long"}
    sizes_df = apply_to_pieces(
        partitions.label_thinned(ticks_df),
        partitions,
        lambda table: table[:1].append_column("held", [[len(table)]]),
        added_columns,
    )
    max_rows, call_count, partition_count = sizes_df.agg(
        F.max("held"), F.count("*"), F.count_distinct("piece")
    ).first()
    assert (
        max_rows <= 2 * sampling.rows_per_piece(spark) and call_count == partition_count
    )
