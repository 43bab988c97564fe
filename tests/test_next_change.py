from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_tick_df, values
from tickloom.operators.next_change import first_above, next_change, next_ticks


def test_horizon_is_inclusive_and_ties_never_match(spark):
    quotes = [
        ("A", 0, 5),
        ("A", 0, 9),
        ("B", 0.5, 1),
        ("A", 1.0005, 5),
        ("A", 20, 6),
        ("A", 20.000001, 4),
    ]
    waits_df = next_change(make_tick_df(spark, quotes))
    assert values(
        waits_df,
        "tick_id",
        "higher_window",
        "found_higher",
        "lower_window",
        "found_lower",
    ) == [
        (0, 20.0, True, 20.0, False),
        (1, 20.0, False, 1.001, True),
        (2, 20.0, False, 20.0, False),
        (3, 19.0, True, 19.0, True),
        (4, 20.0, False, 0.0, True),
        (5, 20.0, False, 20.0, False),
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(-4, 4), st.integers(0, 70)), min_size=1, max_size=70)
)
def test_tree_search_matches_linear_scan(cases):
    levels = np.array([level for level, _ in cases], dtype=float)
    start_indices = np.minimum([start for _, start in cases], len(cases))
    expected = [
        next((j for j in range(start, len(levels)) if levels[j] > level), len(levels))
        for level, start in zip(levels, start_indices)
    ]
    assert first_above(levels, start_indices).tolist() == expected


@pytest.mark.parametrize(
    "horizon",
    [5, 200, None],
    ids=["shorter than a piece", "longer than a piece", "none"],
)
def test_chunked_search_matches_brute_force(spark, small_pieces, horizon):
    rng = random.Random(3)
    quotes = [
        (rng.choice("AAAB"), rng.randrange(300), rng.randrange(60)) for _ in range(400)
    ]

    def find_next_tick_id(symbol: str, time: int, price: int, sign: int) -> int | None:
        candidates = [
            (t, i)
            for i, (s, t, p) in enumerate(quotes)
            if s == symbol and t > time and sign * (p - price) > 0
        ]
        return (
            min(candidates)[1]
            if candidates and (horizon is None or min(candidates)[0] - time <= horizon)
            else None
        )

    result_df = next_ticks(make_tick_df(spark, quotes), horizon, details=["tick_id"])
    assert values(result_df, "tick_id", "higher_tick_id", "lower_tick_id") == [
        (i, find_next_tick_id(*quote, 1), find_next_tick_id(*quote, -1))
        for i, quote in enumerate(quotes)
    ]
