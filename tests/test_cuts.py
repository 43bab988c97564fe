from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from tickloom.plans.cuts import AMONG, SortPosition, choose_boundaries

SAMPLES_PER_SPLIT = 4

samples = st.lists(
    st.tuples(st.sampled_from([1, 1, 3, 5]), st.integers(0, 6)), max_size=80
).map(
    lambda rows: [
        SortPosition(series, position, AMONG, tiebreaker)
        for tiebreaker, (series, position) in enumerate(rows)
    ]
)


def pieces_of(sample: list[SortPosition]) -> list[int]:
    boundaries = choose_boundaries(sample, SAMPLES_PER_SPLIT, SAMPLES_PER_SPLIT)
    return [bisect_right(boundaries, sort_key) for sort_key in sample]


@settings(deadline=None, database=None)
@given(samples)
def test_no_split_exceeds_twice_the_target_size(sample):
    assert max(Counter(pieces_of(sample)).values(), default=0) <= 2 * SAMPLES_PER_SPLIT


@settings(deadline=None, database=None)
@given(samples)
def test_position_spanning_multiple_splits_is_isolated_within_its_series(sample):
    splits_by_position = defaultdict(set)
    positions_by_split = defaultdict(set)
    for sort_key, split_id in zip(sample, pieces_of(sample)):
        splits_by_position[sort_key.series, sort_key.position].add(split_id)
        positions_by_split[sort_key.series, split_id].add(sort_key.position)
    for (series, position), split_ids in splits_by_position.items():
        assert len(split_ids) == 1 or all(
            positions_by_split[series, split_id] == {position} for split_id in split_ids
        )
