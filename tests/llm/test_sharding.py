from __future__ import annotations

from collections import Counter, defaultdict
from functools import cache
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import collect_row_counts, make_documents_df, plan_of
from tickloom.llm.sharding import assign_shards, write_shards


def brute_force_minimax_shard_size(group_sizes: list[int], num_shards: int) -> int:
    """Return the minimum size of the largest shard by trying every contiguous partitioning."""

    @cache
    def solve(start: int, remaining_shards: int) -> int:
        if remaining_shards == 1 or start == len(group_sizes):
            return sum(group_sizes[start:])
        return min(
            max(sum(group_sizes[start:end]), solve(end, remaining_shards - 1))
            for end in range(start + 1, len(group_sizes) + 1)
        )

    return solve(0, num_shards)


def validate_and_get_shard_sizes(sharded_df) -> Counter[int]:
    """Check the sharding invariants and return the size of each shard in bytes."""
    row_counts = collect_row_counts(
        sharded_df,
        "shiftrightunsigned(xxhash64(nvl(text, '')), 1)",
        "shard",
        "slot",
        "size",
    )
    group_sizes = Counter()
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for text_hash, shard, slot, size in row_counts.elements():
        group_sizes[text_hash] += size
        shard_sizes[shard] += size
        slots_by_shard[shard].append(slot)
    shards_in_hash_order = [
        shard for _, shard in sorted({row[:2] for row in row_counts})
    ]
    assert len(shards_in_hash_order) == len(
        group_sizes
    ) and shards_in_hash_order == sorted(shards_in_hash_order)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert max(shard_sizes.values()) == brute_force_minimax_shard_size(
        [group_sizes[text_hash] for text_hash in sorted(group_sizes)], len(shard_sizes)
    )
    return shard_sizes


@pytest.mark.parametrize("fan_out", [8, 1024])
def test_minimises_largest_shard_size(spark, fan_out):
    rng = Random(1)
    docs = [
        (doc_id, "é" * rng.choice([3, 40, rng.randrange(400)]) + str(doc_id % 120))
        for doc_id in range(200)
    ]
    assert sorted(
        validate_and_get_shard_sizes(
            assign_shards(make_documents_df(spark, docs), 5, fan_out=fan_out)
        )
    ) == list(range(5))


def test_isolates_skewed_group_and_balances_remaining_shards(spark):
    docs = [
        (doc_id, "copy" * 50 if doc_id < 300 else f"{doc_id:042}")
        for doc_id in range(900)
    ]
    shard_sizes = sorted(
        validate_and_get_shard_sizes(
            assign_shards(make_documents_df(spark, docs), 12)
        ).values()
    )
    assert len(shard_sizes) == 12 and shard_sizes[-1] == 300 * 208
    assert shard_sizes[-2] <= 600 * 50 / 10


def test_assigns_slots_to_null_duplicate_and_oversized_rows(spark):
    docs = [
        (1, None),
        (2, ""),
        (None, "a"),
        (None, "a"),
        (3, "b"),
        (3, "b"),
        (3, "c"),
        (4, "long " * 400_000),
    ]
    sharded_df = assign_shards(make_documents_df(spark, docs), 9)
    assert sorted(validate_and_get_shard_sizes(sharded_df).values()) == [
        9,
        16,
        18,
        18,
        2_000_008,
    ]
    assert collect_row_counts(sharded_df, "doc_id", "text") == Counter(docs)
    assert collect_row_counts(sharded_df, "lane", "doc") == {
        ("extra", "extra"): len(docs)
    }
    assert not any(
        keyword in plan_of(sharded_df)
        for keyword in ("Python", "Arrow", "SinglePartition")
    )


def test_equal_sized_groups_leave_no_shard_empty(spark, tmp_path):
    sharded_df = assign_shards(
        make_documents_df(spark, [(doc_id, str(doc_id)) for doc_id in range(5)]), 4
    )
    assert sorted(validate_and_get_shard_sizes(sharded_df).values()) == [9, 9, 9, 18]
    write_shards(sharded_df, str(tmp_path / "shards"))
    slots = [
        pq.read_table(shard_dir)["slot"].to_pylist()
        for shard_dir in tmp_path.glob("shards/shard=*")
    ]
    assert sorted(slots) == [[0], [0], [0], [0, 1]]


def test_empty_table(spark):
    assert not collect_row_counts(
        assign_shards(make_documents_df(spark, []), 3), "shard", "slot"
    )
