"""Assign documents to size-balanced shards that keep identical texts together (minimax contiguous partitioning).

Groups of identical texts are ordered by text hash. A binary search finds the smallest capacity at which greedy
packing needs no more than the requested number of shards, and that packing gives the split points.

The search never collects all groups. It works on the byte totals of hash ranges and assumes that a range can be split
anywhere, which gives a lower bound on the capacity. Spark then refines only the ranges that contain a split point.
Once all split points fall on range boundaries, the lower bound is feasible and therefore optimal.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.frames import with_group_index, flatten_struct, text_or_empty
from tickloom.plans.scratch import stored

_HASH_BITS = 63


class _HashRange(NamedTuple):
    """The groups whose hashes differ from ``first`` only in the lowest ``free_bits``."""

    first: int
    free_bits: int
    groups: int
    size: int


def assign_shards(
    docs: DataFrame, shards: int, row_overhead: int = 8, fan_out: int = 1024
) -> DataFrame:
    """Add each document's ``size``, its 0-based ``shard`` and its 0-based position in that shard, ``slot``.

    A document's size is its UTF-8 bytes plus ``row_overhead``. The largest shard is minimal over all splits of the
    ordered groups. A group above the capacity gets its own shard, so the others stay balanced. Slots are contiguous,
    in a pseudorandom order that spreads out duplicates. ``fan_out`` is the maximum number of subranges that one pass
    splits a hash range into; a pass collects at most ``shards * fan_out`` totals.

    Null and empty texts form one group. Every row gets its own slot, even if it is a duplicate or has a null id.
    With fewer groups than shards the last shards stay empty, and empty input gives an empty result.
    Input columns with the same names as the added ones are overwritten.
    """
    if shards < 1 or row_overhead < 1 or fan_out < 2:
        raise ValueError(
            "shards and row_overhead must be at least 1, and fan_out at least 2"
        )
    rows = docs.select(
        F.struct("*").alias("doc"),
        "doc_id",
        F.shiftrightunsigned(F.xxhash64(text_or_empty()), 64 - _HASH_BITS).alias(
            "group"
        ),
        (F.octet_length(text_or_empty()).cast("long") + row_overhead).alias("size"),
    )
    metadata = stored(rows.drop("doc"))
    group_sizes = stored(metadata.groupBy("group").agg(F.sum("size").alias("size")))
    shard = _bisect_right_expr(
        _find_shard_boundaries(group_sizes, shards, fan_out), F.col("group")
    )
    rows = rows.withColumn("shard", shard)
    metadata = metadata.withColumn("shard", shard)
    return flatten_struct(
        with_group_index(rows, "shard", ["doc_id", "group"], "slot", metadata),
        "doc",
        "size",
        "shard",
        "slot",
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` as Parquet, partitioned by shard and sorted by slot."""
    sorted_docs = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _find_shard_boundaries(
    group_sizes: DataFrame, shards: int, fan_out: int
) -> list[int]:
    """Return the starting hash of every shard except the first."""
    ranges = sorted(
        _split_hash_ranges(
            group_sizes, [_HashRange(0, _HASH_BITS, group_sizes.count(), 0)], fan_out
        )
    )
    while ranges:
        offsets = [0, *accumulate(hash_range.size for hash_range in ranges)]
        split_points = _minimax_cuts(ranges, offsets, shards)
        indices_to_refine = {
            bisect_right(offsets, point) - 1
            for point in set(split_points).difference(offsets)
        }
        if not indices_to_refine:
            shard_starts = _split_largest_shards(
                [bisect_left(offsets, point) for point in split_points], offsets, shards
            )
            return [ranges[index].first for index in shard_starts]
        unchanged_ranges = [
            hash_range
            for index, hash_range in enumerate(ranges)
            if index not in indices_to_refine
        ]
        ranges = sorted(
            unchanged_ranges
            + _split_hash_ranges(
                group_sizes, [ranges[index] for index in indices_to_refine], fan_out
            )
        )
    return []


def _minimax_cuts(
    ranges: Sequence[_HashRange], offsets: Sequence[int], shards: int
) -> list[int]:
    """Return the byte offsets at which greedy packing splits, using the smallest capacity that fits all the data."""
    total_bytes = offsets[-1]

    def get_shard_ends(capacity: int) -> list[int]:
        ends = [0]
        while len(ends) <= shards and ends[-1] < total_bytes:
            end = min(ends[-1] + capacity, total_bytes)
            index = bisect_right(offsets, end) - 1
            if end < total_bytes and ranges[index].groups == 1:
                end = (
                    offsets[index] if offsets[index] > ends[-1] else offsets[index + 1]
                )
            ends.append(end)
        return ends

    min_capacity = bisect_left(
        range(total_bytes + 1),
        True,
        lo=1,
        key=lambda capacity: get_shard_ends(capacity)[-1] == total_bytes,
    )
    return get_shard_ends(min_capacity)[1:-1]


def _split_largest_shards(
    shard_starts: list[int], offsets: Sequence[int], shards: int
) -> list[int]:
    """Halve the largest shards if greedy packing produced too few, which can happen with a few large groups."""
    while len(shard_starts) + 1 < shards:
        splittable = [
            (low, high)
            for low, high in pairwise([0, *shard_starts, len(offsets) - 1])
            if high - low > 1
        ]
        if not splittable:
            break
        low, high = max(
            splittable, key=lambda shard: offsets[shard[1]] - offsets[shard[0]]
        )
        shard_starts = sorted(
            [
                *shard_starts,
                bisect_left(
                    offsets, (offsets[low] + offsets[high]) // 2, low + 1, high - 1
                ),
            ]
        )
    return shard_starts


def _split_hash_ranges(
    group_sizes: DataFrame, ranges: Sequence[_HashRange], fan_out: int
) -> list[_HashRange]:
    """Split each range into non-empty subranges, or into single groups if it has at most ``fan_out`` of them."""
    prefixes_by_bits = defaultdict(list)
    for hash_range in ranges:
        split_bits = min(fan_out, 4 * hash_range.groups // fan_out).bit_length() - 1
        remaining_bits = (
            0
            if hash_range.groups <= fan_out
            else max(hash_range.free_bits - split_bits, 0)
        )
        prefixes_by_bits[hash_range.free_bits, remaining_bits].append(
            hash_range.first >> hash_range.free_bits
        )
    free_bits = F.coalesce(
        *(
            F.when(F.shiftright("group", old_bits).isin(prefixes), new_bits)
            for (old_bits, new_bits), prefixes in prefixes_by_bits.items()
        )
    )
    subranges = (
        group_sizes.withColumn("free_bits", free_bits)
        .filter(F.isnotnull("free_bits"))
        .groupBy(
            F.expr("shiftleft(shiftright(`group`, free_bits), free_bits)"), "free_bits"
        )
        .agg(F.count("*"), F.sum("size"))
    )
    return [_HashRange(*row) for row in subranges.collect()]


def _bisect_right_expr(sorted_values: Sequence[int], value: Column) -> Column:
    """Build a binary search expression that counts the ``sorted_values`` less than or equal to ``value``."""
    constants = F.from_json(F.lit(str(list(sorted_values))), "array<bigint>")
    steps = F.lit([1 << bit for bit in range(len(sorted_values).bit_length(), -1, -1)])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda pos, step: F.when(
            F.get(constants, pos + step - 1) <= value, pos + step
        ).otherwise(pos),
    )
