"""Bin-pack document pieces into sequences of bounded length using best-two-fit (Friesen and Langston, 1991).

Pieces of equal length are interchangeable, so packing for the whole corpus is planned from a length histogram whose
size depends only on the capacity. Spark then assigns each piece to a slot planned for its length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.frames import with_group_index, flatten_struct
from tickloom.plans.lookup import broadcast_if_small
from tickloom.plans.scratch import stored

_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece from ``tokenize_documents`` a ``sequence_id`` and an ``offset``, both contiguous from 0.

    Only ``doc_id``, ``piece`` and ``length`` are read. A length that is null or outside 1 to ``capacity`` raises
    ``ValueError``. Every row gets its own slot, including duplicates and rows with a null id. The result does not
    depend on row order. Other columns pass through, and existing ``sequence_id`` and ``offset`` columns are replaced.
    Empty input gives an empty result.
    """
    rows = stored(
        pieces.select(
            F.struct("*").alias("row"), "doc_id", "piece", F.col("length").cast("long")
        )
    )
    length_counts = np.zeros(capacity + 1, np.int64)
    for length, count in (
        rows.groupBy(F.when(F.col("length").between(1, capacity), F.col("length")))
        .count()
        .collect()
    ):
        if length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
        length_counts[length] = count

    placements = broadcast_if_small(
        pieces.sparkSession.createDataFrame(_build_placement_table(length_counts))
    )
    packed = (
        with_group_index(rows, "length", ["doc_id", "piece"], "rank", census=rows)
        .join(placements, "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .withColumn(
            "sequence_id",
            F.expr("first_sequence + (rank - first_rank) div per_sequence"),
        )
        .withColumn(
            "offset",
            F.expr("first_offset + (rank - first_rank) % per_sequence * length"),
        )
    )
    return flatten_struct(packed, "row", "sequence_id", "offset")


def build_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``sequence_id, ids, doc_ids, offsets``, where offsets mark document starts."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    ).alias("ids")
    sequences = packed.groupBy("sequence_id").agg(parts)
    boundary_columns = F.col("parts.doc_id").alias("doc_ids"), F.col(
        "parts.offset"
    ).alias("offsets")
    return sequences.select("sequence_id", ids, *boundary_columns)


def best_two_fit(length_counts: np.ndarray) -> Iterator[tuple[Counter[int], int]]:
    """Yield each packing pattern and its repeat count, given the number of pieces of each length up to capacity.

    A pattern counts the piece lengths in one sequence, which is filled greedily with the longest pieces that fit.
    If it has several pieces and free space, its shortest piece is swapped for the best-fitting pair of unpacked
    pieces, provided that the pair fills more space.
    """
    capacity = len(length_counts) - 1
    remaining = length_counts.copy()
    while len(available_lengths := np.flatnonzero(remaining)):
        selected, free_space = Counter(), capacity
        index = len(available_lengths)
        while index := min(
            index, np.searchsorted(available_lengths, free_space, side="right")
        ):
            index -= 1
            length = int(available_lengths[index])
            selected[length] = min(int(remaining[length]), free_space // length)
            free_space -= selected[length] * length
        pattern, shortest = selected, min(selected)
        if (
            free_space
            and selected.total() > 1
            and sum(pair := _find_best_pair(remaining, selected, free_space + shortest))
            > shortest
        ):
            selected = selected + Counter(pair)
            pattern = selected - Counter([shortest])
        repeats = (
            int(
                min(
                    (remaining[length] - selected[length]) // count
                    for length, count in pattern.items()
                )
            )
            + 1
        )
        remaining[list(pattern)] -= repeats * np.array(list(pattern.values()))
        yield pattern, repeats


def _find_best_pair(
    remaining: np.ndarray, selected: Counter[int], free_space: int
) -> tuple[int, ...]:
    """Return the two available lengths with the largest sum within ``free_space``, or ``()`` if no pair fits.

    Ties go to the most balanced pair, which saves short pieces for later sequences.
    """
    available_counts = remaining.copy()
    available_counts[list(selected)] -= list(selected.values())
    lengths = np.flatnonzero(available_counts[:free_space])
    shorter = lengths[2 * lengths <= free_space][::-1]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, side="right") - 1]
    sums = np.where(
        (longer > shorter) | (available_counts[shorter] > 1), shorter + longer, 0
    )
    return (
        (int(longer[sums.argmax()]), int(shorter[sums.argmax()])) if sums.any() else ()
    )


def _build_placement_table(length_counts: np.ndarray) -> pa.Table:
    """Build a lookup table with one row per packing pattern and length, giving the rank range of its pieces."""
    placements = []
    next_rank = Counter()
    sequence_id = 0
    for pattern, repeats in best_two_fit(length_counts):
        offset = 0
        for length, count in pattern.items():
            placements.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * repeats,
                    count,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats
    return pa.table(
        dict(
            zip(
                _PLACEMENT_COLUMNS,
                np.array(placements, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T,
            )
        )
    )
