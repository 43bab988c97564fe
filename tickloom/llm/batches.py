"""Helpers for processing Arrow batches as flat NumPy arrays, chunked for low task memory and good cache locality."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

TARGET_BATCH_BYTES = 1 << 19


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and the offsets that delimit them. Texts must be non-null."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_item_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the item that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def find_consecutive_runs(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first value and length of each run of consecutive positions. Positions must be in ascending order."""
    run_starts = find_run_starts(positions - np.arange(len(positions)))
    return positions[run_starts], np.diff(run_starts, append=len(positions))


def portions(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total size exceeds ``target_size`` by at most one item."""
    slice_starts = find_run_starts(
        lengths_to_offsets(sizes)[:-1] // target_size
    ).tolist()
    return (slice(start, stop) for start, stop in pairwise([*slice_starts, len(sizes)]))


def slice_by_text_bytes(
    texts: pa.Array, target_bytes: int = TARGET_BATCH_BYTES
) -> Iterator[slice]:
    """Apply ``portions`` to the texts' byte lengths. A text longer than ``target_bytes`` is not split."""
    return portions(pc.binary_length(texts).to_numpy(), target_bytes)


def rebatch_by_bytes(
    batches: Batches, column: str, target_bytes: int = TARGET_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split the input into non-empty batches with roughly ``target_bytes`` of data in ``column``."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slice_by_text_bytes(batch[column], target_bytes)
        )


def rebatch_by_group(
    batches: Batches, key: str, column: str, target_bytes: int = TARGET_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch like ``rebatch_by_bytes`` without splitting a group across batches. Rows must be sorted by ``key``.

    Unlike ``applyInArrow``, this lets a single vectorised call process thousands of small groups.
    """
    pending_group = None
    for batch in batches:
        batch = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        if batch.num_rows:
            group_starts = find_run_starts(batch[key].to_numpy())
            group_sizes = np.add.reduceat(
                pc.binary_length(batch[column]).to_numpy(), group_starts
            )
            yield from (
                batch[group_starts[chunk.start] : group_starts[chunk.stop]]
                for chunk in portions(group_sizes[:-1], target_bytes)
            )
            pending_group = batch[group_starts[-1] :]
    if pending_group is not None:
        yield pending_group


def with_columns(
    batch: pa.RecordBatch, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    """Return a batch with the given columns added or replaced."""
    return pa.record_batch(dict(zip(batch.schema.names, batch.columns)) | columns)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per pair of adjacent offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of the values between each pair of adjacent offsets."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )
