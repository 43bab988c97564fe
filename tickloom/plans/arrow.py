"""Run NumPy code on ticks one piece at a time, for searches and recurrences that SQL cannot express."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.plans.pieces import SampledPieces


def apply_to_pieces(
    df: DataFrame,
    pieces: SampledPieces,
    func: Callable[[pa.Table], pa.Table],
    added_columns: Mapping[str, str],
) -> DataFrame:
    """Apply ``func`` to each non-empty piece. It must return rows of the piece with ``added_columns`` (name: type).

    ``func`` receives ``event_time`` as epoch microseconds, so the session time zone has no effect.
    """
    df = pieces.spread(df).withColumn("event_time", F.unix_micros("event_time"))
    output_schema = {**dict(df.dtypes), **added_columns}

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, piece_batches in groupby(
            _split_batches_by_piece(batches), key=lambda batch: batch["piece"][0]
        ):
            yield from func(
                pa.Table.from_batches(piece_batches).combine_chunks()
            ).select(list(output_schema)).to_batches(1 << 16)

    result_df = df.mapInArrow(
        process_partition,
        ", ".join(f"{name} {dtype}" for name, dtype in output_schema.items()),
    )
    return result_df.withColumn("event_time", F.timestamp_micros("event_time"))


def _split_batches_by_piece(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        starts = np.flatnonzero(is_run_start(batch["piece"].to_numpy()))
        yield from (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def deduplicate_and_sort(piece: pa.Table) -> pa.Table:
    """Sort by symbol, time and tick id, and deduplicate by tick id. Add ``series``, an integer code per symbol."""
    symbol_codes = (
        piece["symbol"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    tick_ids = piece["tick_id"].to_numpy()
    sort_indices = np.lexsort([tick_ids, piece["event_time"].to_numpy(), symbol_codes])
    return with_columns(piece, series=symbol_codes).take(
        sort_indices[is_run_start(tick_ids[sort_indices])]
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    return np.append(
        True, np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    )


def with_columns(table: pa.Table, **columns: ArrayLike) -> pa.Table:
    return pa.table(dict(zip(table.column_names, table.columns)) | columns)
