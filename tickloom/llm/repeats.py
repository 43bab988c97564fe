"""Exact substring deduplication: remove all but the first occurrence of each long byte string, using suffix arrays.

A window is a substring of the given length at some offset in a document. A suffix array of the whole corpus would
not fit in memory, so the windows are first partitioned into small groups that keep equal windows together:

1. A window's anchor is its minimizer, the minimum hash of its shorter substrings. Equal windows have equal anchors,
   and adjacent windows usually share one. Windows whose anchor is unique in the corpus cannot repeat and are pruned.
2. The rest are partitioned by ``home``, the smallest id of a page containing their anchor. A duplicated passage has
   the same partition key throughout, so it is shuffled as one piece of text instead of window by window.
3. Pieces in skewed groups are split wherever the anchor changes, and the anchor becomes the partition key. These
   boundaries are content-defined, so near-duplicates split into pieces that are equal except around their differences.
4. Groups that are still skewed are repartitioned once more, with whole windows as anchors and tiny pages as keys.

Each task then sorts the suffixes of its groups, which makes equal windows adjacent, and removes all but the earliest.
Hashes only prune the input to the sort; windows are compared by their bytes. Whole pieces are deduplicated by
SHA-256 beforehand, since their later copies are removed in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    find_consecutive_runs,
    with_columns,
    flatten_bytes,
    find_item_indices,
    concat_ranges,
    find_run_starts,
    rebatch_by_bytes,
    rebatch_by_group,
)
from tickloom.llm.frames import DOC_KEY, select_keyed_texts, merge_spans, parts_between
from tickloom.llm.hashing import sliding_uint64, hash_windows
from tickloom.llm.suffix_array import build_suffix_array
from tickloom.plans.lookup import broadcast_if_small, look_up_counted
from tickloom.plans.scratch import stored

# A piece is a slice of a document's ``data`` at byte offset ``start``. It represents the windows it fully contains.
_POSITION_COLUMNS = [*DOC_KEY, "start"]
_PIECE_SCHEMA = "id long, text_hash long, start long, data binary"
_SPAN_SCHEMA = "id long, text_hash long, start long, end long"

_PAGE_WINDOWS = 1 << 15
_TINY_PAGE_WINDOWS = 128
_HASH_BATCH_BYTES = 1 << 16
_SORT_BATCH_BYTES = 1 << 17


def remove_repeats(
    docs: DataFrame, length: int = 100, group_bytes: int = 4 << 20
) -> DataFrame:
    """Return ``doc_id, n_bytes, spans, kept`` per row: its UTF-8 size, the removed spans and the remaining bytes.

    A byte is removed if it lies in a substring of ``length`` bytes that also occurs earlier, in the same document or
    one with a smaller id. Substrings may overlap, never cross documents, and are matched against the original input.
    ``spans`` holds the merged ``(start, end)`` ranges. ``kept`` is binary, because a span may end inside a character.
    ``group_bytes`` is the size above which a group counts as skewed; it affects only partitioning, not the result.

    Null text is treated as empty, and null ids sort last. Different texts with the same id are ordered by their
    hash. Duplicate rows count as one document and get the same result. Other columns are ignored, and empty input
    gives an empty result.
    """
    if length < 8:
        raise ValueError("length must be at least 8 bytes")
    texts = select_keyed_texts(docs).withColumn("data", F.col("text").cast("binary"))
    pieces = texts.filter(F.length("data") >= length).select(
        *DOC_KEY, F.lit(0).cast("long").alias("start"), "data"
    )
    spans = broadcast_if_small(
        merge_spans(_find_repeated_spans(pieces, length, group_bytes), "start", "end")
    )
    remaining_bytes = F.concat_ws(
        "", parts_between(F.col("data"), F.col("spans")).cast("array<string>")
    ).cast("binary")
    return texts.join(spans, DOC_KEY, "left").select(
        "doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        remaining_bytes.alias("kept"),
    )


def _find_repeated_spans(pieces: DataFrame, length: int, group_bytes: int) -> DataFrame:
    """Return possibly overlapping spans that cover exactly the windows with an earlier occurrence."""
    pieces, spans = _deduplicate_pieces(pieces)
    partitioner = _WindowPartitioner(
        length, anchor_bytes=length // 3, page_windows=_PAGE_WINDOWS
    )
    partitioned = partitioner.route(pieces)
    balanced_dfs = []
    for repartition in (
        partitioner.scatter,
        _WindowPartitioner(length, length, _TINY_PAGE_WINDOWS).route,
    ):
        group_sizes = partitioned.groupBy("home").agg(
            F.sum(F.length("data")).alias("load")
        )
        skewed_keys = broadcast_if_small(
            group_sizes.filter(F.col("load") > group_bytes).select("home")
        )
        if skewed_keys.isEmpty():
            break
        balanced_dfs.append(partitioned.join(skewed_keys, "home", "left_anti"))
        partitioned, duplicate_spans = _deduplicate_pieces(
            repartition(partitioned.join(skewed_keys, "home", "left_semi").drop("home"))
        )
        spans = spans.union(duplicate_spans)
    groups = (
        reduce(DataFrame.unionByName, balanced_dfs, partitioned)
        .repartition("home")
        .sortWithinPartitions("home")
    )
    return spans.union(
        groups.mapInArrow(partial(_find_repeats_in_groups, length=length), _SPAN_SCHEMA)
    )


def _deduplicate_pieces(pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each distinct piece, and the spans of the later duplicates."""
    end = F.col("start") + F.length("data")
    digests = stored(
        pieces.select(
            F.unhex(F.sha2("data", 256)).alias("digest"),
            *_POSITION_COLUMNS,
            end.alias("end"),
        )
    )
    digest_stats = digests.groupBy("digest").agg(
        F.min(F.struct(*_POSITION_COLUMNS)).alias("first"), F.count("*").alias("uses")
    )
    repeated = look_up_counted(digests, digest_stats.filter("uses > 1"), "digest", "id")
    duplicates = stored(
        repeated.filter(F.struct(*_POSITION_COLUMNS) > F.col("first")).select(
            *_POSITION_COLUMNS, "end"
        )
    )
    return (
        pieces.join(
            broadcast_if_small(duplicates.select(_POSITION_COLUMNS)),
            _POSITION_COLUMNS,
            "left_anti",
        ),
        duplicates,
    )


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor. If the anchor ``recurs`` in a run, its windows may be equal."""

    firsts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray


@dataclass(frozen=True)
class _WindowPartitioner:
    """Finds windows of ``length`` bytes that may repeat and assigns equal ones the same partition key, ``home``."""

    length: int
    anchor_bytes: int
    page_windows: int

    def route(self, pieces: DataFrame) -> DataFrame:
        pages = stored(self._pages(pieces))
        anchors = pages.select("page", "data").mapInArrow(
            self._list_anchors, "anchor long, page long"
        )
        anchor_stats = anchors.groupBy("anchor").agg(
            F.min("page").alias("home"), F.count("*").alias("uses")
        )
        shared_anchors = look_up_counted(
            anchors, anchor_stats.filter("uses > 1"), "anchor", "page"
        )
        routing_table = stored(
            shared_anchors.groupBy("page").agg(
                F.collect_list(F.struct("anchor", "home")).alias("directions")
            )
        )
        return stored(
            pages.join(routing_table, "page").mapInArrow(
                self._cut_by_home, f"{_PIECE_SCHEMA}, home long"
            )
        )

    def scatter(self, pieces: DataFrame) -> DataFrame:
        """Split all windows into runs by anchor and use the anchor as ``home``, which avoids a join."""
        return stored(
            pieces.mapInArrow(self._cut_by_anchor, f"{_PIECE_SCHEMA}, home long")
        )

    def _pages(self, pieces: DataFrame) -> DataFrame:
        """Split the pieces into pages of at most ``page_windows`` windows. Page id collisions are harmless."""
        page_offsets = F.sequence(
            F.lit(0), F.length("data") - self.length, F.lit(self.page_windows)
        )
        start = F.col("start") + F.col("skip")
        return pieces.withColumn("skip", F.explode(page_offsets)).select(
            F.when(start == 0, F.col("id"))
            .otherwise(F.xxhash64("id", start))
            .alias("page"),
            *DOC_KEY,
            start.alias("start"),
            F.col("data")
            .substr(F.col("skip") + 1, F.lit(self.page_windows + self.length - 1))
            .alias("data"),
        )

    def _anchored_runs(self, data: np.ndarray, offsets: np.ndarray) -> _AnchorRuns:
        minimizers = hashes = hash_windows(data, self.anchor_bytes).view(np.int64)
        hashes_per_window = self.length - self.anchor_bytes + 1
        covered = 1
        while covered < hashes_per_window:
            step = min(covered, hashes_per_window - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step
        ends = offsets[1:] - self.length + 1
        boundaries = np.sort(
            np.concatenate([find_run_starts(minimizers), offsets[:-1], ends])
        )
        starts = boundaries[:-1]
        counts = np.diff(boundaries)
        in_one_page = (counts > 0) & (starts < ends[find_item_indices(offsets, starts)])
        starts = starts[in_one_page]
        counts = counts[in_one_page]
        ending_in_anchor = np.flatnonzero(hashes[hashes_per_window - 1 :] == minimizers)
        recurs = np.searchsorted(ending_in_anchor, starts + 1) < np.searchsorted(
            ending_in_anchor, starts + counts
        )
        return _AnchorRuns(starts, counts, minimizers[starts], recurs)

    def _list_anchors(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for pages in rebatch_by_bytes(batches, "data", _HASH_BATCH_BYTES):
            data, offsets = flatten_bytes(pages["data"])
            runs = self._anchored_runs(data, offsets)
            columns = {
                "anchor": runs.anchors,
                "page": pages["page"].to_numpy()[
                    find_item_indices(offsets, runs.firsts)
                ],
            }
            yield pa.record_batch(
                {
                    name: np.repeat(values, 1 + runs.recurs)
                    for name, values in columns.items()
                }
            )

    def _cut_by_anchor(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for pieces in rebatch_by_bytes(batches, "data", _HASH_BATCH_BYTES):
            runs = self._anchored_runs(*flatten_bytes(pieces["data"]))
            yield with_columns(
                _slice_pieces(pieces, runs.firsts, runs.counts + self.length - 1),
                home=runs.anchors,
            )

    def _cut_by_home(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for pages in rebatch_by_bytes(batches, "data", _HASH_BATCH_BYTES):
            starts, counts, anchors, _ = self._anchored_runs(
                *flatten_bytes(pages["data"])
            )
            shared_anchors, partition_keys = (
                field.to_numpy() for field in pages["directions"].flatten().flatten()
            )
            order = np.argsort(shared_anchors)
            match_indices = order.take(
                np.searchsorted(shared_anchors[order], anchors), mode="clip"
            )
            is_shared = shared_anchors[match_indices] == anchors
            starts = starts[is_shared]
            counts = counts[is_shared]
            partition_keys = partition_keys[match_indices[is_shared]]
            first_runs = find_run_starts(
                partition_keys, starts - lengths_to_offsets(counts)[:-1]
            )
            pieces = _slice_pieces(
                pages,
                starts[first_runs],
                np.add.reduceat(counts, first_runs) + self.length - 1,
            )
            yield with_columns(pieces, home=partition_keys[first_runs])


def _find_repeats_in_groups(batches: Batches, length: int) -> Iterator[pa.RecordBatch]:
    for pieces in rebatch_by_group(batches, "home", "data", _SORT_BATCH_BYTES):
        pieces = _trim_unique_windows(_sort_and_deduplicate(pieces), length)
        if pieces.num_rows:
            is_first = np.zeros(pieces.num_rows, bool)
            is_first[
                np.unique(
                    pieces["data"].dictionary_encode().indices.to_numpy(),
                    return_index=True,
                )[1]
            ] = True
            offsets = flatten_bytes(pieces["data"])[1]
            yield _build_spans(
                pieces, offsets[:-1][~is_first], np.diff(offsets)[~is_first]
            )
            pieces = pieces.filter(is_first)
            starts, counts = find_consecutive_runs(
                _find_duplicate_windows(*flatten_bytes(pieces["data"]), length)
            )
            yield _build_spans(pieces, starts, counts + length - 1)


def _sort_and_deduplicate(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Sort and deduplicate pieces by corpus position, so that a lower byte offset means an earlier window."""
    pieces = pieces.sort_by([(name, "ascending") for name in _POSITION_COLUMNS])
    return pieces.take(
        find_run_starts(*(pieces[name].to_numpy() for name in _POSITION_COLUMNS))
    )


def _trim_unique_windows(pieces: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Drop windows with a unique hash, which were included only because they contain a shared anchor."""
    data, offsets = flatten_bytes(pieces["data"])
    window_starts = _get_window_starts(offsets, length)
    hashes = hash_windows(data, length)[window_starts]
    order = np.argsort(hashes)
    equal_to_next = np.flatnonzero(np.diff(hashes[order]) == 0)
    has_duplicate_hash = np.zeros(len(window_starts), bool)
    has_duplicate_hash[order[equal_to_next]] = has_duplicate_hash[
        order[equal_to_next + 1]
    ] = True
    starts, counts = find_consecutive_runs(window_starts[has_duplicate_hash])
    return _slice_pieces(pieces, starts, counts + length - 1)


def _find_duplicate_windows(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return the positions of the windows that duplicate an earlier window, in ascending order."""
    is_window = np.zeros(len(data), bool)
    is_window[_get_window_starts(offsets, length)] = True
    order = build_suffix_array(data)
    order = order[is_window[order]]

    uint64_words = sliding_uint64(data).copy()
    equal_to_previous = np.arange(1, len(order))
    for shift in (*range(0, length - 8, 8), length - 8):
        shifted = uint64_words[shift:]
        equal_to_previous = equal_to_previous[
            shifted[order[equal_to_previous]] == shifted[order[equal_to_previous - 1]]
        ]
    group_starts = np.delete(np.arange(len(order)), equal_to_previous)
    is_window[np.minimum.reduceat(order, group_starts)] = False
    return np.flatnonzero(is_window)


def _get_window_starts(offsets: np.ndarray, length: int) -> np.ndarray:
    return concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)


def _to_corpus_positions(
    pieces: pa.RecordBatch, positions: np.ndarray
) -> pa.RecordBatch:
    """Map positions in the pieces' concatenated bytes to document keys and byte offsets."""
    offsets = flatten_bytes(pieces["data"])[1]
    piece_indices = find_item_indices(offsets, positions)
    starts = (
        pieces["start"].to_numpy()[piece_indices] + positions - offsets[piece_indices]
    )
    return with_columns(pieces.select(DOC_KEY).take(piece_indices), start=starts)


def _slice_pieces(
    pieces: pa.RecordBatch, positions: np.ndarray, sizes: np.ndarray
) -> pa.RecordBatch:
    data = flatten_bytes(pieces["data"])[0]
    return with_columns(
        _to_corpus_positions(pieces, positions),
        data=to_binary_array(
            data[concat_ranges(positions, sizes)], lengths_to_offsets(sizes)
        ),
    )


def _build_spans(
    pieces: pa.RecordBatch, positions: np.ndarray, sizes: np.ndarray
) -> pa.RecordBatch:
    corpus_positions = _to_corpus_positions(pieces, positions)
    return with_columns(
        corpus_positions, end=corpus_positions["start"].to_numpy() + sizes
    )
