"""Detect benchmark passages in training documents with spaced-seed hashing, tolerating word substitutions.

A seed is the hash of the words that a mask selects at a given position. Documents are first reduced to the regions
around seeds that pass a fixed-size Bloom filter of benchmark seeds. Those seeds are joined with the benchmark seeds,
and each candidate alignment is verified word by word. Regions are deduplicated across documents before the search,
and joins on seed, item or region are salted to mitigate skew.

A common phrase would cause a join explosion between all documents and items that contain it. Seeds that are frequent
in the benchmark are therefore matched on full windows with only the substituted positions masked out, so that the
join returns only true overlaps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    Batches,
    lengths_to_offsets,
    with_columns,
    to_list_array,
    find_item_indices,
    concat_ranges,
    find_run_starts,
    rebatch_by_bytes,
)
from tickloom.llm.frames import (
    DOC_KEY,
    select_keyed_texts,
    text_or_empty,
    exclude_documents,
)
from tickloom.llm.hashing import combine_hashes, plain_words
from tickloom.plans.lookup import broadcast_if_small, salted_join
from tickloom.plans.scratch import stored

# Bloom filter bits per benchmark seed, capped at 32 MB in total. Hitting the cap only raises the false positive rate.
_BLOOM_BITS_PER_SEED = 256
_MOST_FILTER_BITS = 1 << 28
_PROBE_SHIFTS = (0, 18, 36)

# Above this many benchmark occurrences of a seed, hashing the surrounding windows is cheaper than verifying every hit.
_COMMON_SEED_USES = 32

_HIT_COLUMNS = ["region", "at", "item", "item_at"]
_OVERLAP_COLUMNS = ["first_word", "end_word", "item_word", "substitutions"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Matching settings: texts overlap where ``window`` consecutive words have at most ``substitutions`` mismatches.

    Each mask selects the words at its 1 positions. The set of ``masks`` must be lossless: for every combination
    of substituted positions in a window, some mask must fit in the window without selecting any of them.
    """

    masks: tuple[str, ...] = ("1111111", "111010111", "111000010111")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self) -> None:
        placements = [
            {shift + pos for pos in mask}
            for mask in self.offsets()
            for shift in range(self.window - mask[-1])
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(mask.isdisjoint(substituted) for mask in placements):
                raise ValueError(
                    f"the masks miss a window with substitutions at {substituted}"
                )

    def offsets(self) -> list[list[int]]:
        return [
            [pos for pos, flag in enumerate(mask) if flag == "1"] for mask in self.masks
        ]


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    every_item: bool = True,
) -> DataFrame:
    """Return every maximal overlap between a document and a ``benchmark`` item (``item_id, text``).

    Each row has the ``DOC_KEY``, ``doc_id``, ``item_id``, the document's word range ``first_word`` to ``end_word``
    (exclusive), the ``item_word`` aligned with ``first_word``, and the number of ``substitutions``. Case,
    punctuation and whitespace are ignored. Items shorter than a window must match in full with no substitutions.
    Null items and items shorter than every mask never match.

    With ``every_item=False`` the same documents are found, but common passages report only representative items.
    """
    items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    items = items.select(F.xxhash64("item_id", "text").alias("item"), "item_id", "text")
    region_schema = (
        "first long, words array<long>, seeds array<struct<seed: long, at: long>>"
    )
    items = stored(
        items.mapInArrow(
            partial(_extract_benchmark_regions, seeds=seeds),
            f"item long, item_id long, {region_schema}",
        )
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(items.select(F.inline("seeds")))
    )

    extract_regions = partial(_extract_document_regions, seeds=seeds, bits=bloom_filter)
    candidates = select_keyed_texts(docs).mapInArrow(
        extract_regions, f"id long, text_hash long, doc_id long, {region_schema}"
    )
    candidates = stored(
        candidates.withColumn("region", F.unhex(F.sha2(F.to_json("words"), 256)))
    )
    regions = stored(candidates.select("region", "words", "seeds").distinct())
    overlaps = _region_overlaps(
        _find_seed_hits(regions, items, seeds, every_item), regions, items, seeds
    )
    occurrences = candidates.select(*DOC_KEY, "doc_id", "first", "region").distinct()
    return (
        salted_join(occurrences, overlaps, ["region"], "id")
        .withColumns(
            {name: F.col("first") + F.col(name) for name in ("first_word", "end_word")}
        )
        .select(*DOC_KEY, "doc_id", "item_id", *_OVERLAP_COLUMNS)
    )


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items, longest_overlap`` for every row, based on ``find_overlaps``.

    Null and empty texts are never flagged, and an empty benchmark flags nothing. Each row is evaluated on its own
    text even if its id is null or not unique, and duplicate rows get the same result. Other columns are ignored,
    and empty input gives empty output. Items with a null id count as a single item.
    """
    overlap_stats = find_overlaps(docs, benchmark, seeds).groupBy(DOC_KEY)
    overlap_stats = overlap_stats.agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.max(F.col("end_word") - F.col("first_word")).alias("longest"),
    )
    docs_with_stats = select_keyed_texts(docs).join(overlap_stats, DOC_KEY, "left")
    return docs_with_stats.selectExpr(
        "doc_id",
        "isnotnull(n_items) AS contaminated",
        "nvl(n_items, 0) AS n_items",
        "nvl(longest, 0) AS longest_overlap",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the rows that ``detect_contamination`` would flag, preserving all columns."""
    return exclude_documents(
        docs, find_overlaps(docs, benchmark, seeds, every_item=False)
    )


def _find_seed_hits(
    regions: DataFrame, items: DataFrame, seeds: SpacedSeeds, every_item: bool
) -> DataFrame:
    """Find positions where a region and an item match under a mask. Items shorter than a window keep all seeds."""
    has_window = (F.size("words") >= seeds.window).alias("has_window")
    region_seeds = regions.select("region", F.inline("seeds"))
    item_seeds = items.select("item", has_window, F.inline("seeds"))
    seed_counts = item_seeds.filter("has_window").groupBy("seed", "has_window").count()
    common_seeds = broadcast_if_small(
        seed_counts.filter(F.col("count") > _COMMON_SEED_USES).drop("count")
    )
    rare_seeds = item_seeds.join(
        common_seeds, common_seeds.columns, "left_anti"
    ).withColumnRenamed("at", "item_at")
    hits = salted_join(region_seeds, rare_seeds, ["seed"], "region").select(
        _HIT_COLUMNS
    )
    if common_seeds.isEmpty():
        return hits
    region_windows = _extract_candidate_windows(
        salted_join(region_seeds, common_seeds, ["seed"], "region"),
        regions,
        "region",
        seeds,
    )
    item_windows = _extract_candidate_windows(
        item_seeds.join(common_seeds, common_seeds.columns), items, "item", seeds
    )
    return hits.union(
        _find_window_hits(region_windows, item_windows, seeds, every_item)
    )


def _extract_candidate_windows(
    seed_positions: DataFrame, texts: DataFrame, key: str, seeds: SpacedSeeds
) -> DataFrame:
    """Return ``key, at, words`` and the hash ``window`` for each full window that may contain one of the seeds."""
    lookback = seeds.window - 1 - min(offsets[-1] for offsets in seeds.offsets())
    starts = seed_positions.select(
        key,
        F.explode(F.sequence(F.greatest(F.col("at") - lookback, F.lit(0)), "at")).alias(
            "at"
        ),
    )
    return stored(
        texts.join(starts.groupBy(key).agg(F.collect_set("at").alias("starts")), key)
        .select(key, F.explode("starts").alias("at"), "words")
        .filter(F.col("at") + seeds.window <= F.size("words"))
        .withColumn("words", F.slice("words", F.col("at") + 1, seeds.window))
        .withColumn("window", F.xxhash64("words"))
    )


def _find_window_hits(
    region_windows: DataFrame,
    item_windows: DataFrame,
    seeds: SpacedSeeds,
    every_item: bool,
) -> DataFrame:
    """Find positions of windows that match within the substitution limit. Windows are deduplicated before masking."""
    ignored_combinations = [
        list(ignored)
        for ignored in combinations(range(seeds.window), seeds.substitutions)
    ]
    seed = F.xxhash64(
        "ignored", F.filter("words", lambda _, pos: ~F.array_contains("ignored", pos))
    )

    def hash_masked_windows(windows: DataFrame) -> DataFrame:
        ignored = F.explode(
            F.lit(ignored_combinations).cast("array<array<int>>")
        ).alias("ignored")
        return (
            windows.select("window", "words")
            .distinct()
            .select("*", ignored)
            .select("window", seed.alias("seed"))
        )

    item_seeds = hash_masked_windows(item_windows).withColumnRenamed(
        "window", "item_window"
    )
    item_positions = item_windows.selectExpr(
        "window AS item_window", "item", "at AS item_at"
    )
    if not every_item:
        item_seeds = item_seeds.dropDuplicates(["seed"])
        item_positions = item_positions.dropDuplicates(["item_window"])
    window_pairs = stored(
        salted_join(hash_masked_windows(region_windows), item_seeds, ["seed"], "window")
        .drop("seed")
        .distinct()
    )
    item_matches = stored(
        salted_join(window_pairs, item_positions, ["item_window"], "window")
    )
    return salted_join(
        region_windows.drop("words"), item_matches, ["window"], "region"
    ).select(_HIT_COLUMNS)


def _region_overlaps(
    hits: DataFrame, regions: DataFrame, items: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Verify the hits and return the overlaps of distinct regions with items, using region-relative word positions."""
    shifts = stored(
        hits.groupBy("region", "item").agg(
            F.collect_set(F.col("at") - F.col("item_at")).alias("shifts")
        )
    )
    item_words = items.select("item", "item_id", F.col("words").alias("item_words"))
    alignments = salted_join(shifts, item_words, ["item"], "region").join(
        regions.drop("seeds"), "region"
    )
    overlap_schema = ", ".join(
        f"{name} long" for name in ("item_id", *_OVERLAP_COLUMNS)
    )
    return alignments.mapInArrow(
        partial(_verify, seeds=seeds), f"region binary, {overlap_schema}"
    )


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the seeds as bytes. Aggregating in Spark collects at most one row per 64-bit word."""
    n_bits = min(
        _MOST_FILTER_BITS,
        1 << (_BLOOM_BITS_PER_SEED * (item_seeds.count() + 1)).bit_length(),
    )
    probes = F.array(
        *(
            F.shiftrightunsigned("seed", shift).bitwiseAND(n_bits - 1)
            for shift in _PROBE_SHIFTS
        )
    )
    nonzero_words = (
        item_seeds.select(F.explode(probes).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, "<i8")
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset.view(np.uint8)


def _probe_bloom_filter(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in the filter built by ``_build_bloom_filter``."""

    def is_bit_set(values: np.ndarray, shift: int) -> np.ndarray:
        bit_idx = (values >> shift) & (8 * len(bits) - 1)
        return ((bits[bit_idx >> 3] >> (bit_idx.astype(np.uint8) & 7)) & 1).view(bool)

    candidates = np.flatnonzero(is_bit_set(hashes, _PROBE_SHIFTS[0]))
    for shift in _PROBE_SHIFTS[1:]:
        candidates = candidates[is_bit_set(hashes[candidates], shift)]
    return candidates


def _extract_seeds(
    words: np.ndarray,
    text_offsets: np.ndarray,
    seeds: SpacedSeeds,
    bits: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending positions and hashes of seeds that fit in one text and pass the optional Bloom filter."""
    positions, seed_hashes = [], []
    for mask_idx, mask_offsets in enumerate(seeds.offsets()):
        hashes = combine_hashes(words, mask_offsets).view(np.int64)
        hashes += mask_idx
        starts = (
            np.arange(len(hashes))
            if bits is None
            else _probe_bloom_filter(hashes, bits)
        )
        starts = starts[
            starts + mask_offsets[-1]
            < text_offsets[find_item_indices(text_offsets, starts) + 1]
        ]
        positions.append(starts)
        seed_hashes.append(hashes[starts])
    order = np.argsort(np.concatenate(positions), kind="stable")
    return np.concatenate(positions)[order], np.concatenate(seed_hashes)[order]


def _extract_benchmark_regions(
    batches: Batches, seeds: SpacedSeeds
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text"):
        words, offsets = plain_words(batch["text"])
        yield _build_regions(
            batch, words, offsets, *_extract_seeds(words, offsets, seeds), seeds.window
        )


def _extract_document_regions(
    batches: Batches, seeds: SpacedSeeds, bits: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text"):
        words, offsets = plain_words(batch["text"])
        yield _build_regions(
            batch,
            words,
            offsets,
            *_extract_seeds(words, offsets, seeds, bits.value),
            seeds.window,
        )


def _build_regions(
    batch: pa.RecordBatch,
    words: np.ndarray,
    offsets: np.ndarray,
    positions: np.ndarray,
    hashes: np.ndarray,
    window: int,
) -> pa.RecordBatch:
    """Build one row per region by merging the overlapping spans within ``window`` words of each seed."""
    text_idx = find_item_indices(offsets, positions)
    starts = np.maximum(positions - window, offsets[text_idx])
    ends = np.minimum(positions + window, offsets[text_idx + 1])
    region_idx = np.cumsum(starts >= np.concatenate([[0], ends])[:-1]) - 1
    first_seed_idx = find_run_starts(region_idx)
    starts, sizes = (
        starts[first_seed_idx],
        np.maximum.reduceat(ends, first_seed_idx) - starts[first_seed_idx],
    )
    seed_structs = pa.StructArray.from_arrays(
        [hashes, positions - starts[region_idx]], ["seed", "at"]
    )
    return with_columns(
        batch.drop_columns("text").take(text_idx[first_seed_idx]),
        first=starts - offsets[text_idx[first_seed_idx]],
        words=to_list_array(
            words[concat_ranges(starts, sizes)].view(np.int64),
            lengths_to_offsets(sizes),
        ),
        seeds=to_list_array(seed_structs, np.append(first_seed_idx, len(positions))),
    )


def _verify(batches: Batches, seeds: SpacedSeeds) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        overlaps = []
        for row in range(batch.num_rows):
            words, item_words, shifts = (
                batch[name][row].values.to_numpy()
                for name in ("words", "item_words", "shifts")
            )
            for shift in shifts.tolist():
                low = max(shift, 0)
                high = min(len(item_words) + shift, len(words))
                mismatches = words[low:high] != item_words[low - shift : high - shift]
                for start, end in _find_matching_spans(
                    mismatches, len(item_words), seeds
                ):
                    overlaps.append(
                        (
                            row,
                            low + start,
                            low + end,
                            low + start - shift,
                            mismatches[start:end].sum(),
                        )
                    )
        if overlaps:
            rows, *columns = np.array(overlaps, np.int64).T
            yield with_columns(
                batch.select(["region", "item_id"]).take(rows),
                **dict(zip(_OVERLAP_COLUMNS, columns)),
            )


def _find_matching_spans(
    mismatches: np.ndarray, item_length: int, seeds: SpacedSeeds
) -> Iterator[tuple[int, int]]:
    """Yield the spans of an alignment covered by matching windows, trimmed to their first and last matching word."""
    window, max_mismatches = (
        (seeds.window, seeds.substitutions)
        if item_length >= seeds.window
        else (item_length, 0)
    )
    prefix_sums = lengths_to_offsets(mismatches)
    match_starts = np.flatnonzero(
        prefix_sums[window:] - prefix_sums[:-window] <= max_mismatches
    )
    for run in (
        np.split(match_starts, np.flatnonzero(np.diff(match_starts) > window) + 1)
        if len(match_starts)
        else ()
    ):
        matched_positions = run[0] + np.flatnonzero(
            ~mismatches[run[0] : run[-1] + window]
        )
        yield matched_positions[0], matched_positions[-1] + 1
