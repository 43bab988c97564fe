"""Word shingling, MinHash signatures and locality-sensitive hashing (LSH) with tensored bands."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tickloom.llm.batches import lengths_to_offsets, concat_ranges
from tickloom.llm.hashing import (
    GOLDEN_GAMMA,
    combine_hashes,
    mix64,
    hash_whitespace_words,
)

# Skip verifying pairs whose minhash match count is over this many standard deviations below the mean at the threshold.
_SAFETY_DEVIATIONS = 5.5


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity threshold of ``percent`` percent over sets of ``shingle_words``-word shingles.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` yields a single
    shingle of all its words, and a text without words yields none. Shingles are represented by 64-bit hashes.
    """

    shingle_words: int = 5
    percent: int = 80

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingles in one flat array, along with the per-text offsets."""
        word_hashes, word_offsets = hash_whitespace_words(texts)
        n_words = np.diff(word_offsets)
        padding = self.shingle_words - 1
        padded = np.insert(word_hashes, np.repeat(word_offsets[1:], padding), 0)
        counts = np.maximum(n_words - padding, n_words > 0)
        starts = word_offsets[:-1] + padding * np.arange(len(texts))
        shingles = mix64(
            combine_hashes(padded, range(self.shingle_words))[
                concat_ranges(starts, counts)
            ]
        )
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_new = np.ones(len(shingles) + 1, bool)
        is_new[1:-1] = shingles[1:] != shingles[:-1]
        is_new[offsets] = True
        unique_indices = np.flatnonzero(is_new[:-1])
        return shingles[unique_indices], np.searchsorted(unique_indices, offsets)

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two non-empty sorted sets meet the Jaccard similarity threshold."""
        intersection_size = np.count_nonzero(
            left.take(np.searchsorted(left, right), mode="clip") == right
        )
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )


@dataclass(frozen=True)
class TensoredBands:
    """Tensored LSH banding with ``halves`` left and ``halves`` right half keys of ``rows`` minhashes each.

    Each combination of a left and a right half keys one hash table. The defaults give 400 tables with eight-minhash
    keys from 160 minhashes, where independent bands would need 3,200. A pair of texts at similarity 0.8 collides in
    at least one table with probability 0.99995, and a pair at 0.9 is missed about once in a billion.
    """

    halves: int = 20
    rows: int = 4

    def __post_init__(self) -> None:
        if not 1 <= self.halves <= 64 or self.rows < 1:
            raise ValueError("halves must be from 1 to 64, and rows at least 1")

    @property
    def minhashes(self) -> int:
        return 2 * self.halves * self.rows

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity collide in at least one table."""
        return (1 - (1 - similarity**self.rows) ** self.halves) ** 2

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one row of 16-bit minhashes per set. Empty sets get zeros."""
        non_empty = np.flatnonzero(np.diff(offsets))
        values = (shingles >> 32).astype(np.uint32)
        starts = offsets[non_empty]
        multipliers = (
            mix64(
                np.arange(1, self.minhashes + 1, dtype=np.uint64) * GOLDEN_GAMMA
            ).astype(np.uint32)
            | 1
        )
        min_hashes = np.stack(
            [
                np.minimum.reduceat(values * multiplier, starts)
                for multiplier in multipliers
            ],
            axis=1,
        )
        signatures = np.zeros((len(offsets) - 1, self.minhashes), np.uint16)
        signatures[non_empty] = mix64(min_hashes.astype(np.uint64)) >> 48
        return signatures

    def half_keys(self, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the left and right half keys of each signature."""
        keys = np.zeros((len(signatures), 2 * self.halves), np.uint64)
        for row in range(self.rows):
            keys = keys * GOLDEN_GAMMA + signatures[:, row :: self.rows]
        return keys[:, : self.halves].copy().view(np.int64), keys[
            :, self.halves :
        ].copy().view(np.int64)

    def collisions(
        self,
        signatures: np.ndarray,
        tile: np.ndarray,
        band: np.ndarray,
        low_priority_mask: np.ndarray,
        percent: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of row pairs that share a table key and could plausibly reach ``percent`` similarity.

        The rows of a ``tile`` are contiguous and share the left half key at index ``band``, so they collide whenever
        they also share a right half. A pair is emitted only for its first matching left half, with halves flagged
        in ``low_priority_mask`` ordered last. Rows that share a half must have the same mask bit for it.
        """
        left, right = self.half_keys(signatures)
        priority = 2 - (
            low_priority_mask[:, None] >> np.arange(self.halves) & 1
        ).astype(np.int8)
        expected_matches = self.minhashes * percent / 100
        min_matches = expected_matches - _SAFETY_DEVIATIONS * math.sqrt(
            expected_matches * (1 - percent / 100)
        )
        rows = np.arange(len(tile))
        for distance in range(1, len(tile)):
            rows = rows[rows + distance < len(tile)]
            rows = rows[tile[rows] == tile[rows + distance]]
            if not len(rows):
                return
            matched = rows[(right[rows] == right[rows + distance]).any(axis=1)]
            matched = matched[
                (
                    (left[matched] == left[matched + distance]) * priority[matched]
                ).argmax(axis=1)
                == band[matched]
            ]
            matched = matched[
                (signatures[matched] == signatures[matched + distance]).sum(axis=1)
                >= min_matches
            ]
            yield matched, matched + distance
