"""Vectorized 64-bit hashing of words and byte strings, deterministic across processes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.batches import lengths_to_offsets, flatten_bytes, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def combine_hashes(hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Combine the hashes at the given ascending ``offsets`` from each position where all offsets are in bounds."""
    count = max(len(hashes) - offsets[-1], 0)
    combined = np.zeros(count, np.uint64)
    for offset in offsets:
        combined += hashes[offset : offset + count]
        combined *= GOLDEN_GAMMA
    return combined


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a little-endian uint64, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` bytes by repeatedly doubling the hashed width."""
    hashed_width = min(width, 8)
    hashes = (sliding_uint64(data) & _LOW_BYTE_MASKS[hashed_width]) * _FIRST
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        hashes ^= hashes >> 29
        combined = hashes[:-step] * GOLDEN_GAMMA
        combined += hashes[step:]
        combined *= _SECOND
        hashes = combined
        hashed_width = hashed_width + step
    return hashes[: max(len(data) - width + 1, 0)]


def hash_whitespace_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace, and return the word hashes and each text's offsets into them."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    return _hash_words(data, offsets, (data != 0x20) & ~_between(data, 0x09, 0x0D))


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash words like ``hash_whitespace_words``, but lowercase all letters and also split on punctuation.

    The non-ASCII separators are Latin-1 symbols (U+0080 to U+00BF) and general punctuation (U+2000 to U+203F).
    """
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    in_word = (
        _between(data, ord("a"), ord("z"))
        | _between(data, ord("0"), ord("9"))
        | (data >= 0x80)
    )
    symbol_starts = np.flatnonzero(data == 0xC2)
    punct_starts = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    in_word[
        np.concatenate(
            [
                symbol_starts,
                symbol_starts + 1,
                punct_starts,
                punct_starts + 1,
                punct_starts + 2,
            ]
        )
    ] = False
    return _hash_words(data, offsets, in_word)


def _between(data: np.ndarray, low: int, high: int) -> np.ndarray:
    return (data >= low) & (data <= high)


def _hash_words(
    data: np.ndarray, text_offsets: np.ndarray, in_word: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

    chunks = sliding_uint64(data)
    hashes = mix64(
        chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_words = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_tail_chunks)
    chunk_offsets = 8 * concat_ranges(np.ones_like(n_tail_chunks), n_tail_chunks)
    tail_chunks = (
        chunks[starts[word_idx] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - chunk_offsets, 8)]
    )
    hashes[long_words] += np.add.reduceat(
        mix64(mix64(tail_chunks) + chunk_offsets.view(np.uint64)),
        lengths_to_offsets(n_tail_chunks)[:-1],
    )
    return mix64(hashes), np.searchsorted(starts, text_offsets)
