"""A byte-level convolutional network for binary text classification.

Each byte is encoded as a learned embedding plus a repeat flag, set when the next eight bytes recur shortly after.
The flag lets narrow filters detect repetition. Filters are applied at every position and max-pooled over 128-byte
chunks with 50% overlap. A logistic output layer combines each filter's mean and maximum over all chunks, which
capture how widespread a pattern is and how strong its best match is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tickloom.llm.batches import lengths_to_offsets, flatten_bytes
from tickloom.llm.hashing import hash_windows
from tickloom.llm.learning import Weights, optimize_adam, init_layer_weights, sigmoid

WIDTH, CHANNELS, FILTERS = 8, 8, 16
# Each chunk is built from two adjacent cells, so each position is convolved only once.
CELL_SIZE = 64

_PADDING_SYMBOL = 256
_VOCAB_SIZE = _PADDING_SYMBOL + 1
_ECHO_BYTES, _ECHO_REACH = 8, 32
_CELLS_AT_ONCE = 256


@dataclass(frozen=True)
class ByteNetwork:
    weights: Weights

    @classmethod
    def untrained(cls, seed: int = 0, prior: float = 0.5) -> ByteNetwork:
        """Initialize a network with random filters and zero output weights, so it always predicts ``prior``."""
        rng = np.random.default_rng(seed)
        weights = {
            "embedding": 0.3
            * rng.standard_normal((_VOCAB_SIZE, CHANNELS - 1), np.float32),
            "filters": init_layer_weights(rng, WIDTH * CHANNELS, FILTERS),
            "thresholds": np.zeros(FILTERS, np.float32),
            "output": np.zeros(2 * FILTERS),
            "bias": np.log([prior / (1 - prior)]),
        }
        return cls(weights)

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        steps: int = 250,
        n_per_class: int = 8,
        seed: int = 0,
    ) -> ByteNetwork:
        """Train on mini-batches with ``n_per_class`` full texts from each class.

        Each batch is augmented with a random crop of every text, so length does not leak the label. Very short crops
        of positive texts are added too; otherwise tiny texts, which activate few filters, would look repetitive.
        """
        network = cls.untrained(seed)
        rng = np.random.default_rng(seed)
        rows_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]

        def random_crop(text: bytes, size: int) -> bytes:
            return text[rng.integers(max(len(text) - size, 0) + 1) :][:size]

        def compute_batch_gradients() -> Weights:
            sampled = np.concatenate(
                [rng.choice(rows, n_per_class) for rows in rows_by_label]
            )
            full_texts = texts.take(sampled).cast(pa.binary()).to_pylist()
            crops = [
                random_crop(text, rng.integers(2 * CELL_SIZE, 6 * CELL_SIZE))
                for text in full_texts
            ]
            crops += [
                random_crop(text, rng.integers(CELL_SIZE))
                for text in full_texts[n_per_class:]
            ]
            return network.gradients(
                pa.array(full_texts + crops), np.repeat([0, 1, 0, 1, 1], n_per_class)
            )

        optimize_adam(network.weights, compute_batch_gradients, steps, rate=0.02)
        return network

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        symbols, offsets = _encode_and_pad(texts)
        table = self._table()
        cell_maxima = np.empty((offsets[-1], FILTERS), np.float32)
        for start in range(0, len(cell_maxima), _CELLS_AT_ONCE):
            segment = _add_repeat_flags(
                symbols[start * CELL_SIZE :], _CELLS_AT_ONCE * CELL_SIZE + WIDTH
            )
            cell_maxima[start : start + _CELLS_AT_ONCE] = (
                self._responses(table, segment).max(axis=0).max(axis=1)
            )
        return self._output(_pool(self._activations(cell_maxima, offsets), offsets)[1])

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> Weights:
        """Compute gradients of the mean cross-entropy loss. They flow only through each filter's argmax per cell."""
        symbols, offsets = _encode_and_pad(texts)
        symbols = _add_repeat_flags(symbols, len(symbols))
        table = self._table()
        text_idx = np.repeat(np.arange(len(texts)), np.diff(offsets))
        responses = self._responses(table, symbols)
        stride_maxima = responses.max(axis=0)
        stride_idx = stride_maxima.argmax(axis=1)
        cell_idx, filter_idx = np.indices(stride_idx.shape)
        max_pos = (
            cell_idx * CELL_SIZE
            + stride_idx * WIDTH
            + responses[:, cell_idx, stride_idx, filter_idx].argmax(axis=0)
        )
        cells = self._activations(stride_maxima.max(axis=1), offsets)
        chunks, features = _pool(cells, offsets)

        d_logits = (self._output(features) - labels) / len(texts)
        d_mean, d_max = np.split(np.outer(d_logits, self.weights["output"]), 2, axis=1)
        is_max = chunks == features[text_idx, FILTERS:]
        n_ties = np.add.reduceat(is_max.astype(int), offsets[:-1])
        d_chunks = (d_mean / (np.diff(offsets)[:, None] - 1))[text_idx] + is_max * (
            d_max / n_ties
        )[text_idx]
        d_chunks *= chunks > 0
        d_cells = d_chunks * (chunks == cells)
        d_cells[1:] += (d_chunks * (chunks != cells))[:-1]

        taps = np.arange(WIDTH)
        flat_idx = (
            symbols[max_pos[..., None] + taps].astype(int) * WIDTH + taps
        ) * FILTERS + filter_idx[..., None]
        symbol_grads = np.bincount(
            flat_idx.ravel(),
            np.repeat(d_cells.ravel(), WIDTH),
            len(table) * WIDTH * FILTERS,
        )
        symbol_grads = symbol_grads.reshape(len(table), WIDTH, FILTERS)
        d_table = np.einsum(
            "swf,wcf->sc",
            symbol_grads,
            self.weights["filters"].reshape(WIDTH, CHANNELS, FILTERS),
        )
        return {
            "embedding": (d_table[:_VOCAB_SIZE] + d_table[_VOCAB_SIZE:])[:, :-1],
            "filters": np.einsum("swf,sc->wcf", symbol_grads, table).reshape(
                -1, FILTERS
            ),
            "thresholds": d_cells.sum(axis=0),
            "output": d_logits @ features,
            "bias": d_logits.sum(keepdims=True),
        }

    def _table(self) -> np.ndarray:
        """Build the embedding lookup table: all symbols with the repeat flag unset, then all with it set."""
        repeat_flags = np.repeat(np.float32([0, 1]), _VOCAB_SIZE)
        return np.column_stack(
            [np.tile(self.weights["embedding"], (2, 1)), repeat_flags]
        )

    def _responses(self, table: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Compute filter responses by phase, cell and stride. Windows in a phase are contiguous, avoiding copies."""
        inputs = table.take(symbols, axis=0)
        size = len(symbols) - WIDTH
        responses = np.empty((WIDTH, size // WIDTH, FILTERS), np.float32)
        for phase in range(WIDTH):
            windows = inputs[phase : phase + size].reshape(-1, WIDTH * CHANNELS)
            np.matmul(windows, self.weights["filters"], out=responses[phase])
        return responses.reshape(WIDTH, -1, CELL_SIZE // WIDTH, FILTERS)

    def _activations(self, cell_maxima: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        cells = np.maximum(cell_maxima + self.weights["thresholds"], 0)
        cells[offsets[1:] - 1] = 0
        return cells

    def _output(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(
            (features * self.weights["output"]).sum(axis=1) + self.weights["bias"]
        )


def _encode_and_pad(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbols and cell offsets of the texts, each padded to whole cells plus one trailing padding cell."""
    data, byte_offsets = flatten_bytes(texts)
    offsets = lengths_to_offsets(
        np.maximum(-(-np.diff(byte_offsets) // CELL_SIZE), 1) + 1
    )
    symbols = np.full(offsets[-1] * CELL_SIZE + WIDTH, _PADDING_SYMBOL, np.uint16)
    for dest, start, end in zip(
        (offsets * CELL_SIZE).tolist(), byte_offsets.tolist(), byte_offsets[1:].tolist()
    ):
        symbols[dest : dest + end - start] = data[start:end]
    return symbols, offsets


def _add_repeat_flags(symbols: np.ndarray, count: int) -> np.ndarray:
    """Return the first ``count`` symbols with repeat flags. Only those symbols and a short lookahead are hashed."""
    symbols = symbols[: count + _ECHO_REACH + _ECHO_BYTES]
    ngram_hashes = (hash_windows(symbols.astype(np.uint8), _ECHO_BYTES) >> 48).astype(
        np.uint16
    )
    is_repeated = np.zeros(len(symbols), bool)
    for distance in range(1, _ECHO_REACH + 1):
        is_repeated[: len(ngram_hashes) - distance] |= (
            ngram_hashes[:-distance] == ngram_hashes[distance:]
        )
    return (
        symbols + (is_repeated & (symbols != _PADDING_SYMBOL)) * np.uint16(_VOCAB_SIZE)
    )[:count]


def _pool(cells: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the max-pooled chunk starting at each cell, and the mean and maximum over each text's chunks."""
    chunks = np.maximum(cells, np.roll(cells, -1, axis=0))
    chunks[offsets[1:] - 1] = 0
    means = np.add.reduceat(chunks, offsets[:-1], dtype=float) / (
        np.diff(offsets)[:, None] - 1
    )
    return chunks, np.hstack([means, np.maximum.reduceat(chunks, offsets[:-1])])
