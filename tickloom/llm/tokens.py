"""Tokenize documents and split their token ids into pieces of bounded length."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickloom.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_bytes,
    slice_by_text_bytes,
)
from tickloom.llm.frames import text_or_empty

TOKEN_ID_DTYPE = np.dtype("<u4")

_LOOKUP_BATCH_BYTES = 8 << 20
_ENCODE_BATCH_BYTES = 1 << 16
_REMEMBERED_WORDS = 2_000_000
_SPACING_PROBE = " It's 12 o'clock,\n\n  isn't it? -- (Yes.) \t'sé \u0301x "


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into pieces of at most ``max_length`` tokens.

    Returns ``doc_id, piece, start, length, ids``, where ``ids`` holds little-endian unsigned 32-bit integers and
    ``start`` is the piece's token offset in the document. ``tokenizer_path`` is a JSON file for the ``tokenizers``
    library and only needs to exist on the driver.

    A null or empty text gives one piece containing only ``end_id``. Every row gets its own pieces, even if it is a
    duplicate or has a null id. Other columns are ignored, and empty input gives an empty result.
    """
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def tokenize_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        # Workers keep broadcast values between tasks, so the encoder's word cache is reused too.
        encoder = broadcast_state.value.setdefault(
            "encoder", Encoder(broadcast_state.value["definition"])
        )
        for batch in rebatch_by_bytes(batches, "text", _LOOKUP_BATCH_BYTES):
            for row_slice, ids, offsets in encoder.encode(batch["text"]):
                yield _split_into_pieces(
                    batch["doc_id"][row_slice],
                    np.insert(ids, offsets[1:], end_id),
                    np.diff(offsets) + 1,
                    max_length,
                )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, totals: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-totals // max_length)
    doc_idx = np.repeat(np.arange(len(totals)), piece_counts)
    piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(totals[doc_idx] - piece_idx * max_length, max_length)
    columns = [
        doc_ids.take(doc_idx),
        piece_idx.astype(np.int32),
        piece_idx * max_length,
        lengths,
        to_binary_array(ids, lengths_to_offsets(lengths)),
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


class Encoder:
    """Wraps a tokenizer, caching token ids per word if it ignores whitespace and encoding whole texts otherwise."""

    def __init__(self, definition: str):
        self._definition = definition
        self._forget()

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Encode the texts in batches, yielding each batch's row slice, concatenated token ids and per-text offsets."""
        if not self._ignores_spacing:
            for row_slice in slice_by_text_bytes(texts):
                ids, counts = self._encode_whole(texts[row_slice])
                yield row_slice, ids, lengths_to_offsets(counts)
            return
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        word_offsets = word_lists.offsets.to_numpy()
        cache_indices = self._entries_of(words.dictionary)
        starts = lengths_to_offsets(self._counts)[cache_indices]
        counts = self._counts[cache_indices]
        for row_slice in slice_by_text_bytes(texts):
            offsets = word_offsets[row_slice.start : row_slice.stop + 1]
            word_indices = words.indices.to_numpy()[offsets[0] : offsets[-1]]
            yield row_slice, self._ids[
                concat_ranges(starts[word_indices], counts[word_indices])
            ], lengths_to_offsets(counts[word_indices])[offsets - offsets[0]]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _ignores_spacing(self) -> bool:
        whole_text_ids, _ = self._encode_whole(pa.array([_SPACING_PROBE]))
        per_word_ids, _ = self._encode_whole(pa.array(_SPACING_PROBE.split()))
        return np.array_equal(whole_text_ids, per_word_ids)

    def _entries_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of these distinct words, encoding and caching any that are missing."""
        if (
            len(self._words) > _REMEMBERED_WORDS
            or len(self._ids) > 8 * _REMEMBERED_WORDS
        ):
            self._forget()
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_hits = np.flatnonzero(word_indices >= 0)
        cache_indices[word_indices[cache_hits]] = cache_hits
        new_words = words.filter(cache_indices < 0).cast(pa.string())
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids, counts = self._encode_whole(new_words)
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids, self._counts = np.concatenate([self._ids, ids]), np.concatenate(
            [self._counts, counts]
        )
        return cache_indices

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [np.empty(0, TOKEN_ID_DTYPE)], []
        for row_slice in slice_by_text_bytes(texts, _ENCODE_BATCH_BYTES):
            encodings = self._tokenizer.encode_batch_fast(
                texts[row_slice].to_pylist(), add_special_tokens=False
            )
            ids_per_text = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(ids_per_text), TOKEN_ID_DTYPE))
            counts += map(len, ids_per_text)
        return np.concatenate(ids), np.array(counts, np.int32)

    def _forget(self) -> None:
        self._words, self._ids, self._counts = (
            pa.array([], pa.string()),
            np.empty(0, TOKEN_ID_DTYPE),
            np.empty(0, np.int32),
        )
