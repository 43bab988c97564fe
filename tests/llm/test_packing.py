from __future__ import annotations

from collections import Counter
from itertools import combinations
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import collect_row_counts, make_documents_df, make_df, prose
from tickloom.llm import tokens
from tickloom.llm.packing import best_two_fit, pack, build_sequences
from tickloom.llm.tokens import (
    TOKEN_ID_DTYPE,
    Encoder,
    tokenize_documents,
    get_tokenizer_path,
)

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def planned(lengths: list[int], capacity: int) -> list[list[int]]:
    plan = best_two_fit(np.bincount(np.array(lengths, int), minlength=capacity + 1))
    return [
        sorted(sequence.elements())
        for sequence, repeats in plan
        for _ in range(repeats)
    ]


def reference_packing(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining, bins = sorted(lengths, reverse=True), []
    while remaining:
        current_bin = []
        for length in list(remaining):
            if sum(current_bin) + length <= capacity:
                current_bin.append(length)
                remaining.remove(length)
        swap_pairs = [
            pair
            for pair in combinations(remaining, 2)
            if current_bin[-1] < sum(pair) <= capacity - sum(current_bin[:-1])
        ]
        if swap_pairs and len(current_bin) > 1:
            remaining = sorted([*remaining, current_bin.pop()], reverse=True)
            for length in max(swap_pairs, key=lambda pair: (sum(pair), min(pair))):
                current_bin.append(length)
                remaining.remove(length)
        bins.append(sorted(current_bin))
    return bins


def pieces_of(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), piece=pa.int32(), length=pa.int64())


def test_swap_uses_fewer_sequences_than_greedy_packing():
    assert planned([4, 4, 3, 3, 3, 3], 10) == [[3, 3, 4], [3, 3, 4]]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.integers(1, 30) | st.integers(6, 11), max_size=50))
def test_histogram_packing_matches_reference(lengths):
    assert planned(lengths, 30) == reference_packing(lengths, 30)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_encoder_matches_tokenizer_regardless_of_cache_state(monkeypatch, name):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 300)
    random = Random(21)
    path = get_tokenizer_path(name)
    encoder = Encoder(Path(path).read_text("utf-8"))
    tokenizer = Tokenizer.from_file(path)
    fragments = [
        *" \n\t\x0b\x0c\r\x1c\x85\xa0\u2003\0'\u0301eΣİ😀1.",
        "  ",
        "'s",
        "word",
        "<|endoftext|>",
    ]
    for _ in range(6):
        texts = [
            "".join(random.choices(fragments, k=random.randrange(30)))
            for _ in range(60)
        ]
        ((_, ids, bounds),) = encoder.encode(pa.array(["skipped", *texts])[1:])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == expected


def test_documents_round_trip_through_packed_sequences(spark):
    random = Random(22)
    capacity = 64
    path = get_tokenizer_path(WORD_TOKENIZER)
    docs = [(i, prose(random, random.randrange(40))) for i in range(200)]
    docs += [(None, "no id"), docs[0], (200, None), (201, "")]
    docs += [(202, "a " * 63), (203, "a " * 64), (204, prose(random, 9000))]
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            TOKEN_ID_DTYPE,
        )
        piece_starts = enumerate(range(0, len(ids), capacity))
        expected.update(
            (doc_id, piece, start, ids[start : start + capacity].tobytes())
            for piece, start in piece_starts
        )

    packed_df = pack(
        tokenize_documents(make_documents_df(spark, docs), path, 1, capacity), capacity
    )
    sequences_df = build_sequences(packed_df)
    round_trip_df = packed_df.drop("ids").join(sequences_df, "sequence_id")
    assert (
        collect_row_counts(
            round_trip_df,
            "doc_id",
            "piece",
            "start",
            "substring(ids, 4 * `offset` + 1, 4 * length)",
        )
        == expected
    )
    sequence_lengths = dict(
        collect_row_counts(sequences_df, "sequence_id", "length(ids) div 4").keys()
    )
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) == capacity
    )
    assert sum(sequence_lengths.values()) == sum(
        len(ids) // 4 for *_, ids in expected.elements()
    )
    assert len(sequence_lengths) <= 1.01 * sum(sequence_lengths.values()) / capacity + 1


def test_packing_is_independent_of_row_order(spark):
    rows = [(i, 0, 1 + i % 7) for i in range(100)]
    forward_df, reversed_df = (
        pack(pieces_of(spark, ordered_rows), 10) for ordered_rows in (rows, rows[::-1])
    )
    columns = ("doc_id", "sequence_id", "`offset`", "rank")
    assert collect_row_counts(forward_df, *columns) == collect_row_counts(
        reversed_df, *columns
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        pack(pieces_of(spark, [(1, 0, length)]), 10)


def test_empty_table(spark):
    assert pack(
        tokenize_documents(
            make_documents_df(spark, []), get_tokenizer_path(WORD_TOKENIZER), 1, 8
        ),
        8,
    ).isEmpty()
