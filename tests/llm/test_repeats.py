from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    Doc,
    collect_row_counts,
    make_documents_df,
    replace_random_words,
    prose,
)
from tickloom.llm.repeats import remove_repeats
from tickloom.llm.suffix_array import build_suffix_array
from tickloom.plans.lookup import look_up_counted

COLUMNS = ("doc_id", "n_bytes", "size(spans)", "kept")


def brute_force_remove_repeats(docs: list[Doc], length: int) -> Counter[tuple]:
    seen, row_counts = set(), Counter()
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if data[offset : offset + length] in seen:
                removal_mask[offset : offset + length] = b"\1" * length
            seen.add(data[offset : offset + length])
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        row_counts[
            doc_id, len(data), len(re.findall(b"\1+", removal_mask)), deduplicated
        ] += 1
    return row_counts


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"b", b"ab", b"abb", b"\xff"]), max_size=60
    ).map(b"".join)
    | st.binary()
)
def test_suffix_array_matches_naive_sort(data):
    assert build_suffix_array(np.frombuffer(data, np.uint8)).tolist() == sorted(
        range(len(data)), key=lambda offset: data[offset:]
    )


@pytest.mark.parametrize(
    ("length", "group_bytes"), [(100, 1 << 22), (100, 1500), (9, 300)]
)
def test_removes_all_but_first_occurrence(spark, length, group_bytes):
    rng = Random(length)
    passages = [prose(rng, rng.randrange(10, 80)) for _ in range(8)]

    def make_segment() -> str:
        return rng.choice(
            [
                prose(rng, 9),
                rng.choice(passages),
                replace_random_words(rng, rng.choice(passages), 1),
            ]
        )

    texts = [
        " ".join(make_segment() for _ in range(rng.randint(1, 4))) for _ in range(120)
    ]
    texts += [
        "a" * length,
        "a" * (length - 1),
        "b" * (length + 1),
        "cd" * 300,
        "é" * 77,
        "\0" * 150,
        "",
        None,
    ]
    texts += [
        "".join(rng.choices("01", k=400)),
        passages[0][:60],
        passages[0][60:],
        *texts[:9],
    ]
    docs = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    assert collect_row_counts(
        remove_repeats(make_documents_df(spark, docs), length, group_bytes), *COLUMNS
    ) == brute_force_remove_repeats(docs, length)


def test_finds_repeats_across_chunks_of_long_texts(spark):
    rng = Random(6)
    long_text = prose(rng, 25_000)
    docs = [
        (1, f"{long_text} {long_text[20_000:90_000]}"),
        (2, prose(rng, 5) + long_text[30_000:]),
    ]
    docs += [(0, long_text[-100:]), (3, "z" * 99_999)]
    assert collect_row_counts(
        remove_repeats(make_documents_df(spark, docs)), *COLUMNS
    ) == brute_force_remove_repeats(docs, 100)


def test_avoids_per_window_join_for_near_duplicates(spark, monkeypatch):
    join_row_counts = []

    def spy_on_lookup(*args):
        joined_df = look_up_counted(*args)
        join_row_counts.append(joined_df.count())
        return joined_df

    monkeypatch.setattr("tickloom.llm.repeats.look_up_counted", spy_on_lookup)
    rng = Random(8)
    original = prose(rng, 300)
    docs = [(doc_id, replace_random_words(rng, original, 1)) for doc_id in range(200)]
    result_df = remove_repeats(make_documents_df(spark, docs), group_bytes=50_000)
    assert collect_row_counts(result_df, *COLUMNS) == brute_force_remove_repeats(
        docs, 100
    )
    assert sum(join_row_counts) < sum(len(text) for _, text in docs) / 10


def test_handles_null_and_duplicate_ids(spark):
    rng = Random(7)
    first_text = prose(rng, 40)
    second_text = prose(rng, 40)
    docs = [
        (None, first_text),
        (5, first_text),
        (5, first_text),
        (6, f"A{second_text}"),
        (6, f"B{second_text}"),
        (None, None),
    ]
    assert collect_row_counts(
        remove_repeats(make_documents_df(spark, docs)), "doc_id", "length(kept)"
    ) == {
        (None, 0): 2,
        (5, len(first_text.encode())): 2,
        (6, len(second_text.encode()) + 1): 1,
        (6, 1): 1,
    }


def test_empty_table(spark):
    assert not collect_row_counts(
        remove_repeats(make_documents_df(spark, [])), *COLUMNS
    )
