from __future__ import annotations

from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    collect_row_counts,
    make_documents_df,
    replace_random_words,
    make_df,
    prose,
    random_words,
)
from tickloom.llm import decontamination
from tickloom.llm.decontamination import (
    SpacedSeeds,
    detect_contamination,
    drop_contaminated,
    find_overlaps,
)
from tickloom.session import default_settings


def make_benchmark_df(spark, items):
    return make_df(spark, items, item_id=pa.int64(), text=pa.string())


def has_overlap_brute_force(text: str, item: str) -> bool:
    """Return whether any 13-word window of ``text`` matches one of ``item`` with at most two substitutions."""
    text_windows, item_windows = (
        [words[i : i + 13] for i in range(len(words) - 12)]
        for words in (text.split(), item.split())
    )
    return any(
        sum(map(str.__ne__, left, right)) <= 2
        for left in text_windows
        for right in item_windows
    )


@pytest.fixture
def verified_pairs(monkeypatch) -> list[int]:
    """Record the number of candidate (region, item) pairs verified by each search."""
    pair_counts = []
    original_region_overlaps = decontamination._region_overlaps

    def region_overlaps_spy(hits_df, *args):
        pair_counts.append(hits_df.select("region", "item").distinct().count())
        return original_region_overlaps(hits_df, *args)

    monkeypatch.setattr(decontamination, "_region_overlaps", region_overlaps_spy)
    return pair_counts


@pytest.mark.parametrize(
    ("filter_bits", "common_uses"), [(1 << 28, 32), (64, 32), (1 << 28, 0)]
)
def test_spaced_seed_search_matches_brute_force(
    spark, monkeypatch, filter_bits, common_uses
):
    monkeypatch.setattr(decontamination, "_MOST_FILTER_BITS", filter_bits)
    monkeypatch.setattr(decontamination, "_COMMON_SEED_USES", common_uses)
    random = Random(8)
    items = [prose(random, random.randint(13, 24)) for _ in range(6)]
    leaks = [
        replace_random_words(random, random.choice(items), random.randrange(8))
        for _ in range(150)
    ]
    texts = [
        f"{prose(random, random.randrange(4))} {leak} {prose(random, random.randrange(4))}"
        for leak in leaks
    ]
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if has_overlap_brute_force(text, item)
    }
    overlaps_df = find_overlaps(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, enumerate(items)),
    )
    assert set(collect_row_counts(overlaps_df, "doc_id", "item_id")) == expected
    assert 50 < len(expected) < 130


def test_locates_overlap_ignoring_case_and_punctuation(spark):
    random = Random(9)
    item_words = random_words(random, 30)
    leaked_words = [*item_words[5:12], "other", *item_words[13:25]]
    text = f"{prose(random, 200_000)}\n«{',  '.join(leaked_words).upper()}” — the end"
    overlaps_df = find_overlaps(
        make_documents_df(spark, [(1, text)]),
        make_benchmark_df(spark, [(4, " ".join(item_words))]),
    )
    actual = collect_row_counts(
        overlaps_df, "item_id", "first_word", "end_word", "item_word", "substitutions"
    )
    assert actual == {(4, 200_000, 200_020, 5, 1): 1}


def test_reports_per_document_offsets_for_shared_region(spark):
    random = Random(12)
    item = prose(random, 15)
    passage = f"{prose(random, 20)} {item} {prose(random, 20)}"
    docs_df = make_documents_df(
        spark, [(n, f"{prose(random, n % 7)} {passage} {passage}") for n in range(300)]
    )
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_row_counts(
            find_overlaps(docs_df, make_benchmark_df(spark, [(1, item), (2, item)])),
            "doc_id",
            "item_id",
            "first_word",
        )
    assert actual == Counter(
        (n, item_id, n % 7 + offset)
        for n in range(300)
        for item_id in (1, 2)
        for offset in (20, 75)
    )


def test_common_phrase_does_not_inflate_candidate_pairs(spark, verified_pairs):
    phrase = prose(Random(13), 8)

    def embed_phrase(prefix: str) -> str:
        return " ".join(
            [
                *(f"{prefix}a{i}" for i in range(6)),
                phrase,
                *(f"{prefix}b{i}" for i in range(6)),
            ]
        )

    items = [
        *((n, embed_phrase(f"item{n}")) for n in range(100)),
        (100, f"{phrase} short"),
    ]
    contaminated_docs = [
        (200, f"{phrase} item7b0 other item7b2 other item7b4"),
        (201, f"a {phrase} short one"),
    ]
    docs_df = make_documents_df(
        spark, [*((n, embed_phrase(f"doc{n}")) for n in range(200)), *contaminated_docs]
    )
    actual = collect_row_counts(
        find_overlaps(docs_df, make_benchmark_df(spark, items)),
        "doc_id",
        "item_id",
        "substitutions",
    )
    assert actual == {(200, 7, 2): 1, (201, 100, 0): 1}
    assert verified_pairs[0] <= 203


def test_drop_contaminated_limits_candidates_when_items_share_a_passage(
    spark, verified_pairs
):
    random = Random(14)
    passage = prose(random, 25)
    clean_docs = [(200, prose(random, 40))]
    benchmark_df = make_benchmark_df(
        spark, [(n, f"{passage} {prose(random, 10)}") for n in range(300)]
    )
    docs_df = make_documents_df(
        spark,
        [
            *(
                (n, f"{replace_random_words(random, passage, 2)} {prose(random, 10)}")
                for n in range(100)
            ),
            *clean_docs,
        ],
    )
    assert collect_row_counts(
        drop_contaminated(docs_df, benchmark_df), "doc_id", "text"
    ) == Counter(clean_docs)
    assert verified_pairs[0] <= 100 * 20


def test_handles_nulls_duplicates_and_short_items(spark):
    random = Random(10)
    long_text = prose(random, 20)
    short_text = prose(random, 8)
    tiny_text = prose(random, 6)
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, long_text),
            (1, long_text),
            (None, long_text),
            (2, short_text),
            (3, tiny_text),
            (4, None),
            (5, ""),
        ],
    )
    split_docs = [
        (8, " ".join(long_text.split()[:10])),
        (9, " ".join(long_text.split()[10:])),
    ]
    clean_docs = [
        (1, tiny_text),
        (None, None),
        (3, ""),
        (4, short_text + "x"),
        *split_docs,
    ]
    docs_df = make_documents_df(
        spark,
        [(1, long_text), (1, long_text), (None, f"a {short_text} b"), *clean_docs],
    )
    assert collect_row_counts(
        detect_contamination(docs_df, benchmark_df),
        "doc_id",
        "contaminated",
        "n_items",
        "longest_overlap",
    ) == Counter(
        [
            (1, True, 2, 20),
            (1, True, 2, 20),
            (None, True, 1, 8),
            *((doc_id, False, 0, 0) for doc_id, _ in clean_docs),
        ]
    )
    assert collect_row_counts(
        drop_contaminated(docs_df, benchmark_df), "doc_id", "text", "id"
    ) == Counter((*doc, "extra") for doc in clean_docs)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(masks=("1111111",))


def test_empty_tables(spark):
    text = prose(Random(11), 20)
    assert detect_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark, [(1, text)])
    ).isEmpty()
    assert collect_row_counts(
        detect_contamination(
            make_documents_df(spark, [(1, text)]), make_benchmark_df(spark, [])
        ),
        "contaminated",
    ) == {(False,): 1}
