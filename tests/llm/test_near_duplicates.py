from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    Doc,
    collect_row_counts,
    make_documents_df,
    replace_random_words,
    prose,
    random_words,
)
from tickloom.llm import near_duplicates
from tickloom.llm.minhash import Similarity, TensoredBands
from tickloom.llm.near_duplicates import drop_near_duplicates, find_duplicate_clusters

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def make_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_clusters(docs: list[Doc], shingle_size: int) -> Counter[tuple]:
    shingles = {doc_id: make_shingles(text, shingle_size) for doc_id, text in docs}
    roots = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if (
            shingles[a]
            and roots[a] != roots[b]
            and 100 * len(shingles[a] & shingles[b])
            >= 80 * len(shingles[a] | shingles[b])
        ):
            min_root, max_root = sorted([roots[a], roots[b]])
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return Counter(
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, _ in docs
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAbÉé\0\xa0 \t\x0b\x1c", max_size=40), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts, shingle_size):
    hashes, bounds = Similarity(shingle_size).shingle_sets(pa.array(texts))
    hashed_sets = [set(part) for part in np.split(hashes, bounds[1:-1])]
    exact_sets = [make_shingles(text, shingle_size) for text in texts]
    assert np.diff(bounds).tolist() == [len(shingles) for shingles in exact_sets]
    assert [len(a & b) for a, b in combinations(hashed_sets, 2)] == [
        len(a & b) for a, b in combinations(exact_sets, 2)
    ]


@pytest.mark.parametrize("shared", [40, 60, 80])
def test_lsh_collision_rate_matches_expected_recall(shared):
    bands = TensoredBands()
    num_pairs = 2000
    num_unique = (100 - shared) // 2
    union = np.random.default_rng(shared).integers(
        1 << 64, size=(num_pairs, 100), dtype=np.uint64
    )
    bounds = np.arange(num_pairs + 1) * (100 - num_unique)
    left_keys, right_keys = (
        bands.half_keys(bands.signatures(part.ravel(), bounds))
        for part in (union[:, num_unique:], union[:, :-num_unique])
    )
    collided = (left_keys[0] == right_keys[0]).any(axis=1) & (
        left_keys[1] == right_keys[1]
    ).any(axis=1)
    expected_recall = bands.recall(shared / 100)
    assert collided.mean() == pytest.approx(
        expected_recall,
        abs=4 * (expected_recall * (1 - expected_recall) / num_pairs) ** 0.5,
    )


@pytest.mark.parametrize("block_rows", [256, 3])
def test_clusters_match_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(near_duplicates, "_HUGE_BLOCKS", 3)
    random = Random(3)
    base_texts = [prose(random, 90) for _ in range(12)]
    passage = prose(random, 60)
    chain_words = random_words(random, 400)
    texts = [
        replace_random_words(random, random.choice(base_texts), random.randrange(5))
        for _ in range(160)
    ]
    texts += [f"{passage} {prose(random, random.randrange(2, 30))}" for _ in range(60)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += ["One two", "one\tTWO ", "one two three", "É", "é", "", " \n", None]
    docs = list(zip(random.sample(range(-50, 1000), len(texts)), texts))
    clusters_df = find_duplicate_clusters(
        make_documents_df(spark, docs), Similarity(4), block_rows=block_rows
    )
    assert collect_row_counts(clusters_df, *COLUMNS) == brute_force_clusters(docs, 4)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    random = Random(4)
    numbers = [str(number) for number in range(300)]
    prefix = prose(random, 100_000)
    docs = [(1, " ".join(numbers[:84])), (2, " ".join(numbers[:104]))]
    docs += [(3, " ".join(numbers[150:233])), (4, " ".join(numbers[150:254]))]
    docs += [
        (5, prefix),
        (6, f"{prefix} {prose(random, 20_000)}"),
        (7, f"{prefix} {prose(random, 30_000)}"),
    ]
    actual = collect_row_counts(
        find_duplicate_clusters(make_documents_df(spark, docs)),
        "doc_id",
        "component_id",
    )
    assert sorted(actual) == [(1, 1), (2, 1), (3, 3), (4, 4), (5, 5), (6, 5), (7, 7)]


def test_large_cluster_avoids_quadratic_edge_count(spark, monkeypatch):
    random = Random(5)
    edge_counts = []
    original_component_roots = near_duplicates.component_roots

    def component_roots_spy(edges_df):
        edge_counts.append(edges_df.count())
        return original_component_roots(edges_df)

    monkeypatch.setattr(near_duplicates, "component_roots", component_roots_spy)
    base_text = prose(random, 200)
    clusters_df = find_duplicate_clusters(
        make_documents_df(
            spark,
            [(n, replace_random_words(random, base_text, 1)) for n in range(1500)],
        ),
        block_rows=50,
    )
    assert collect_row_counts(clusters_df, "component_id") == {(0,): 1500}
    assert sum(edge_counts) < 10 * 1500


@pytest.fixture
def compared(monkeypatch) -> set[tuple[int]]:
    """Record the ids compared across blocks, treating every multi-block bucket as oversized."""
    compared_ids = set()
    original_crossing_tiles = near_duplicates._crossing_tiles

    def crossing_tiles_spy(members_df):
        compared_ids.update(collect_row_counts(members_df, "id"))
        return original_crossing_tiles(members_df)

    monkeypatch.setattr(near_duplicates, "_crossing_tiles", crossing_tiles_spy)
    monkeypatch.setattr(near_duplicates, "_HUGE_BLOCKS", 1)
    return compared_ids


def test_skips_pairwise_comparison_of_unrelated_documents_sharing_a_passage(
    spark, compared
):
    random = Random(6)
    # The passage has 80 shingles, so adding 20 words puts a document exactly at the similarity threshold.
    passage = prose(random, 84)
    docs = [
        (0, passage),
        *(
            (n, f"{passage} {n} {prose(random, 19 if n == 1 else 20)}")
            for n in range(1, 200)
        ),
    ]
    actual = collect_row_counts(
        find_duplicate_clusters(make_documents_df(spark, docs), block_rows=10),
        "doc_id",
        "component_id",
    )
    assert sorted(actual) == [(0, 0), (1, 0), *((n, n) for n in range(2, 200))]
    assert compared == {(0,), (1,)}


def test_skips_pairwise_comparison_of_small_clusters_sharing_a_passage(spark, compared):
    random = Random(7)
    passage = prose(random, 100)
    originals = [f"{passage} {prose(random, 70)}" for _ in range(150)]
    docs = list(
        enumerate([*originals, *(f"{text} {prose(random, 3)}" for text in originals)])
    )
    assert collect_row_counts(
        find_duplicate_clusters(make_documents_df(spark, docs), block_rows=10), *COLUMNS
    ) == brute_force_clusters(docs, 5)
    assert not compared


def test_skips_second_pass_for_documents_similar_only_to_the_shortest(spark, compared):
    random = Random(8)
    # The passage has 80 shingles, so two documents are near duplicates if they add at most 20 words in total.
    passage = prose(random, 84)
    extra_word_counts = [*(11 + n % 10 for n in range(200)), 5]
    docs = [
        (n, f"{passage} {n} {prose(random, count - 1)}")
        for n, count in enumerate(extra_word_counts)
    ]
    assert collect_row_counts(
        find_duplicate_clusters(make_documents_df(spark, docs), block_rows=10), *COLUMNS
    ) == brute_force_clusters(docs, 5)
    assert compared <= {
        (n,) for n, count in enumerate(extra_word_counts) if count <= 15
    }


def test_pair_is_emitted_by_exactly_one_band_preferring_non_avoided_bands():
    bands = TensoredBands(halves=3, rows=1)
    signatures = np.ones((2, bands.minhashes), np.uint16)
    tile = np.zeros(2)

    def emits_pair(band: int, avoided_mask: int) -> bool:
        return any(
            len(rows)
            for rows, _ in bands.collisions(
                signatures, tile, tile + band, np.full(2, avoided_mask), 80
            )
        )

    for avoided_mask, expected_band in {
        0b000: 0,
        0b001: 1,
        0b011: 2,
        0b101: 1,
        0b111: 0,
    }.items():
        assert [band for band in range(3) if emits_pair(band, avoided_mask)] == [
            expected_band
        ]


def test_keeps_one_row_per_cluster_with_nulls_and_duplicate_ids(spark):
    docs = [
        (7, "a"),
        (7, "a"),
        (9, "A"),
        (None, "a"),
        (None, "b"),
        (None, "b"),
        (3, "c"),
        (3, "d"),
        (4, None),
        (5, ""),
    ]
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, docs))
    assert deduplicated_df.columns == make_documents_df(spark, docs).columns
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == Counter(
        [(7, "a"), (None, "b"), (3, "c"), (3, "d"), (4, None), (5, "")]
    )


def test_empty_table(spark):
    assert not collect_row_counts(
        find_duplicate_clusters(make_documents_df(spark, [])), *COLUMNS
    )
