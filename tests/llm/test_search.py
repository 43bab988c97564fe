from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import collect_row_counts, make_df
from tickloom.llm.search import (
    _IndexShard,
    build_impact_index,
    quantise_embeddings,
    search_top_k,
)

COLUMNS = ("query_id", "rank", "vec_id", "score")


def search(spark, rows, k=5, **sizes):
    vectors_df = quantise_embeddings(
        make_df(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))
    )
    index = build_impact_index(vectors_df, sizes.get("shard_rows", 4096))
    return collect_row_counts(
        search_top_k(
            index,
            vectors_df.filter("vec_id % 10 = 0"),
            k,
            sizes.get("block_rows", 4096),
        ),
        *COLUMNS,
    )


def brute_force_top_k(rows, k=5) -> Counter[tuple]:
    vectors = {vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows}
    results = Counter()
    for query_id in (vec_id for vec_id in vectors if vec_id % 10 == 0):
        candidates = (
            (
                -sum(map(int.__mul__, vectors[query_id], vectors[candidate_id])),
                candidate_id,
            )
            for candidate_id in vectors.keys() - {query_id}
        )
        results.update(
            (query_id, rank, candidate_id, -neg_score)
            for rank, (neg_score, candidate_id) in enumerate(sorted(candidates)[:k], 1)
        )
    return results


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_rows": 150, "block_rows": 25}], ids=["one task", "many tasks"]
)
def test_top_k_matches_brute_force(spark, sizes):
    rng = np.random.default_rng(19)
    dense = rng.normal(size=(500, 40)) / 6
    sparse = dense[:150] * (rng.random((150, 40)) < 0.1) * 5
    vectors = rng.permutation(
        np.vstack([dense, sparse, np.tile(dense[0], (200, 1)), np.zeros((30, 40))])
    )
    rows = list(enumerate(vectors.tolist(), -100))
    assert search(spark, rows, **sizes) == brute_force_top_k(rows)


def test_handles_ragged_invalid_and_duplicate_vectors(spark):
    valid_rows = [
        (0, [1.0, -0.001]),
        (1, [-1.0]),
        (2, []),
        (10, [3e6, 1.0, 2.0]),
        (11, [3e6 + 0.004, 0.0, 0.0, 9.0]),
    ]
    invalid_rows = [
        (20, None),
        (21, [None, 1.0]),
        (22, [math.nan]),
        (23, [-math.inf]),
        (24, [1e30]),
        (None, [1.0]),
    ]
    assert search(
        spark, [*valid_rows, *invalid_rows, valid_rows[0], valid_rows[1]], shard_rows=2
    ) == brute_force_top_k(valid_rows)


def test_pruning_leaves_few_candidates_to_rescore():
    vectors = np.random.default_rng(20).normal(0, 32, (4096, 64)).astype(np.int64)
    shard = _IndexShard.of(np.arange(4096), vectors)
    candidate_mask = shard.possible_members(
        vectors[:20], np.eye(20, 4096, dtype=bool), k=5
    )
    assert candidate_mask.mean() < 0.02


def test_returns_no_results_with_fewer_than_two_vectors(spark):
    assert not search(spark, [])
    assert not search(spark, [(0, [1.0])])
