"""Exact top-k inner product search over integer vectors, using score-at-a-time traversal of an impact-ordered index.

The index is divided into shards of bounded size. Within a shard, each dimension's postings are grouped into
segments by their quantised value, the impact. A search adds whole segments to its accumulators in descending order
of weight. The error of a partial score is at most the query's norm times the norm of the row's residual vector. The
search terminates early once this bound prunes all but a few candidates, which are then rescored exactly.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    portions,
    find_run_starts,
)
from tickloom.plans.scratch import stored

# Below this squared norm, no score or bound can overflow 64 bits.
MAX_SQUARED_NORM = 2.0**60

_IMPACT_LEVELS = 15
_QUERY_BATCH_SIZE = 128
_PAIR_BATCH_SIZE = 1 << 14
# A bound check costs about as much as reading this many postings per row.
_POSTINGS_PER_BOUND_CHECK = 16
_RESCORED_PER_RESULT = 16


def quantise_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id, vector``, quantising each component x of ``embedding`` to ``floor(scale * x)``.

    Rows are dropped if their id or vector is null, if a component is null or not finite, or if the scaled vector
    reaches ``MAX_SQUARED_NORM``. Other columns are ignored.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    valid_embeddings = embeddings.filter(
        F.isnotnull("vec_id") & (squared_norm < MAX_SQUARED_NORM)
    )
    return valid_embeddings.select(
        F.col("vec_id").cast("long"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )


def build_impact_index(vectors: DataFrame, shard_rows: int = 4096) -> DataFrame:
    """Build a persistable index of quantised vectors, with one row per ``shard`` of about ``shard_rows`` vectors."""
    num_shards = max(1, math.ceil(vectors.count() / shard_rows))
    shard_schema = ", ".join(f"{name} array<long>" for name in _IndexShard._fields)

    def build_shard(rows: pa.Table) -> pa.Table:
        shard = _IndexShard.of(
            rows["vec_id"].to_numpy(), _to_padded_matrix(rows["vector"])
        )
        arrays = {
            name: to_list_array(values.ravel(), np.array([0, values.size]))
            for name, values in shard._asdict().items()
        }
        return pa.table({"shard": rows["shard"][:1], **arrays})

    sharded = vectors.select(
        "vec_id",
        "vector",
        F.pmod(F.xxhash64("vec_id", "vector"), num_shards).alias("shard"),
    )
    return (
        sharded.distinct()
        .groupBy("shard")
        .applyInArrow(build_shard, f"shard long, {shard_schema}")
    )


def search_top_k(
    index: DataFrame, queries: DataFrame, k: int, block_rows: int = 4096
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the ``k`` highest inner products of each quantised query.

    Each block of about ``block_rows`` queries is cogrouped with every shard, and each pair emits ``k`` rows per query.
    Ties are broken by the smaller id, and a query never matches its own id. Fewer rows are returned if there are too
    few candidates, and none for an empty index. Shorter vectors are zero-padded. Duplicate rows count once; different
    vectors with the same id are separate candidates, but as queries they share one result list.
    """
    index = stored(index)
    queries = stored(queries.select("vec_id", "vector").distinct())
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    num_blocks = max(1, math.ceil(queries.count() / block_rows))

    def search_shard(shard_table: pa.Table, query_table: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        if shard_table.num_rows and query_table.num_rows:
            shard = _IndexShard(
                *(
                    shard_table[name][0].values.to_numpy()
                    for name in _IndexShard._fields
                )
            )
            shard = shard._replace(vectors=shard.vectors.reshape(len(shard.ids), -1))
            ids = query_table["vec_id"].to_numpy()
            vectors = _to_padded_matrix(query_table["vector"], shard.vectors.shape[1])
            results += [
                shard.best(ids[batch], vectors[batch], k)
                for batch in portions(np.ones_like(ids), _QUERY_BATCH_SIZE)
            ]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), np.hstack(results))))

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))

    replicated_queries = queries.withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), num_blocks)
    ).withColumn("shard", explode_range(num_shards))
    grouped_index = index.withColumn("block", explode_range(num_blocks)).groupBy(
        "shard", "block"
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        grouped_index.cogroup(replicated_queries.groupBy("shard", "block"))
        .applyInArrow(search_shard, "query_id long, vec_id long, score long")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


class _IndexShard(NamedTuple):
    """One index shard: the exact ``vectors``, and segments whose row indices are concatenated in ``postings``."""

    ids: np.ndarray
    vectors: np.ndarray
    dimensions: np.ndarray
    impacts: np.ndarray
    sizes: np.ndarray
    postings: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> _IndexShard:
        step = max(1, -(-np.abs(vectors).max() // _IMPACT_LEVELS))
        rounded = (vectors + step // 2) // step * step
        rows, dimensions = np.nonzero(rounded)
        order = np.lexsort([rounded[rows, dimensions], dimensions])
        rows, dimensions = rows[order], dimensions[order]
        impacts = rounded[rows, dimensions]
        starts = find_run_starts(dimensions, impacts)
        return cls(
            ids,
            vectors,
            dimensions[starts],
            impacts[starts],
            np.diff(starts, append=len(rows)),
            rows,
        )

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Return the query ids, row ids and scores of each query's top ``k`` rows."""
        query_idx, row_idx = np.nonzero(
            self.possible_members(queries, query_ids[:, None] == self.ids, k)
        )
        scores = np.empty(len(row_idx), np.int64)
        for batch in portions(np.ones_like(row_idx), _PAIR_BATCH_SIZE):
            scores[batch] = np.einsum(
                "pd,pd->p", queries[query_idx[batch]], self.vectors[row_idx[batch]]
            )
        order = np.lexsort([self.ids[row_idx], -scores, query_idx])
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        return np.stack(
            [query_ids[query_idx[top_k]], self.ids[row_idx[top_k]], scores[top_k]]
        )

    def possible_members(
        self, queries: np.ndarray, excluded: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a query-by-row mask of the top-``k`` candidates that remain after pruning."""
        norms = np.linalg.norm(queries, axis=1)
        fits_int32 = (
            4 * (norms.max() + 1) * (np.linalg.norm(self.vectors, axis=1).max() + 1)
            < 2**31
        )
        query_weights = np.ascontiguousarray(
            queries.T, np.int32 if fits_int32 else np.int64
        )
        scores = np.zeros((len(self.ids), len(queries)), query_weights.dtype)
        residuals = self.vectors.copy()

        segment_weights = (
            np.abs(self.impacts) * np.abs(queries).mean(axis=0)[self.dimensions]
        )
        order = np.argsort(-segment_weights)[: np.count_nonzero(segment_weights)]
        offsets = lengths_to_offsets(self.sizes)
        is_candidate = ~excluded
        for batch in portions(
            self.sizes[order], _POSTINGS_PER_BOUND_CHECK * len(self.ids)
        ):
            for segment in order[batch].tolist():
                rows = self.postings[offsets[segment] : offsets[segment + 1]]
                dimension = self.dimensions[segment]
                scores[rows] += int(self.impacts[segment]) * query_weights[dimension]
                residuals[rows, dimension] -= self.impacts[segment]
            # The scale factor and the + 1 cover any floating-point error in the norms.
            error_bound = (
                np.outer(norms * (1 + 1e-9), np.linalg.norm(residuals, axis=1)) + 1
            ).astype(scores.dtype)
            partial_scores = np.ascontiguousarray(scores.T)
            is_candidate &= (
                partial_scores + error_bound
                >= self._score_to_beat(queries, partial_scores, excluded, k)[:, None]
            )
            if np.count_nonzero(is_candidate) <= _RESCORED_PER_RESULT * k * len(
                queries
            ):
                break
        return is_candidate

    def _score_to_beat(
        self,
        queries: np.ndarray,
        partial_scores: np.ndarray,
        excluded: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Return each query's pruning threshold: the minimum exact score of its top ``k`` rows by partial score."""
        k = min(k, len(self.ids))
        top_rows = np.argpartition(
            np.where(excluded, np.iinfo(partial_scores.dtype).min, partial_scores),
            -k,
            axis=1,
        )[:, -k:]
        exact_scores = np.einsum("qd,qkd->qk", queries, self.vectors[top_rows])
        return np.where(
            np.take_along_axis(excluded, top_rows, axis=1),
            np.iinfo(np.int64).min,
            exact_scores,
        ).min(axis=1)


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack the vectors as zero-padded rows. Components beyond ``width`` would only multiply zeros and are dropped."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]
