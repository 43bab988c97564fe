"""Cluster near-duplicate documents using MinHash LSH with tensored banding and exact Jaccard verification.

1. Documents with identical shingle sets are deduplicated, with the first as their representative.
2. All tables that share a left half key use one bucket, so a set is shuffled once per half rather than per table.
3. Buckets are split into blocks of bounded size, and each bucket's first and smallest members are replicated to all
   its blocks. A task verifies a block's colliding pairs that are not yet connected and emits a spanning forest.
4. This merges a large group of near duplicates in linear time. If a multi-block bucket still has several clusters,
   members outside its largest cluster are compared against all its blocks, so that no collision is missed.
5. A passage shared by many unrelated clusters would make step 4 quadratic. To avoid this, a pair is compared in a
   huge bucket only if it collides in no other. Huge buckets are also pruned first of members that provably cannot
   match another cluster there, because too few of their shingles occur outside their own cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    Batches,
    to_binary_array,
    with_columns,
    flatten_bytes,
    to_list_array,
    rebatch_by_bytes,
    slice_by_text_bytes,
    rebatch_by_group,
)
from tickloom.llm.frames import (
    DOC_KEY,
    select_keyed_rows,
    select_keyed_texts,
    exclude_documents,
)
from tickloom.llm.hashing import mix64
from tickloom.llm.minhash import Similarity, TensoredBands
from tickloom.plans.components import component_roots
from tickloom.plans.lookup import broadcast_if_small, salted_join, look_up_counted
from tickloom.plans.scratch import stored

# Two independent sums over a set's shingles form a 128-bit fingerprint. Sets with equal fingerprints count as equal.
_SET_FINGERPRINT_COLUMNS = ["set_sum", "mixed_sum"]
_SHINGLES_PER_BLOCK = 1 << 20
# Above this many blocks per bucket, counting shingles is cheaper than replicating each member to every block.
_HUGE_BLOCKS = 32
_TILE_COLUMNS = [
    "tile",
    "side",
    "band",
    "huge_bands",
    "component",
    *DOC_KEY,
    "n_shingles",
    "signature",
]


def find_duplicate_clusters(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    bands: TensoredBands = TensoredBands(),
    block_rows: int = 256,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id, n_shingles, component_id, kept`` for every row.

    ``component_id`` is the smallest id in the document's connected component of the similarity graph, and ``kept``
    is true if that is the document's own id. Every edge is verified on the full shingle sets; ``bands.recall`` gives
    the probability of finding one. ``block_rows`` only affects how the work is partitioned.

    A null text or one without words has no shingles and matches nothing. A row with a null id uses its surrogate
    id. Different sets whose representatives share an id form one cluster, and duplicate rows get the same result.
    Other columns are ignored, and empty input gives an empty result.
    """
    clusters = _DuplicateSearch(similarity, bands, block_rows).classes(
        select_keyed_texts(docs)
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    bands: TensoredBands = TensoredBands(),
    block_rows: int = 256,
) -> DataFrame:
    """Return the documents ``find_duplicate_clusters`` marks as kept, with all columns and no duplicate rows."""
    clusters = _DuplicateSearch(similarity, bands, block_rows).classes(
        select_keyed_texts(docs)
    )
    duplicate_keys = stored(
        clusters.groupBy(*DOC_KEY, "kept").count().filter("NOT kept OR count > 1")
    )
    unique_docs = exclude_documents(docs, duplicate_keys)
    repeated_keys = duplicate_keys.filter("kept")
    if repeated_keys.isEmpty():
        return unique_docs
    return unique_docs.union(
        select_keyed_rows(docs)
        .join(repeated_keys, DOC_KEY, "left_semi")
        .dropDuplicates(DOC_KEY)
        .select("doc.*")
    )


@dataclass(frozen=True)
class _DuplicateSearch:
    """The stages of a near-duplicate search. A tile is a group of bucket members compared within one task."""

    similarity: Similarity
    bands: TensoredBands
    block_rows: int

    def classes(self, texts: DataFrame) -> DataFrame:
        signature_schema = "n_shingles long, set_sum long, mixed_sum long, signature binary, left_halves array<long>"
        signatures = stored(
            texts.mapInArrow(
                self._sign, f"id long, text_hash long, doc_id long, {signature_schema}"
            )
        )
        representative = F.min(
            F.struct(*DOC_KEY, "n_shingles", "signature", "left_halves")
        ).alias("first")
        distinct_sets = stored(
            signatures.filter("n_shingles > 0")
            .groupBy(_SET_FINGERPRINT_COLUMNS)
            .agg(representative)
            .select(*_SET_FINGERPRINT_COLUMNS, "first.*")
        )

        members = stored(self._bucket_members(distinct_sets))
        roots = component_roots(
            self._links(self._contenders(_build_block_tiles(members)), texts)
        )
        multi_block_members = _with_component(
            members.filter(F.col("blocks").between(2, _HUGE_BLOCKS)), roots
        )
        if not (
            huge_bucket_members := members.filter(F.col("blocks") > _HUGE_BLOCKS)
        ).isEmpty():
            multi_block_members = multi_block_members.unionByName(
                self._without_settled(
                    _with_component(huge_bucket_members, roots), texts
                )
            )
        remaining_candidates = self._contenders(_crossing_tiles(multi_block_members))
        if not remaining_candidates.isEmpty():
            roots = component_roots(
                roots.union(self._links(remaining_candidates, texts))
            )

        set_clusters = _with_component(distinct_sets, roots).select(
            *_SET_FINGERPRINT_COLUMNS, "component"
        )
        rows = salted_join(
            signatures.select(
                "doc_id", *DOC_KEY, "n_shingles", *_SET_FINGERPRINT_COLUMNS
            ),
            set_clusters,
            _SET_FINGERPRINT_COLUMNS,
            "id",
            "left",
        )
        component = F.least("component", "id")
        return rows.withColumns(
            {"component_id": component, "kept": component == F.col("id")}
        )

    def _bucket_members(self, distinct_sets: DataFrame) -> DataFrame:
        """Return one row per set and left half key shared with another set. Signatures are joined only to these rows.

        ``huge_bands`` is a bitmask of the halves that place the set in a huge bucket.
        """
        weight = F.least(
            F.greatest(
                F.col("n_shingles") / _SHINGLES_PER_BLOCK, F.lit(1 / self.block_rows)
            ),
            F.lit(1),
        )
        distinct_sets = distinct_sets.withColumn("weight", weight)
        entries = distinct_sets.select(
            *DOC_KEY,
            "n_shingles",
            "weight",
            F.posexplode("left_halves").alias("band", "half"),
        )
        entries = entries.withColumn("bucket", F.xxhash64("band", "half"))
        bucket_stats = entries.groupBy("bucket").agg(
            F.count("*").alias("size"),
            _count_blocks(_sum_weights("weight")).alias("blocks"),
            F.array(F.min("id"), F.min_by("id", "n_shingles")).alias("pivots"),
            F.min("n_shingles").alias("fewest"),
        )
        members = entries.select(*DOC_KEY, "band", "bucket").join(
            broadcast_if_small(bucket_stats.filter("size > 1")), "bucket"
        )
        details = distinct_sets.select(*DOC_KEY, "weight", "n_shingles", "signature")
        huge_band_bit = F.expr(f"shiftleft(bigint(blocks > {_HUGE_BLOCKS}), band)")
        return members.join(details, DOC_KEY).withColumn(
            "huge_bands", F.bit_or(huge_band_bit).over(Window.partitionBy(DOC_KEY))
        )

    def _contenders(self, tiles: DataFrame) -> DataFrame:
        """Return the tile members that belong to a candidate pair, so that only their texts need to be fetched."""
        tiles = tiles.select(_TILE_COLUMNS)
        return stored(
            _partition_by_tile(tiles).mapInArrow(self._keep_paired, tiles.schema)
        )

    def _links(self, candidates: DataFrame, texts: DataFrame) -> DataFrame:
        tiles = candidates.join(_join_member_texts(candidates, texts), DOC_KEY)
        return _partition_by_tile(tiles).mapInArrow(
            self._verify, "node long, root long"
        )

    def _without_settled(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Prune members that share too few shingles with all other clusters combined to match any of their sets.

        The similarity upper bound assumes a set containing all the shared shingles, plus only as many others as it
        takes to reach the size of the bucket's smallest set.
        """
        member_texts = stored(_join_member_texts(members, texts, "component"))
        shingles = member_texts.mapInArrow(
            self._list_shingles, "id long, text_hash long, component long, shingle long"
        )
        spans_clusters = (F.min("component") < F.max("component")).alias(
            "spans_classes"
        )
        shingle_stats = shingles.groupBy("shingle").agg(
            F.count("*").alias("uses"), spans_clusters
        )
        cross_cluster_shingles = shingle_stats.filter("spans_classes").drop(
            "spans_classes"
        )
        overlap = look_up_counted(
            shingles, cross_cluster_shingles, "shingle", "id", keep=broadcast_if_small
        )
        overlap = overlap.groupBy(DOC_KEY).agg(F.count("*").alias("shared"))
        can_reach_threshold = f"100 * shared >= {self.similarity.percent} * (n_shingles + greatest(fewest - shared, 0))"
        return stored(
            members.join(overlap, DOC_KEY).filter(can_reach_threshold).drop("shared")
        )

    def _list_shingles(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            shingles, offsets = self.similarity.shingle_sets(batch["text"])
            exploded = batch.drop_columns("text").take(
                np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            )
            yield with_columns(exploded, shingle=shingles.view(np.int64))

    def _sign(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            shingles, offsets = self.similarity.shingle_sets(batch["text"])
            signatures = self.bands.signatures(shingles, offsets)
            row_offsets = np.arange(batch.num_rows + 1)
            yield with_columns(
                batch.drop_columns("text"),
                n_shingles=np.diff(offsets),
                set_sum=_segment_sums(shingles, offsets),
                mixed_sum=_segment_sums(mix64(shingles), offsets),
                signature=to_binary_array(
                    signatures.ravel(), row_offsets * self.bands.minhashes
                ),
                left_halves=to_list_array(
                    self.bands.half_keys(signatures)[0].ravel(),
                    row_offsets * self.bands.halves,
                ),
            )

    def _candidates(
        self, tiles: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield colliding row pairs from opposite sides and different components that pass the set size filter."""
        tile, side, band, huge_bands, component, size = (
            tiles[name].to_numpy()
            for name in (
                "tile",
                "side",
                "band",
                "huge_bands",
                "component",
                "n_shingles",
            )
        )
        signatures = (
            flatten_bytes(tiles["signature"])[0]
            .view(np.uint16)
            .reshape(tiles.num_rows, -1)
        )
        for a, b in self.bands.collisions(
            signatures, tile, band, huge_bands, self.similarity.percent
        ):
            sizes_compatible = 100 * np.minimum(
                size[a], size[b]
            ) >= self.similarity.percent * np.maximum(size[a], size[b])
            is_candidate = (
                sizes_compatible
                & (side[a] == -side[b])
                & (component[a] != component[b])
            )
            yield a[is_candidate], b[is_candidate]

    def _keep_paired(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_group(batches, "tile", "signature"):
            is_paired = np.zeros(tiles.num_rows, bool)
            for a, b in self._candidates(tiles):
                is_paired[a] = is_paired[b] = True
            yield tiles.filter(is_paired)

    def _verify(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_group(batches, "tile", "text"):
            shingle_sets = []
            for chunk in slice_by_text_bytes(tiles["text"]):
                shingles, offsets = self.similarity.shingle_sets(tiles["text"][chunk])
                shingle_sets += np.split(shingles, offsets[1:-1])
            node = tiles["component"].to_numpy()
            root = node.copy()
            for a, b in self._candidates(tiles):
                is_disconnected = root[a] != root[b]
                for i, j in zip(
                    a[is_disconnected].tolist(), b[is_disconnected].tolist()
                ):
                    if root[i] != root[j] and self.similarity.holds(
                        shingle_sets[i], shingle_sets[j]
                    ):
                        root[root == max(root[i], root[j])] = min(root[i], root[j])
            yield pa.record_batch(
                {"node": node[root != node], "root": root[root != node]}
            )


def _build_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block of a bucket, replicating the bucket's pivots to each tile."""
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    blocks = F.when(F.array_contains("pivots", F.col("id")), all_blocks).otherwise(
        F.array(_assign_block(F.col("blocks")))
    )
    return members.withColumn("block", F.explode(blocks)).withColumns(
        {
            "tile": F.xxhash64("bucket", "block"),
            "side": F.lit(0),
            "component": F.col("id"),
        }
    )


def _crossing_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per pair of blocks in a bucket, skipping pairs within its largest component."""
    buckets = (
        members.groupBy("bucket", "component")
        .agg(_sum_weights("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("weight", "component")).alias("main"),
            F.sum("weight").alias("total"),
        )
        .select(
            "bucket",
            F.col("main.component").alias("main"),
            _count_blocks(F.col("main.weight")).alias("main_blocks"),
            _count_blocks(F.col("total") - F.col("main.weight")).alias("other_blocks"),
        )
        .filter("other_blocks > 0")
    )
    is_main = F.col("component") == F.col("main")
    main_blocks = F.col("main_blocks")
    other_blocks = F.col("other_blocks")
    return (
        members.join(broadcast_if_small(buckets), "bucket")
        .withColumn(
            "block",
            F.when(is_main, other_blocks + _assign_block(main_blocks)).otherwise(
                _assign_block(other_blocks)
            ),
        )
        .withColumn(
            "partner",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(is_main, other_blocks).otherwise(other_blocks + main_blocks)
                    - 1,
                )
            ),
        )
        .withColumn(
            "tile",
            F.xxhash64(
                "bucket", F.least("block", "partner"), F.greatest("block", "partner")
            ),
        )
        .withColumn("side", F.signum(F.col("block") - F.col("partner")).cast("int"))
    )


def _join_member_texts(
    members: DataFrame, texts: DataFrame, *extra_columns: str
) -> DataFrame:
    member_keys = broadcast_if_small(
        members.select(*DOC_KEY, *extra_columns).distinct()
    )
    return texts.select(*DOC_KEY, "text").join(member_keys, DOC_KEY).distinct()


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.withColumnRenamed("node", "id"), "id", "left")
    return joined.withColumn("component", F.coalesce("root", "id")).drop("root")


def _sum_weights(weight_column: str) -> Column:
    """Sum weights as decimals so that block counts are deterministic across task retries."""
    return F.sum(F.col(weight_column).cast("decimal(8, 7)"))


def _count_blocks(weight: Column) -> Column:
    return F.ceil(weight).cast("long")


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("bucket", *DOC_KEY), n_blocks)


def _partition_by_tile(rows: DataFrame) -> DataFrame:
    return rows.repartition("tile").sortWithinPartitions("tile", *DOC_KEY)


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(
        np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])[offsets]
    ).view(np.int64)
