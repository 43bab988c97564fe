"""Train a byte-level quality classifier on a bounded sample and score documents without a shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import slice_by_text_bytes
from tickloom.llm.byte_network import ByteNetwork
from tickloom.llm.frames import text_or_empty

DEFAULT_THRESHOLD = 0.7

_SCORING_BATCH_BYTES = 1 << 17


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_label: int = 1000,
    example_bytes: int = 1 << 15,
    seed: int = 0,
) -> ByteNetwork:
    """Train a classifier on the texts of ``docs`` using ``labels`` (``doc_id, quality``), where 1 is good and 0 is bad.

    Samples up to ``examples_per_label`` documents per label by id hash, then drops those larger than
    ``example_bytes``. This caps the sample at 64 MB by default, regardless of table size.

    Null labels, conflicting labels and labels with a null id are ignored, and duplicates count once. Training is
    skipped unless both classes are present: every text then scores 0.01 if all examples are bad, and 0.99 otherwise.
    """
    doc_labels = labels.filter(
        F.col("quality").isin(0, 1) & F.isnotnull("doc_id")
    ).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.avg("quality").alias("label"))
    sample_key = F.xxhash64("doc_id", F.lit(seed))
    negatives, positives = (
        doc_labels.filter(F.col("label") == label)
        .orderBy(sample_key)
        .limit(examples_per_label)
        for label in (0, 1)
    )
    sample = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(negatives.union(positives)), "doc_id")
        .filter(F.octet_length("text") <= example_bytes)
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .toArrow()
        .sort_by("doc_id")
    )
    targets = sample["label"].to_numpy()
    if len(set(targets)) < 2:
        return ByteNetwork.untrained(seed, prior=0.01 if 0 in targets else 0.99)
    return ByteNetwork.fit(sample["text"].combine_chunks(), targets, seed=seed)


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add a ``score`` column with the probability that the full text is of good quality. Requires no shuffle.

    The score depends only on the text, not on ids, duplicates or other columns. An existing ``score`` is replaced.
    Null text is scored as an empty string, and empty input gives an empty result.
    """
    return docs.withColumn("score", _quality_score_column(network))


def drop_low_quality(
    docs: DataFrame, network: ByteNetwork, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows whose ``score_quality`` score is at least ``threshold``, with their columns unchanged."""
    return docs.filter(_quality_score_column(network) >= threshold)


def _quality_score_column(network: ByteNetwork) -> Column:
    @F.arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for chunk in slice_by_text_bytes(texts, _SCORING_BATCH_BYTES):
            scores[chunk] = network.probabilities(texts[chunk])
        return pa.array(scores)

    return quality_score(text_or_empty())
