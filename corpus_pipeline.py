"""Convert raw documents to packed training sequences using five stages of ``tickloom.llm`` operators.

Each stage takes ``(spark, docs, sf_dir)`` and processes all of ``docs``; the ``labels`` and ``benchmark`` tables are
read from ``sf_dir``. Every stage except the last returns the retained rows with the input schema. See each operator
for how it handles edge cases. Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir`` and read
back, so losing an executor never requires recomputing more than part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.decontamination import drop_contaminated
from tickloom.llm.minhash import Similarity
from tickloom.llm.near_duplicates import drop_near_duplicates
from tickloom.llm.quality import drop_low_quality
from tickloom.llm.queries import packing_plan, train_quality_network
from tickloom.llm.secrets import mask_secrets
from tickloom.plans.scratch import stored
from tickloom.sources import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_low_quality(docs, train_quality_network(spark, sf_dir))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, Similarity(shingle_words=5, percent=80))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that overlap a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the text without dropping any documents."""
    return mask_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece to a position in a training sequence."""
    return packing_plan(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
