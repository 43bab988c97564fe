"""Predefined corpus queries. Each applies one operator to a full table in a data directory and reports on every row.

Queries that can be expressed in SQL have a DuckDB equivalent in a ``.sql`` file of the same name in this package.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.byte_network import ByteNetwork
from tickloom.llm.decontamination import detect_contamination
from tickloom.llm.extraction import extract_text, fit_extractor
from tickloom.llm.frames import text_or_empty
from tickloom.llm.minhash import Similarity
from tickloom.llm.near_duplicates import find_duplicate_clusters
from tickloom.llm.packing import pack
from tickloom.llm.quality import (
    DEFAULT_THRESHOLD,
    fit_quality_classifier,
    score_quality,
)
from tickloom.llm.repeats import remove_repeats
from tickloom.llm.search import build_impact_index, quantise_embeddings, search_top_k
from tickloom.llm.secrets import BASE_RULES, find_secrets
from tickloom.llm.sharding import assign_shards
from tickloom.llm.tokens import tokenize_documents, get_tokenizer_path
from tickloom.llm.warc import archive_pages, read_warc
from tickloom.plans.lookup import salted_join
from tickloom.plans.scratch import fresh_path, stored
from tickloom.sources import read_table

# Training sequence settings: tokenizer file, end-of-document token id and sequence length.
TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096

# Selects a 25% holdout set whose labels must never be used for training.
HOLDOUT_CONDITION = "crc32(binary(string(doc_id))) % 4 <=> 2"


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 shards balanced by byte size, keeping identical texts together."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_crc32", F.crc32(text_or_empty().cast("binary"))
    )
    return assign_shards(docs, shards=24).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at 80% Jaccard similarity of four-word shingles."""
    return find_duplicate_clusters(
        read_table(spark, data_dir, "documents"),
        Similarity(shingle_words=4, percent=80),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credential spans in each document, with counts and a digest of the base rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets,
                lambda secret: F.concat_ws(":", secret.kind, secret.start, secret.end),
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing all but the first occurrence of each 100-byte substring."""
    return remove_repeats(read_table(spark, data_dir, "documents"), length=100).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a 13-gram from a benchmark item, allowing up to two word substitutions."""
    return detect_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), train_quality_network(spark, data_dir)
    )
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        F.expr(HOLDOUT_CONDITION).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back with digest verification, and return each page's record."""
    archive_dir = fresh_path(spark, "archive")
    archive_pages(
        read_table(spark, data_dir, "pages"), archive_dir, least_shared_bytes=0
    )

    def read_records(record_type: str, extra_fields: str) -> DataFrame:
        schema = f"record_type string, page_id string, {extra_fields}"
        records = read_warc(
            spark,
            archive_dir,
            schema,
            where=F.col("record_type") == record_type,
            verifyDigests=True,
        )
        return records.withColumn("page_id", F.col("page_id").cast("long"))

    payload_exprs = (
        "bigint(length(payload)) AS payload_bytes",
        "substring_index(payload_digest, ':', -1) AS payload_digest",
    )
    responses = read_records(
        "response", "record_id string, payload_digest string, payload binary"
    )
    responses = stored(
        responses.selectExpr("page_id", *payload_exprs, "record_type", "record_id")
    )
    originals = responses.selectExpr(
        "record_id", "payload_bytes", "payload_digest", "page_id AS refers_to"
    )
    revisits = read_records("revisit", "refers_to string").withColumnRenamed(
        "refers_to", "record_id"
    )
    resolved = salted_join(
        stored(revisits), originals.distinct(), ["record_id"], "page_id"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).drop("record_id")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by inner product for every fiftieth embedding."""
    vectors = quantise_embeddings(read_table(spark, data_dir, "embeddings"), scale=256)
    return search_top_k(
        build_impact_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_text(pages, fit_extractor(pages))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


CATALOGUE = (
    archived_pages,
    page_texts,
    quality_scores,
    near_duplicate_classes,
    repeated_passages,
    benchmark_contamination,
    secret_spans,
    packed_pieces,
    balanced_shards,
    nearest_vectors,
)


def train_quality_network(spark: SparkSession, data_dir: str) -> ByteNetwork:
    """Train the quality classifier on the labels in ``data_dir``, excluding those matching ``HOLDOUT_CONDITION``."""
    labels = read_table(spark, data_dir, "labels").filter(~F.expr(HOLDOUT_CONDITION))
    return fit_quality_classifier(read_table(spark, data_dir, "documents"), labels)


def packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize and pack the documents, replacing each piece's token ids with a checksum."""
    pieces = tokenize_documents(
        docs, get_tokenizer_path(TOKENIZER), END_ID, SEQUENCE_TOKENS
    )
    return pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
