"""Queries that load and maintain the z-score document store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs import store
from tickloom.jobs.end_to_end import polls_to_store
from tickloom.jobs.ingest import message_quarantine
from tickloom.operators import decode, documents
from tickloom.plans.scratch import fresh_path
from tickloom.queries import inputs
from tickloom.schemas import DOCUMENT_KEY, ZSCORE_ENTRIES
from tickloom.sources import DocumentFolder, TopicFolder

_MESSAGE_COLUMNS = (
    "score_time AS timestamp",
    "symbol",
    "window_label AS window",
    "zscore_price",
)


def load_zscores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the z-score topic into a document store with one collection per window."""
    out_dir, options = inputs.prepare_backlog_run(spark, "load-zscores")
    doc_store = DocumentFolder(f"{out_dir}/store")
    store.load_zscores(
        spark, inputs.topic(data_dir, "zscore_messages"), doc_store, options
    ).run()
    return doc_store.read(spark).selectExpr(
        "collection AS collection_name", *_MESSAGE_COLUMNS
    )


def polls_to_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline, from poll responses to the per-window collections and the higher and lower topics."""
    out_dir, options = inputs.prepare_backlog_run(spark, "polls-to-store")
    topics = (
        TopicFolder(f"{out_dir}/{name}")
        for name in ("ticks", "stats", "scores", "higher", "lower")
    )
    doc_store = DocumentFolder(f"{out_dir}/store")
    polls_to_store(
        spark,
        inputs.poll_responses(data_dir),
        *topics,
        doc_store,
        f"{out_dir}/quarantine",
        options,
    ).run()
    return doc_store.read(spark).selectExpr(*_MESSAGE_COLUMNS)


def zscore_store_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the z-score topic into the existing store by key."""
    out_dir, options = inputs.prepare_backlog_run(spark, "upsert-zscores")
    keyed_store = store.keyed_store(f"{out_dir}/store")
    quarantine = message_quarantine(f"{out_dir}/quarantine")
    store.start_keyed_store(
        inputs.read_stored_documents(spark, data_dir), keyed_store, quarantine
    )
    store.upsert_zscores(
        spark,
        inputs.topic(data_dir, "zscore_messages"),
        keyed_store,
        quarantine,
        options,
    ).run()
    action = "CASE WHEN NOT was_stored THEN 'inserted' WHEN origin.from_topic THEN 'updated' ELSE 'kept' END AS action"
    return keyed_store.read(spark).selectExpr(*_MESSAGE_COLUMNS, action)


def zscore_store_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill gaps in the store with z-scores recomputed from the tick archive."""
    doc_store = DocumentFolder(fresh_path(spark, "store-backfill"))
    doc_store.write(inputs.read_stored_documents(spark, data_dir), "existing")
    inserted = store.backfill_store(
        inputs.read_archived_ticks(spark, data_dir), doc_store
    )
    return inserted.select(*DOCUMENT_KEY, "zscore_price")


def zscore_store_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored documents and flag keys with conflicting values."""
    compacted_store = DocumentFolder(fresh_path(spark, "compacted-store"))
    return store.compact_store(
        inputs.read_stored_documents(spark, data_dir), compacted_store
    ).drop("inserted_at")


def zscore_repack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild nested z-score messages from the store to repopulate the topic."""
    topic = TopicFolder(fresh_path(spark, "repacked-zscores"))
    store.repack_store(inputs.read_stored_documents(spark, data_dir), topic, "store")
    messages = inputs.published(
        spark, topic, f"timestamp string, symbol string, z_scores {ZSCORE_ENTRIES}"
    )
    return messages.select("timestamp", "symbol", "z_scores", "value")


def zscore_unroutable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find z-score messages and entries that the load job cannot route to any collection."""
    return documents.find_unroutable(_read_decoded_zscores(spark, data_dir))


def zscore_store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the store with the topic, counting missing, extra and mismatched documents per symbol and window."""
    topic_scores = documents.flatten_zscores(_read_decoded_zscores(spark, data_dir))
    return documents.reconcile(
        topic_scores, inputs.read_stored_documents(spark, data_dir)
    )


def zscore_store_holes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ranges of window end times that have no document, to identify backfill candidates."""
    return documents.find_gaps(inputs.read_stored_documents(spark, data_dir))


def _read_decoded_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.decode_zscores(inputs.messages(spark, data_dir, "zscore_messages"))
