"""Jobs that load and maintain the z-score document store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.ladder import STANDARD_WINDOWS, WindowSet
from tickloom.operators import decode, documents
from tickloom.operators.encode import keyed_messages
from tickloom.operators.zscore import zscores
from tickloom.options import StreamOptions
from tickloom.plans.latest import latest_rows
from tickloom.plans.scratch import cached, materialize
from tickloom.schemas import DOCUMENT_KEY
from tickloom.sources import Console, DocumentStore, Sink, Topic, VersionedTable
from tickloom.sources.base import new_batch_name, write_batches
from tickloom.sources.documents import with_collection
from tickloom.streaming.runner import StreamingJob

_INITIAL_BATCH = "starting-store"


def load_zscores(
    spark: SparkSession,
    scores: Topic,
    store: DocumentStore,
    options: StreamOptions,
    ladder: WindowSet = STANDARD_WINDOWS,
    show: bool = False,
) -> StreamingJob:
    """Flatten z-score messages and append each score to the collection for its window.

    A single query writes all collections, so the topic is read and parsed once. ``show`` prints the flattened rows.
    """

    def process_batch(flattened_df: DataFrame, batch_name: str) -> None:
        store.write(
            documents.entries_to_documents(
                documents.filter_routable(flattened_df, ladder)
            ),
            batch_name,
        )
        if show:
            Console().write(
                flattened_df.select(*DOCUMENT_KEY, "zscore_price"), batch_name
            )

    decoded_df = decode.decode_zscores(
        scores.read_stream(spark, options, tolerate_loss=True)
    )
    return StreamingJob.of(
        spark,
        options,
        store=write_batches(documents.flatten_zscores(decoded_df), process_batch),
    )


def keyed_store(path: str) -> VersionedTable:
    """Return a store with one document per key, partitioned by collection.

    For each key, the row with the greatest ``origin`` is kept: topic entries take precedence over initial documents,
    and later rows over earlier ones. The result is independent of write order, so replays are idempotent.
    """
    schema = (
        "score_time string, symbol string, window_label string, zscore_price double, was_stored boolean, "
        "origin struct<from_topic:boolean,time:timestamp,id:bigint,position:int>, collection string"
    )
    return VersionedTable(path, schema, _latest_per_document, ("collection",))


def start_keyed_store(
    existing: DataFrame, store: VersionedTable, quarantine: Sink
) -> None:
    """Initialize a ``keyed_store`` once from existing documents, quarantining those with an incomplete key."""
    if store.has(existing.sparkSession, _INITIAL_BATCH):
        return
    missing_key_df = existing.filter(~documents.has_key()).selectExpr(
        "document_id AS message_id",
        "bigint(NULL) AS partition_no",
        "bigint(NULL) AS log_offset",
        "inserted_at AS appended_at",
        "binary(to_json(struct(*))) AS payload",
        "'document' AS kind",
        "if(symbol IS NULL, 'no_symbol', 'no_timestamp') AS reason",
    )
    quarantine.write(missing_key_df, _INITIAL_BATCH)
    store.write(
        _prepare_upsert_rows(existing, False, "inserted_at", "document_id", "0"),
        _INITIAL_BATCH,
    )


def upsert_zscores(
    spark: SparkSession,
    scores: Topic,
    store: VersionedTable,
    quarantine: Sink,
    options: StreamOptions,
    ladder: WindowSet = STANDARD_WINDOWS,
) -> StreamingJob:
    """Upsert z-scores from the topic into a ``keyed_store``, so replays and corrections never create duplicates."""

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        with cached(batch_df):
            entries_df = documents.filter_routable(
                documents.flatten_zscores(batch_df), ladder
            )
            store.write(
                _prepare_upsert_rows(entries_df, True, *documents.TOPIC_ORDER),
                batch_name,
            )
            quarantine.write(
                decode.rejected_rows(
                    batch_df.filter("symbol IS NULL OR timestamp IS NULL")
                ),
                batch_name,
            )

    decoded_df = decode.decode_zscores(scores.read_stream(spark, options))
    return StreamingJob.of(
        spark, options, store=write_batches(decoded_df, upsert_batch)
    )


def _prepare_upsert_rows(
    rows: DataFrame, from_topic: bool, time_expr: str, id_expr: str, position_expr: str
) -> DataFrame:
    origin = F.expr(
        f"struct({from_topic} AS from_topic, {time_expr} AS time, {id_expr} AS id, {position_expr} AS position)"
    )
    keyed_df = rows.filter(documents.has_key()).withColumns(
        {"was_stored": F.lit(not from_topic), "origin": origin}
    )
    return with_collection(
        _latest_per_document(
            keyed_df.select(*DOCUMENT_KEY, "zscore_price", "was_stored", "origin")
        )
    )


def _latest_per_document(rows: DataFrame) -> DataFrame:
    ever_stored = F.bool_or("was_stored").alias("ever_stored")
    return latest_rows(rows, DOCUMENT_KEY, ["origin"], ever_stored).withColumn(
        "was_stored", F.col("ever_stored")
    )


def backfill_store(
    ticks: DataFrame, store: DocumentStore, ladder: WindowSet = STANDARD_WINDOWS
) -> DataFrame:
    """Backfill missing z-scores from archived ticks and return them. Existing documents are never modified."""
    missing_df = materialize(
        documents.missing_documents(
            zscores(ticks, ladder), store.read(ticks.sparkSession)
        )
    )
    store.write(missing_df, new_batch_name())
    return missing_df


def compact_store(existing: DataFrame, compacted: DocumentStore) -> DataFrame:
    """Write the latest document per key to a new store, and return those documents with their copy counts."""
    latest_df = materialize(documents.compact(existing))
    compacted.write(latest_df, "compacted")
    return latest_df


def repack_store(
    existing: DataFrame, scores: Topic, batch: str, ladder: WindowSet = STANDARD_WINDOWS
) -> None:
    """Republish stored documents to the z-score topic."""
    scores.write(keyed_messages(documents.repack(existing, ladder)), batch)
