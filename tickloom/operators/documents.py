"""Build z-score documents from messages, route them by window label and deduplicate them.

A document's key is its ``score_time``, ``symbol`` and ``window_label``, compared as exact strings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import finite_or_null
from tickloom.functions.times import (
    DAY,
    add_seconds,
    floor_time,
    format_iso_millis,
    parse_iso,
    seconds_between,
)
from tickloom.ladder import STANDARD_WINDOWS, WindowSet
from tickloom.operators.decode import explode_entries
from tickloom.operators.encode import pack_zscores
from tickloom.plans.latest import latest_rows
from tickloom.plans.pieces import CalendarPieces
from tickloom.plans.scratch import evaluate_once
from tickloom.schemas import DOCUMENT_KEY

# Ordering columns that determine the latest row per key, in the store and on the topic.
STORE_ORDER = ("inserted_at", "document_id")
TOPIC_ORDER = ("appended_at", "message_id", "position")


def has_key() -> Column:
    return F.isnotnull("score_time") & F.isnotnull("symbol")


def flatten_zscores(decoded: DataFrame) -> DataFrame:
    """Flatten decoded z-score messages into one row per entry, including the ``TOPIC_ORDER`` columns."""
    return explode_entries(decoded, "z_scores").selectExpr(
        "timestamp AS score_time",
        "symbol",
        "entry.window AS window_label",
        "entry.zscore_price",
        *TOPIC_ORDER,
    )


def filter_routable(
    df: DataFrame, window_set: WindowSet = STANDARD_WINDOWS
) -> DataFrame:
    """Keep the rows whose window label maps to a collection."""
    return df.filter(window_set.has(F.col("window_label")))


def find_unroutable(
    decoded: DataFrame, window_set: WindowSet = STANDARD_WINDOWS
) -> DataFrame:
    """Return entries that map to no collection, each with a reason. Messages without entries get position 0."""
    label = F.col("entry.window")
    reason = (
        F.when(F.col("reason") == "malformed", "malformed")
        .when(F.isnull("index"), "no_scores")
        .when(F.isnull("entry"), "null_entry")
        .when(F.isnull(label), "no_window")
        .when(~window_set.has(label), "unknown_window")
    )
    return (
        decoded.select(
            "message_id",
            "reason",
            F.posexplode_outer("z_scores").alias("index", "entry"),
        )
        .withColumn("position", F.zeroifnull(F.col("index") + 1))
        .select(
            "message_id",
            "position",
            reason.alias("reason"),
            label.alias("window_label"),
        )
        .filter(F.isnotnull("reason"))
    )


def entries_to_documents(entries: DataFrame) -> DataFrame:
    """Convert topic entries to documents. Id and insert time derive from the message, so replays are deterministic."""
    return entries.select(
        F.xxhash64("message_id", "position").alias("document_id"),
        *DOCUMENT_KEY,
        "zscore_price",
        F.col("appended_at").alias("inserted_at"),
    )


def missing_documents(scores: DataFrame, stored: DataFrame) -> DataFrame:
    """Convert computed z-scores to documents, excluding keys that are already stored."""
    return (
        scores.withColumn("score_time", format_iso_millis("window_end"))
        .join(stored.select(*DOCUMENT_KEY).distinct(), list(DOCUMENT_KEY), "left_anti")
        .select(
            F.xxhash64(*DOCUMENT_KEY).alias("document_id"),
            *DOCUMENT_KEY,
            "zscore_price",
            F.current_timestamp().alias("inserted_at"),
        )
    )


def compact(documents: DataFrame) -> DataFrame:
    """Keep the latest document per key, with the number of ``copies`` and whether their scores are ``conflicting``.

    Documents with an incomplete key cannot be deduplicated, so they are kept.
    """
    has_conflict = F.expr(
        "count(zscore_price) NOT IN (0, count(*)) OR NOT min(zscore_price) <=> max(zscore_price)"
    )
    documents = documents.withColumn("loner", F.when(~has_key(), F.col("document_id")))
    aggregates = F.count("*").alias("copies"), has_conflict.alias("conflicting")
    return latest_rows(
        documents, [*DOCUMENT_KEY, "loner"], STORE_ORDER, *aggregates
    ).drop("loner")


def repack(documents: DataFrame, window_set: WindowSet = STANDARD_WINDOWS) -> DataFrame:
    """Pack the latest stored documents into the topic format. Non-finite scores are not valid JSON and become null."""
    latest = _latest_by_key(documents, STORE_ORDER, window_set)
    return pack_zscores(
        latest.withColumn("zscore_price", finite_or_null(F.col("zscore_price"))),
        window_set,
        "score_time",
    )


def reconcile(
    entries: DataFrame, documents: DataFrame, window_set: WindowSet = STANDARD_WINDOWS
) -> DataFrame:
    """Count topic-only, store-only, matching and differing keys per symbol and window label."""
    score = F.struct("zscore_price")
    topic = _latest_by_key(entries, TOPIC_ORDER, window_set).select(
        *DOCUMENT_KEY, score.alias("topic")
    )
    store = _latest_by_key(documents, STORE_ORDER, window_set).select(
        *DOCUMENT_KEY, score.alias("store")
    )
    return (
        topic.join(store, list(DOCUMENT_KEY), "full")
        .groupBy("symbol", "window_label")
        .agg(
            F.count_if(F.isnull("store")).alias("topic_only"),
            F.count_if(F.isnull("topic")).alias("store_only"),
            # Wrapping the scores in structs makes the comparison null-safe.
            F.count_if(F.col("topic") == F.col("store")).alias("matching"),
            F.count_if(F.col("topic") != F.col("store")).alias("differing"),
        )
    )


def find_gaps(
    documents: DataFrame, window_set: WindowSet = STANDARD_WINDOWS
) -> DataFrame:
    """Find ranges of missing window ends between the first and last document of each symbol and window label."""
    window_seconds = window_set.seconds_of(F.col("window_label"))
    window_ends = parse_document_times(documents).filter(
        F.col("scored_at") == floor_time("scored_at", window_seconds)
    )
    partitioner = CalendarPieces(["symbol", "window_label"], "scored_at", DAY)
    window_ends = partitioner.label(
        window_ends.select(*partitioner.keys, "scored_at").distinct()
    )
    return (
        partitioner.with_neighbour(window_ends, "before", F.col("scored_at"))
        .select(
            *partitioner.keys,
            add_seconds("before", window_seconds).alias("first_missing"),
            add_seconds("scored_at", -window_seconds).alias("last_missing"),
            (seconds_between("before", "scored_at") / window_seconds - 1)
            .cast("bigint")
            .alias("missing_count"),
        )
        .filter("missing_count > 0")
    )


def parse_document_times(documents: DataFrame) -> DataFrame:
    """Parse ``score_time`` into ``scored_at``, drop rows without a symbol or valid time, and null non-finite scores."""
    return (
        evaluate_once(
            documents.withColumn("scored_at", parse_iso(F.col("score_time"))),
            "scored_at",
        )
        .filter(F.isnotnull("symbol") & F.isnotnull("scored_at"))
        .withColumn("zscore_price", finite_or_null(F.col("zscore_price")))
        .drop("score_time")
    )


def latest_documents(documents: DataFrame) -> DataFrame:
    """Return the latest document per symbol, window label and parsed timestamp, regardless of its string format."""
    return latest_rows(
        parse_document_times(documents),
        ["symbol", "window_label", "scored_at"],
        STORE_ORDER,
    )


def latest_scores(documents: DataFrame) -> DataFrame:
    """Return the ``latest_documents`` with a non-null score, without falling back to older versions."""
    return latest_documents(documents).filter(F.isnotnull("zscore_price"))


def _latest_by_key(
    df: DataFrame, order_cols: Sequence[str], window_set: WindowSet
) -> DataFrame:
    return latest_rows(
        filter_routable(df, window_set).filter(has_key()), DOCUMENT_KEY, order_cols
    )
