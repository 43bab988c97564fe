"""Shared DataFrame helpers for corpus operators: document keys, filtering, row numbering and span handling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.plans.lookup import broadcast_if_small

# Composite key that identifies a document even when ids are null or not unique. Only duplicate rows share a key.
DOC_KEY = ["id", "text_hash"]

_SURROGATE_ID_START = 1 << 62
_ROWS_PER_BUCKET = 1_000_000
_MIN_BUCKETS = 64


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def key_columns() -> list[Column]:
    """Return the ``DOC_KEY`` column expressions, using a surrogate id where ``doc_id`` is null."""
    text_hash = F.xxhash64(text_or_empty())
    surrogate_id = F.shiftrightunsigned(text_hash, 2) + _SURROGATE_ID_START
    return [
        F.coalesce(F.col("doc_id").cast("long"), surrogate_id).alias("id"),
        text_hash.alias("text_hash"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``DOC_KEY``, ``doc_id`` and ``text``, with null texts replaced by empty strings."""
    return docs.select(
        *key_columns(),
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
    )


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``DOC_KEY`` and nest the original row in a ``doc`` struct to avoid column name collisions."""
    return docs.select(*key_columns(), F.struct("*").alias("doc"))


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded`` on ``DOC_KEY``. Texts are shuffled only if the keys cannot be broadcast."""
    return (
        select_keyed_rows(docs)
        .join(
            broadcast_if_small(excluded.select(DOC_KEY).distinct()),
            DOC_KEY,
            "left_anti",
        )
        .select("doc.*")
    )


def flatten_struct(df: DataFrame, struct_col: str, *extra_cols: str) -> DataFrame:
    """Expand ``struct_col`` into top-level columns. ``extra_cols`` are appended or replace fields of the same name."""
    struct_expr = F.col(struct_col)
    for name in extra_cols:
        struct_expr = struct_expr.withField(name, F.col(name))
    return df.select(struct_expr.alias(struct_col)).select(f"{struct_col}.*")


def with_group_index(
    df: DataFrame,
    group_col: str,
    key_cols: Sequence[str],
    output_col: str,
    census: DataFrame,
) -> DataFrame:
    """Add a contiguous zero-based index per group, in a pseudorandom order determined only by ``key_cols``.

    A window partitioned only by group would sort a large group in a single task. Instead, rows are hashed into
    buckets, numbered within each bucket, and offset by the sizes of the preceding buckets. Bucket sizes are counted
    from ``census``, which is either ``df`` itself or a cheaper copy of its ``group_col`` and ``key_cols``.
    """
    n_buckets = max(_MIN_BUCKETS, math.ceil(census.count() / _ROWS_PER_BUCKET))
    key_hash = F.xxhash64(*key_cols)
    bucket = F.pmod(key_hash, n_buckets).alias("lane")
    offset = F.sum("count").over(Window.partitionBy(group_col).orderBy("lane")) - F.col(
        "count"
    )
    bucket_offsets = (
        census.groupBy(group_col, bucket)
        .count()
        .select(group_col, "lane", offset.alias("lane_start"))
    )
    index_in_bucket = (
        F.row_number().over(
            Window.partitionBy(group_col, "lane").orderBy(key_hash, *key_cols)
        )
        - 1
    )
    return (
        df.select("*", bucket)
        .join(bucket_offsets, [group_col, "lane"])
        .withColumn(output_col, F.col("lane_start") + index_in_bucket)
        .drop("lane", "lane_start")
    )


def merge_spans(spans: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``spans`` array of ``(start, end)`` per ``DOC_KEY``."""
    doc_window = Window.partitionBy(DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_start = F.when(
        F.col("reach").isNull() | (F.col("start") > F.col("reach")), F.col("start")
    )
    return (
        spans.select(
            *DOC_KEY, F.col(start_col).alias("start"), F.col(end_col).alias("end")
        )
        .withColumn("reach", prev_max_end)
        .withColumn("opened", F.max(merged_start).over(doc_window))
        .groupBy(*DOC_KEY, F.col("opened").alias("start"))
        .agg(F.max("end").alias("end"))
        .groupBy(DOC_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def parts_between(data: Column, spans: Column) -> Column:
    """Return the parts of binary ``data`` outside ``spans``, which comes from ``merge_spans`` and may be null."""
    starts = F.concat(F.array(F.lit(0)), spans["end"].cast("array<int>"))
    ends = F.concat(spans["start"].cast("array<int>"), F.array(F.length(data)))
    parts = F.zip_with(
        starts, ends, lambda start, end: data.substr(start + 1, end - start)
    )
    return F.coalesce(parts, F.array(data))
