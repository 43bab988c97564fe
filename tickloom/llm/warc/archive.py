"""Write pages to WARC files with payload deduplication."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.warc.source import WarcSource, register_warc
from tickloom.plans.lookup import broadcast_if_small, look_up_counted

# Standard profile URI for a revisit record whose payload is identical to that of the referenced record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Base32 alphabets used by Spark's conv and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def archive_pages(
    pages: DataFrame,
    path: str,
    least_shared_bytes: int = 0,
    fetched_at: datetime | None = None,
    **options: object,
) -> None:
    """Append one record per ``page_id, url, html`` row to the directory ``path``, passing ``options`` to the writer.

    Payloads of at least ``least_shared_bytes`` are deduplicated: the page with the smallest ID is written as a
    ``response`` and its duplicates as ``revisit`` records that reference it. Each record has a ``Page-Id`` header
    and is dated ``fetched_at``, which defaults to the current time.

    A null ``html`` becomes an empty payload. The header for a null ID or URL is omitted, and null IDs sort last.
    Ties on page ID are broken by record ID; duplicate rows produce identical records. Other columns are ignored,
    and empty input produces an empty directory.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1")
    )
    hashed = hashed.withColumn(
        "record_id", _record_id(F.to_json(F.struct("page_id", "url", "sha1")))
    )
    canonical_page = F.min(F.struct(F.isnull("page_id"), "page_id", "record_id"))
    originals = (
        hashed.filter(F.length("payload") >= least_shared_bytes)
        .groupBy("sha1")
        .agg(canonical_page["record_id"].alias("original"), F.count("*").alias("uses"))
        .filter("uses > 1")
    )

    is_revisit = F.col("original") != F.col("record_id")
    warc_date = (
        (fetched_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    records = look_up_counted(
        hashed, originals, "sha1", "record_id", "left", keep=broadcast_if_small
    ).select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "record_id",
        F.lit(warc_date).alias("date"),
        F.col("url").alias("target_uri"),
        F.concat(F.lit("sha1:"), _hex_to_base32(F.col("sha1"))).alias("payload_digest"),
        F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE).alias("profile"),
        F.when(is_revisit, F.col("original")).alias("refers_to"),
        "page_id",
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.concat(F.lit(head), F.length("payload").cast("string"), F.lit("\r\n\r\n"))
        .cast("binary")
        .alias("http_head"),
        F.when(is_revisit, None).otherwise(F.col("payload")).alias("payload"),
    )
    register_warc(pages.sparkSession)
    records.write.format(WarcSource.name()).mode("append").options(**options).save(path)


def _record_id(record_key: Column) -> Column:
    """Derive a deterministic version 8 UUID from the key's hash, so record IDs are stable across task retries."""
    return F.regexp_replace(
        F.md5(record_key),
        "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
        "<urn:uuid:$1-$2-8$3-8$4-$5>",
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to Base32. Each chunk of 10 hex digits maps to 8 Base32 digits."""
    chunks = (
        F.lpad(F.conv(sha1.substr(start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return F.translate(F.concat(*chunks), _CONV_DIGITS, _BASE32_DIGITS)
