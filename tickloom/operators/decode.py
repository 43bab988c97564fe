"""Decode and validate raw records in batch or streaming queries.

Each decoder keeps every input row and adds the decoded fields and ``reason``: the first check that
the row fails, or null. ``accepted_rows`` and ``rejected_rows`` therefore split the input without loss or overlap.
``is_plain`` flags canonical JSON payloads, which are validated by pattern and skip the slower, strict parsing.
Messages also get the expected record ``kind``, which identifies their source topic in a shared quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import parse_decimal
from tickloom.functions.payloads import (
    CANONICAL_NUMBER_PATTERN,
    CANONICAL_STRING_PATTERN,
    CANONICAL_TIMESTAMP_PATTERN,
    is_canonical_json,
    parse_json_entries,
    extract_json_string,
    plain_entries,
    plain_value,
    with_json_object,
)
from tickloom.functions.times import parse_iso
from tickloom.plans.scratch import evaluate_once

_NON_FINITE_PRICE = "(abs(price) < double('inf')) IS NOT TRUE"
_DECODED_COLUMNS = (
    "is_plain",
    "symbol",
    "price",
    "timestamp",
    "event_time",
    "stats",
    "z_scores",
)


def decode_responses(responses: DataFrame) -> DataFrame:
    """Decode ``symbol`` and ``price`` from poll responses."""
    body = F.col("response_body")
    is_canonical = F.col("is_plain")
    matches_pattern = is_canonical_json(
        body, symbol=CANONICAL_STRING_PATTERN, price=f'"{CANONICAL_NUMBER_PATTERN}"'
    )
    df = responses.withColumn(
        "is_plain", F.expr("(http_status < 400) IS TRUE") & matches_pattern
    )
    df = with_json_object(
        df, F.when(~is_canonical, body), "symbol variant, price string"
    )
    fields = {
        "symbol": F.when(is_canonical, plain_value(body, '"', 4)).otherwise(
            extract_json_string("json.symbol")
        ),
        "price": F.when(
            is_canonical, plain_value(body, '"', 8).try_cast("double")
        ).otherwise(parse_decimal("json.price")),
    }
    return _with_reject_reason(
        df.withColumns(fields),
        list(fields),
        no_response="http_status IS NULL",
        http_error="http_status >= 400",
        malformed="json IS NULL",
        unexpected_format="symbol IS NULL OR json.price IS NULL",
        bad_price=_NON_FINITE_PRICE,
    )


def decode_ticks(messages: DataFrame) -> DataFrame:
    """Decode ``symbol``, ``price`` and ``event_time`` from tick messages."""
    payload = F.col("payload").cast("string")
    is_canonical = F.col("is_plain")
    matches_pattern = is_canonical_json(
        payload,
        symbol=CANONICAL_STRING_PATTERN,
        price=CANONICAL_NUMBER_PATTERN,
        timestamp=CANONICAL_TIMESTAMP_PATTERN,
    )
    df = messages.withColumns({"kind": F.lit("tick"), "is_plain": matches_pattern})
    df = with_json_object(
        df,
        F.when(~is_canonical, payload),
        "symbol variant, price string, timestamp string",
    )
    price_str = plain_value(payload, ",", 2, start=":")
    timestamp_str = plain_value(payload, '"', 10)
    fields = {
        "symbol": F.when(is_canonical, plain_value(payload, '"', 4)).otherwise(
            extract_json_string("json.symbol")
        ),
        "price": F.when(is_canonical, price_str.try_cast("double")).otherwise(
            parse_decimal("json.price")
        ),
        "event_time": F.when(
            is_canonical, timestamp_str.try_cast("timestamp")
        ).otherwise(parse_iso(F.col("json.timestamp"))),
    }
    return _with_reject_reason(
        df.withColumns(fields),
        list(fields),
        empty="nvl(length(payload), 0) = 0",
        malformed="json IS NULL",
        no_symbol="symbol IS NULL",
        no_price="json.price IS NULL",
        bad_price=_NON_FINITE_PRICE,
        no_timestamp="json.timestamp IS NULL",
        bad_timestamp="event_time IS NULL",
    )


def decode_stats(messages: DataFrame) -> DataFrame:
    """Decode ``symbol``, ``timestamp`` (raw string), ``event_time`` and the ``stats`` array from stats messages."""
    return _decode_packed(messages, "stats", ["avg_price", "std_price"])


def decode_zscores(messages: DataFrame) -> DataFrame:
    """Decode ``symbol``, ``timestamp`` (raw string), ``event_time`` and the ``z_scores`` array from z-score messages."""
    return _decode_packed(messages, "z_scores", ["zscore_price"])


def accepted_rows(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.isnull("reason"))


def rejected_rows(decoded: DataFrame) -> DataFrame:
    """Return invalid rows as received, with their ``reason``. Canonical rows are skipped without being decoded."""
    return decoded.filter("NOT is_plain AND reason IS NOT NULL").drop(*_DECODED_COLUMNS)


def reject_where(decoded: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Mark rows matching ``condition`` as rejected with ``reason``, keeping any existing reason."""
    validated = decoded.withColumn(
        "reason", F.coalesce("reason", F.when(condition, reason))
    )
    return validated.withColumn("is_plain", F.expr("is_plain AND reason IS NULL"))


def prune_raw_column(
    decoded: DataFrame, raw_col: str = "payload", spared: Column | bool = False
) -> DataFrame:
    """Null out ``raw_col`` to reduce cache size, except in rejected rows and rows where ``spared`` is true."""
    return decoded.withColumn(
        raw_col, F.when(F.isnotnull("reason") | spared, F.col(raw_col))
    )


def response_ticks(decoded: DataFrame, *extra_exprs: str) -> DataFrame:
    """Convert accepted poll responses to ticks, using the response id and the poller's receive time.

    A missing receive time defaults to the current time. ``extra_exprs`` are additional SQL expressions to select.
    """
    event_time = "nvl(received_at, now()) AS event_time"
    return accepted_rows(decoded).selectExpr(
        "response_id AS tick_id", "symbol", "price", event_time, *extra_exprs
    )


def message_ticks(decoded: DataFrame) -> DataFrame:
    """Convert accepted tick messages to ticks, using the message id as ``tick_id``."""
    return accepted_rows(decoded).selectExpr(
        "message_id AS tick_id",
        "symbol",
        "price",
        "event_time",
        "appended_at AS arrived_at",
    )


def explode_entries(decoded: DataFrame, array_col: str) -> DataFrame:
    """Explode ``array_col`` into one row per non-null ``entry``, with its 1-based ``position``."""
    return (
        decoded.select("*", F.posexplode(array_col).alias("position", "entry"))
        .filter(F.isnotnull("entry"))
        .withColumn("position", F.col("position") + 1)
    )


def unpack_stats(decoded: DataFrame) -> DataFrame:
    """Flatten decoded stats messages into one typed row per window entry. Missing fields are null."""
    return explode_entries(decoded, "stats").selectExpr(
        "message_id",
        "position",
        "event_time AS window_end",
        "symbol",
        "entry.window AS window_label",
        "entry.avg_price",
        "entry.std_price",
        "appended_at",
    )


def _decode_packed(
    messages: DataFrame, array_col: str, numeric_fields: list[str]
) -> DataFrame:
    """Decode messages whose ``array_col`` entries consist of a ``window`` label and ``numeric_fields``."""
    payload = F.col("payload").cast("string")
    is_canonical = F.col("is_plain")
    matches_pattern = is_canonical_json(
        payload,
        timestamp=CANONICAL_TIMESTAMP_PATTERN,
        symbol=CANONICAL_STRING_PATTERN,
        **{array_col: plain_entries("window", numeric_fields)},
    )
    df = messages.withColumns({"kind": F.lit(array_col), "is_plain": matches_pattern})
    df = with_json_object(
        df,
        F.when(~is_canonical, payload),
        f"symbol variant, timestamp string, {array_col} array<string>",
    )

    entry_schema = f"struct<window string, {', '.join(f'{field} double' for field in numeric_fields)}>"
    timestamp_str = plain_value(payload, '"', 4)
    canonical_entries = F.from_json(payload, f"{array_col} array<{entry_schema}>")[
        array_col
    ]
    fields = {
        "symbol": F.when(is_canonical, plain_value(payload, '"', 8)).otherwise(
            F.col("json.symbol").cast("string")
        ),
        "timestamp": F.when(is_canonical, timestamp_str).otherwise(
            F.col("json.timestamp")
        ),
        "event_time": F.when(
            is_canonical, timestamp_str.try_cast("timestamp")
        ).otherwise(parse_iso(F.col("json.timestamp"))),
        array_col: F.when(is_canonical, canonical_entries).otherwise(
            parse_json_entries(f"json.{array_col}", entry_schema)
        ),
    }
    return _with_reject_reason(
        df.withColumns(fields),
        list(fields),
        malformed="json IS NULL",
        no_symbol="schema_of_variant(json.symbol) IS DISTINCT FROM 'STRING'",
        no_timestamp="timestamp IS NULL",
        bad_timestamp="event_time IS NULL",
    )


def _with_reject_reason(
    df: DataFrame, fields: list[str], **reject_rules: str
) -> DataFrame:
    """Set ``reason`` to the name of the first matching SQL condition in ``reject_rules``."""
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in reject_rules.items()
    )
    validated = df.withColumn(
        "reason", F.expr(f"CASE WHEN is_plain THEN NULL {cases} END")
    )
    return evaluate_once(validated.drop("json"), *fields, "reason")
