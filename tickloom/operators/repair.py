"""Recover ticks from messages with known producer formatting errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.payloads import (
    parse_json_members,
    quote_json_string,
    unquote_json_string,
)
from tickloom.functions.times import format_iso_micros
from tickloom.operators.decode import decode_ticks
from tickloom.plans.scratch import evaluate_once

_REQUIRED_FIELDS = ("symbol", "price", "timestamp")
# The last millisecond of the year 9999.
_MAX_EPOCH_MILLIS = 253_402_300_799_999


def repair_messages(messages: DataFrame) -> DataFrame:
    """Set each message's ``status`` to ``repaired`` or ``parked``, adding its ``repairs`` and tick fields if repaired.

    ``field_case`` fills a missing field from its unique case-insensitive match, ``decimal_comma`` replaces a price's
    decimal comma with a point, and ``epoch_millis`` parses an integer timestamp as epoch milliseconds. The result
    must then pass the same validation as any other tick.
    """
    members = F.col("members")

    def find_case_variant(name: str) -> Column:
        candidates = F.map_values(
            F.map_filter(members, lambda key, _: key.rlike(rf"(?i)\A{name}\z"))
        )
        return F.when(
            ~F.map_contains_key(members, name) & (F.size(candidates) == 1),
            F.get(candidates, 0),
        )

    price = unquote_json_string(F.col("price"))
    millis = F.col("timestamp").try_cast("bigint")
    price_fix = F.when(
        price.rlike(r"\A-?\d+,\d+\z"), quote_json_string(F.translate(price, ",", "."))
    )
    timestamp_fix = F.when(
        millis.between(0, _MAX_EPOCH_MILLIS),
        quote_json_string(format_iso_micros(F.timestamp_millis(millis))),
    )
    case_fix = F.coalesce(*map(find_case_variant, _REQUIRED_FIELDS))
    fixes = {
        "field_case": case_fix,
        "decimal_comma": price_fix,
        "epoch_millis": timestamp_fix,
    }
    applied_fixes = F.array(
        *(F.when(fix.isNotNull(), name) for name, fix in fixes.items())
    )
    repaired_payload = F.format_string(
        '{"symbol":%s,"price":%s,"timestamp":%s}',
        "symbol",
        F.nvl(price_fix, "price"),
        F.nvl(timestamp_fix, "timestamp"),
    )
    rows = (
        messages.withColumns(
            {
                "raw": F.col("payload"),
                "members": parse_json_members(F.col("payload").cast("string")),
            }
        )
        .withColumns(
            {
                name: F.coalesce(members[name], find_case_variant(name), F.lit("null"))
                for name in _REQUIRED_FIELDS
            }
        )
        .withColumn("repairs", F.array_compact(applied_fixes))
        .withColumn("payload", repaired_payload.cast("binary"))
        .drop("members", *_REQUIRED_FIELDS)
    )
    output_exprs = (
        f"if(reason IS NULL, {name}, NULL) AS {name}"
        for name in ("repairs", "symbol", "price", "event_time")
    )
    decoded = decode_ticks(evaluate_once(rows, "payload")).withColumn(
        "payload", F.col("raw")
    )
    return decoded.selectExpr(
        *messages.columns,
        "if(reason IS NULL, 'repaired', 'parked') AS status",
        *output_exprs,
    )
