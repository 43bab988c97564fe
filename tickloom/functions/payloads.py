"""Strict parsing of JSON payloads."""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
_KEY_SEPARATOR = re.compile(r"\s*:\s*")

# Regexes for JSON values that need no unescaping or further validation: strings, finite numbers and valid timestamps.
CANONICAL_STRING_PATTERN = r'"[\w ./-]*+"'
CANONICAL_NUMBER_PATTERN = r"-?(?:0|[1-9]\d{0,99}+)(?:\.\d++)?(?:[eE][+-]?\d\d?)?"
CANONICAL_TIMESTAMP_PATTERN = (
    r'"2\d{3}-(?!02-29|02-3|0[469]-31|11-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])'
    r'T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?(?:\+00:00|Z)"'
)


def plain_entries(label_field: str, numeric_fields: list[str]) -> str:
    """Build a regex for a non-empty array of objects, each with a string label and optional numeric fields in order."""
    optional_fields_pattern = "".join(
        f'(?:,"{field}":{CANONICAL_NUMBER_PATTERN})?' for field in numeric_fields
    )
    entry_pattern = (
        rf'\{{"{label_field}":{CANONICAL_STRING_PATTERN}{optional_fields_pattern}\}}'
    )
    return rf"\[{entry_pattern}(?:,{entry_pattern})*+\]"


def is_canonical_json(text: Column, **value_patterns: str) -> Column:
    """Check whether ``text`` is a JSON object with exactly these fields in this order. Never returns null.

    Nearly all payloads use their producer's canonical format, which ``plain_value`` reads faster
    than a JSON parser.
    """
    fields_pattern = ", ?".join(
        f'"{name}": ?{pattern}' for name, pattern in value_patterns.items()
    )
    return F.coalesce(text.rlike(rf"\A\{{{fields_pattern}\}}\z"), F.lit(False))


def plain_value(text: Column, end: str, occurrence: int, start: str = '"') -> Column:
    """Extract the substring of canonical JSON between the given occurrence of ``end`` and the preceding ``start``."""
    return F.substring_index(F.substring_index(text, end, occurrence), start, -1)


def with_json_object(df: DataFrame, text: Column, schema: str) -> DataFrame:
    """Add a ``json`` struct with the DDL ``schema``, null unless ``text`` is exactly one JSON object in valid UTF-8.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped in an
    array followed by a sentinel, which is the second element only if there is no trailing content.
    The sentinel contains a hash of the text, so a payload cannot forge it.
    """
    wrapped = F.when(
        F.is_valid_utf8(text),
        F.concat(F.lit("["), text, F.lit(',{"_end":"'), F.md5(text), F.lit('"}]')),
    )
    parsed_array = F.from_json(
        wrapped, f"array<struct<{schema}, _end string>>", _STRICT_JSON_OPTIONS
    )
    validated_object = F.when(
        (F.size("json") == 2) & (F.get("json", 1)["_end"] == F.md5(text)),
        F.get("json", 0),
    )
    return df.withColumn("json", parsed_array).withColumn("json", validated_object)


def extract_json_string(variant_col: str) -> Column:
    """Return the string value of a variant column, or null if it holds any other JSON type."""
    return F.expr(
        f"if(schema_of_variant({variant_col}) = 'STRING', string({variant_col}), NULL)"
    )


def parse_json_entries(array_col: str, schema: str) -> Column:
    """Parse an array of JSON strings into structs. Nulls stay null; missing or mistyped fields become null."""
    return F.transform(
        array_col, lambda text: F.from_json(text, schema, _STRICT_JSON_OPTIONS)
    )


def parse_json_members(text: Column) -> Column:
    """Parse a JSON object into a map of keys to raw JSON values. Return null for any other input.

    For duplicate keys, the last value is kept. Spark's parsers either reject duplicates or lose the value types,
    so this uses a Python UDF. Where performance matters, apply it only to payloads that fail ``is_canonical_json``.
    """

    @F.arrow_udf("map<string, string>")
    def parse_members_udf(payloads: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(parse_int=str, parse_float=str)
        return pa.array(
            [_parse_members(decoder, text) for text in payloads.to_pylist()],
            pa.map_(pa.string(), pa.string()),
        )

    return parse_members_udf(F.try_validate_utf8(text))


def quote_json_string(text: Column) -> Column:
    """Encode ``text`` as a JSON string literal."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def unquote_json_string(value: Column) -> Column:
    """Decode a JSON string literal. Return null for other JSON values."""
    return F.get(
        F.from_json(
            F.when(value.startswith('"'), F.format_string("[%s]", value)),
            "array<string>",
        ),
        0,
    )


def _parse_members(
    decoder: json.JSONDecoder, text: str | None
) -> dict[bytes, str] | None:
    try:
        if text is None or not isinstance(decoder.decode(text), dict):
            return None
    except (ValueError, RecursionError):
        return None
    members, pos = {}, 0
    while (pos := text.find('"', pos)) >= 0:
        key, pos = decoder.raw_decode(text, pos)
        start = _KEY_SEPARATOR.match(text, pos).end()
        _, pos = decoder.raw_decode(text, start)
        members[key.encode(errors="replace")] = text[start:pos]
    return members
