"""Timestamp arithmetic and ISO-8601 parsing and formatting, always in UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3600
DAY = 86400

_LOCAL_TIME_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
# Matches a calendar date and time. Separators and seconds are optional; the decimal mark is a period or comma.
_ISO_8601_PATTERN = rf"\A(\d{{4}})(-?)(\d\d)\2(\d\d)T(\d\d)(:?)(\d\d)(?:\6(\d\d)(?:[.,](\d+))?)?({_OFFSET_PATTERN})?\z"


def floor_time(timestamp: Column | str, window_seconds: Column | int) -> Column:
    """Return the start of the epoch-aligned window containing ``timestamp``."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(epoch_seconds - F.pmod(epoch_seconds, window_seconds))


def window_end(timestamp: Column | str, window_seconds: Column | int) -> Column:
    """Return the exclusive end of the epoch-aligned window containing ``timestamp``."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds, window_seconds) + window_seconds
    )


def seconds_into_window(
    timestamp: Column | str, window_seconds: Column | int
) -> Column:
    """Return the offset of ``timestamp`` from the start of its window, in whole seconds."""
    return F.pmod(F.unix_seconds(timestamp), window_seconds)


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / MICROS_PER_SECOND


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    return F.floor(seconds_into_window(timestamp, DAY) / HOUR).cast("int")


def parse_iso(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null for invalid input.

    Requires a calendar date and a time with at least minute precision, in extended or basic format. The regexes
    reject partial values that a plain cast would accept, such as ``2026`` or ``12:30``.
    """
    seconds, fraction, offset = (
        F.regexp_extract(text, _ISO_8601_PATTERN, group) for group in (8, 9, 10)
    )
    normalized = F.format_string(
        "%s:%s.%s%s",
        F.regexp_replace(text, _ISO_8601_PATTERN, "$1-$3-$4T$5:$7"),
        F.lpad(seconds, 2, "0"),
        F.rpad(fraction, 6, "0"),
        F.when(offset == "", "Z").otherwise(offset),
    )
    canonical = F.when(text.rlike(rf"\A{_LOCAL_TIME_PATTERN}{_OFFSET_PATTERN}\z"), text)
    return canonical.when(text.rlike(_ISO_8601_PATTERN), normalized).try_cast(
        "timestamp"
    )


def format_iso_millis(timestamp: Column | str) -> Column:
    """Text like ``2026-03-17T00:01:00.000Z``, the spelling of window ends in messages and documents."""
    return F.concat(
        _format_utc_seconds(timestamp),
        F.substring(_format_fraction(timestamp), 1, 4),
        F.lit("Z"),
    )


def format_iso_micros(timestamp: Column | str) -> Column:
    """Format a timestamp like ``2026-03-17T00:00:01.250000+00:00``, as used for ticks. A zero fraction is omitted."""
    return F.concat(
        _format_utc_seconds(timestamp),
        F.replace(_format_fraction(timestamp), F.lit(".000000")),
        F.lit("+00:00"),
    )


def _format_utc_seconds(timestamp: Column | str) -> Column:
    timestamp_ntz = F.expr("TIMESTAMP_NTZ '1970-01-01'") + F.expr(
        "INTERVAL 1 SECOND"
    ) * F.unix_seconds(timestamp)
    return F.replace(timestamp_ntz.cast("string"), F.lit(" "), F.lit("T"))


def _format_fraction(timestamp: Column | str) -> Column:
    return F.concat(
        F.lit("."),
        F.lpad(
            F.pmod(F.unix_micros(timestamp), MICROS_PER_SECOND).cast("string"), 6, "0"
        ),
    )
