"""Pack results and encode them as JSON messages, omitting null fields.

Each encoder returns the ``message_id`` and ``value`` columns required to write to a topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.payloads import parse_json_members, quote_json_string
from tickloom.functions.times import format_iso_micros, format_iso_millis
from tickloom.ladder import STANDARD_WINDOWS, WindowSet


def tick_messages(ticks: DataFrame) -> DataFrame:
    """Encode ticks as ``{symbol, price, timestamp}`` messages with microsecond timestamps."""
    return _messages(ticks, F.col("tick_id"), *_tick_fields())


def full_tick_messages(ticks: DataFrame) -> DataFrame:
    """Encode ticks like ``tick_messages``, appending any other fields from the JSON object in ``body``, if present."""
    extra_fields = F.map_filter(
        parse_json_members(F.col("body")),
        lambda name, _: ~name.isin("symbol", "price", "timestamp"),
    )
    serialized_fields = F.transform(
        F.map_entries(extra_fields),
        lambda entry: F.format_string(
            ",%s:%s", quote_json_string(entry.key), entry.value
        ),
    )
    extra_json = F.translate(F.array_join(serialized_fields, ""), "\r\n", "  ")
    json_prefix = F.rtrim(F.to_json(F.struct(*_tick_fields())), F.lit("}"))
    value = F.concat_ws("", json_prefix, extra_json, F.lit("}"))
    return ticks.select(F.col("tick_id").alias("message_id"), value.alias("value"))


def wait_messages(changes: DataFrame, *sides: str) -> DataFrame:
    """Encode each tick as ``{timestamp, symbol, higher_window, lower_window}``, with only the windows in ``sides``."""
    window_cols = (f"{side}_window" for side in sides)
    return _messages(
        changes,
        F.col("tick_id"),
        format_iso_micros("event_time").alias("timestamp"),
        "symbol",
        *window_cols,
    )


def keyed_messages(df: DataFrame) -> DataFrame:
    """Encode all columns. Rows must be unique by ``symbol`` and ``timestamp``, which may be a timestamp or string."""
    if dict(df.dtypes)["timestamp"] == "timestamp":
        df = df.withColumn("timestamp", format_iso_millis("timestamp"))
    return _messages(df, F.xxhash64("symbol", "timestamp"), *df.columns)


def pack_stats(stats: DataFrame, window_set: WindowSet = STANDARD_WINDOWS) -> DataFrame:
    """Collect a ``stats`` array per ``timestamp`` (window end) and ``symbol``, shortest window first."""
    return _pack(stats, "window_end", "stats", ["avg_price", "std_price"], window_set)


def pack_zscores(
    scores: DataFrame,
    window_set: WindowSet = STANDARD_WINDOWS,
    time_col: str = "window_end",
) -> DataFrame:
    """Collect a ``z_scores`` array per ``timestamp`` and ``symbol``, shortest window first."""
    return _pack(scores, time_col, "z_scores", ["zscore_price"], window_set)


def _tick_fields() -> list[Column | str]:
    return ["symbol", "price", format_iso_micros("event_time").alias("timestamp")]


def _pack(
    df: DataFrame,
    time_col: str,
    array_col: str,
    value_cols: list[str],
    window_set: WindowSet,
) -> DataFrame:
    """Collect rows into one array per time and symbol.

    Rows are unique by time, symbol and label, so an array has at most one entry per window size.
    """
    label = F.col("window_label")
    entry = F.struct(label.alias("window"), *value_cols).alias("entry")
    sorted_entries = F.sort_array(
        F.collect_list(F.struct(window_set.seconds_of(label), entry))
    )
    return df.groupBy(F.col(time_col).alias("timestamp"), "symbol").agg(
        sorted_entries["entry"].alias(array_col)
    )


def _messages(df: DataFrame, message_id: Column, *fields: Column | str) -> DataFrame:
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})
    return df.select(message_id.alias("message_id"), value.alias("value"))
