"""Builders for small test inputs. Times are given in seconds after ``BASE_TIME``."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickloom.options import StreamOptions
from tickloom.sources import Topic, TopicFolder

BASE_TIME = datetime(2026, 3, 17, tzinfo=timezone.utc)
TIMESTAMP_TYPE = pa.timestamp("us", "UTC")

TICK_SCHEMA = pa.schema(
    {
        "tick_id": pa.int64(),
        "symbol": pa.string(),
        "price": pa.float64(),
        "event_time": TIMESTAMP_TYPE,
        "arrived_at": TIMESTAMP_TYPE,
    }
)
MESSAGE_SCHEMA = pa.schema(
    {
        "message_id": pa.int64(),
        "partition_no": pa.int64(),
        "log_offset": pa.int64(),
        "appended_at": TIMESTAMP_TYPE,
        "payload": pa.binary(),
    }
)
DOCUMENT_SCHEMA = pa.schema(
    {
        "document_id": pa.int64(),
        "score_time": pa.string(),
        "symbol": pa.string(),
        "window_label": pa.string(),
        "zscore_price": pa.float64(),
        "inserted_at": TIMESTAMP_TYPE,
    }
)
RESPONSE_SCHEMA = pa.schema(
    {
        "response_id": pa.int64(),
        "poller_id": pa.int64(),
        "requested_symbol": pa.string(),
        "requested_at": TIMESTAMP_TYPE,
        "received_at": TIMESTAMP_TYPE,
        "http_status": pa.int32(),
        "response_body": pa.string(),
    }
)

Quote = tuple[str, float, float]
Payload = str | bytes | None


def timestamp_at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def make_table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_tick_table(quotes: Iterable[Quote]) -> pa.Table:
    """Build a tick table from ``(symbol, seconds, price)`` tuples, with ids starting at 0."""
    rows = (
        (i, symbol, price, timestamp_at(seconds), timestamp_at(seconds))
        for i, (symbol, seconds, price) in enumerate(quotes)
    )
    return make_table(rows, TICK_SCHEMA)


def make_tick_df(spark: SparkSession, quotes: Iterable[Quote]) -> DataFrame:
    return spark.createDataFrame(make_tick_table(quotes))


def make_message_table(
    payloads: Iterable[Payload], first_id: int = 0, arrival: float = 0
) -> pa.Table:
    return make_table(
        (
            (i, 0, i, timestamp_at(arrival), payload)
            for i, payload in enumerate(payloads, first_id)
        ),
        MESSAGE_SCHEMA,
    )


def make_tick_payload(symbol: str, seconds: float, price: float) -> str:
    return json.dumps(
        {
            "symbol": symbol,
            "price": price,
            "timestamp": timestamp_at(seconds).isoformat(),
        }
    )


def make_stats_payload(
    symbol: str, seconds: float, *entries: tuple[str, float, float]
) -> str:
    stats = [
        dict(zip(("window", "avg_price", "std_price"), entry)) for entry in entries
    ]
    return json.dumps(
        {
            "timestamp": timestamp_at(seconds).isoformat(),
            "symbol": symbol,
            "stats": stats,
        }
    )


def make_zscore_payload(
    symbol: str, seconds: float, *entries: tuple[str, float]
) -> str:
    scores = [dict(zip(("window", "zscore_price"), entry)) for entry in entries]
    return json.dumps(
        {
            "timestamp": timestamp_at(seconds).isoformat(),
            "symbol": symbol,
            "z_scores": scores,
        }
    )


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Evaluate the SQL expressions and collect the rows as sorted tuples, with timestamps in UTC."""
    selected_df = df.selectExpr(
        *(f"{column} AS c{i}" for i, column in enumerate(columns))
    )
    return list(
        zip(*selected_df.orderBy(*selected_df.columns).toArrow().to_pydict().values())
    )


def published(spark: SparkSession, topic: Topic) -> list[dict]:
    """Read and parse a topic's JSON messages, sorted by payload text."""
    return [
        json.loads(text) for (text,) in values(topic.read(spark), "string(payload)")
    ]


def make_drain_options(base_dir: Path, **overrides: object) -> StreamOptions:
    """Build stream options that make a job process all available input and then stop."""
    return StreamOptions(
        str(base_dir / "checkpoint"),
        **{"first_offsets": "earliest", "drain": True} | overrides,
    )


class TopicFeeder:
    """Test producer for a file-backed topic. Writes one Parquet file per batch of messages."""

    def __init__(self, topic_dir: Path):
        topic_dir.mkdir()
        self.topic = TopicFolder(str(topic_dir))
        self._folder = topic_dir
        self._sent = 0

    def send(self, *payloads: Payload, arrival: float = 0) -> Path:
        staging_path = self._folder / f".{self._sent}"
        pq.write_table(make_message_table(payloads, self._sent, arrival), staging_path)
        self._sent += len(payloads)
        return staging_path.rename(self._folder / f"{self._sent:06d}.parquet")

    def send_ticks(self, *quotes: Quote, arrival: float = 0) -> Path:
        return self.send(
            *(make_tick_payload(*quote) for quote in quotes), arrival=arrival
        )
