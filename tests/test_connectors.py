"""Test Kafka and MongoDB I/O with fake Python data sources, since the real connectors need JARs and servers.

These tests check the options and rows passed to each connector, not the connector itself. All hostnames are fake.
"""

from __future__ import annotations

import json
import sys
import uuid
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamWriter,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from tests.builders import make_drain_options, published, values, make_zscore_payload
from tickloom.jobs.store import load_zscores
from tickloom.ladder import WindowSet
from tickloom.sources import KafkaTopic, MongoCollections
from tickloom.streaming.runner import StreamingJob

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RecordingWriter(DataSourceWriter, DataSourceStreamWriter):
    def __init__(self, folder: Path, options: dict):
        self.folder, self.options = folder, options

    def write(self, rows) -> WriterCommitMessage:
        for row in rows:
            (self.folder / uuid.uuid4().hex).write_text(
                json.dumps([self.options, row.asDict()], default=str)
            )
        return WriterCommitMessage()

    def commit(self, *_) -> None:
        """No-op: ``write`` has already recorded the rows."""


class OptionEchoReader(SimpleDataSourceStreamReader):
    """Stream reader that emits one Kafka record (partition 2, offset 3) with its options as the JSON value."""

    def __init__(self, options: dict):
        headers = (
            [("other", b"1"), ("message_id", b"-7")]
            if options.get("subscribe") == "ours"
            else None
        )
        self.record = (
            json.dumps(options).encode(),
            2,
            3,
            datetime(2026, 3, 17, tzinfo=timezone.utc),
            headers,
        )

    def initialOffset(self) -> dict:
        return {"read": 0}

    def read(self, start: dict):
        return self.readBetweenOffsets(start, {"read": 1}), {"read": 1}

    def readBetweenOffsets(self, start: dict, end: dict):
        return iter([self.record][start["read"] : end["read"]])


class SingleRecordSource(DataSourceReader):
    """Batch reader that yields one MongoDB document or Kafka record.

    If ``collection`` is set, it yields a document in an external writer's format, identified by the collection name.
    Otherwise it yields the ``OptionEchoReader`` record.
    """

    def __init__(self, options: dict):
        self.options = options

    def read(self, partition):
        if collection := self.options.get("collection"):
            yield collection, None, "2026-03-17T00:00:00.000Z", "A", collection.removeprefix(
                "z-"
            ), 1.5, None
        else:
            yield OptionEchoReader(self.options).record


class FakeKafka(KafkaTopic):
    connector = "StandIn"


class FakeMongo(MongoCollections):
    connector = "StandIn"


@pytest.fixture
def recorded(spark, tmp_path_factory):
    """Register the fake data source and return a function that lists the ``(options, row)`` pairs written to it."""
    output_dir = tmp_path_factory.mktemp("recorded")

    class StandIn(DataSource):
        def schema(self) -> str:
            headers_ddl = "headers array<struct<key: string, value: binary>>"
            return f"value binary, `partition` int, `offset` bigint, timestamp timestamp, {headers_ddl}"

        def reader(self, schema) -> SingleRecordSource:
            return SingleRecordSource(dict(self.options))

        def simpleStreamReader(self, schema) -> OptionEchoReader:
            return OptionEchoReader(dict(self.options))

        def writer(self, schema, overwrite) -> RecordingWriter:
            assert not overwrite
            return RecordingWriter(output_dir, dict(self.options))

        streamWriter = writer

    spark.dataSource.register(StandIn)
    return lambda: [json.loads(file.read_text()) for file in output_dir.iterdir()]


def test_kafka_as_streaming_source_and_sink(spark, tmp_path, recorded):
    options = make_drain_options(tmp_path, first_offsets="latest", batch_limit=7)
    source = FakeKafka("broker:1", "in", {"kafka.client.id": "x"})
    sink = FakeKafka("broker:2", "out")
    messages_df = source.read_stream(spark, options, tolerate_loss=True).filter(
        "partition_no = 2 AND log_offset = 3"
    )
    StreamingJob.of(
        spark,
        options,
        copy=sink.stream_writer(
            messages_df.selectExpr("*", "string(payload) AS value")
        ),
    ).run()

    ((write_options, row),) = recorded()
    assert (
        write_options.items()
        >= {"kafka.bootstrap.servers": "broker:2", "topic": "out"}.items()
    )
    assert list(row) == ["value", "headers"]
    assert json.loads(row["value"]) == {
        "kafka.bootstrap.servers": "broker:1",
        "kafka.client.id": "x",
        "subscribe": "in",
        "startingoffsets": "latest",
        "failondataloss": "false",
        "maxoffsetspertrigger": "7",
        "includeheaders": "true",
        "minpartitions": str(spark.sparkContext.defaultParallelism),
    }


def test_kafka_as_batch_source(spark, recorded):
    (options,) = published(spark, FakeKafka("broker:1", "in", {"minPartitions": "9"}))
    assert options == {
        "kafka.bootstrap.servers": "broker:1",
        "subscribe": "in",
        "minpartitions": "9",
        "includeheaders": "true",
    }


@pytest.mark.parametrize(
    ("topic", "message_id"), [("ours", -7), ("foreign", (3 << 16) + 2)]
)
def test_kafka_message_id_uses_header_or_falls_back_to_offset_and_partition(
    spark, recorded, topic, message_id
):
    assert values(FakeKafka("broker:1", topic).read(spark), "message_id") == [
        (message_id,)
    ]


def test_kafka_as_batch_sink(spark, recorded):
    FakeKafka("broker:1", "out").write(
        spark.range(1).selectExpr("id AS message_id", "'{}' AS value"), "only"
    )
    expected_record = {"value": "{}", "headers": [["message_id", str(b"0")]]}
    assert recorded() == [
        [{"kafka.bootstrap.servers": "broker:1", "topic": "out"}, expected_record]
    ]


def test_mongo_writes_one_collection_per_window_with_stable_ids_on_replay(
    spark, tmp_path, feed, recorded
):
    windows = WindowSet.of("30s", "1m")
    store = FakeMongo("mongodb://store:1", "prices", windows)
    feed.send(make_zscore_payload("A", 0, ("30s", 1), ("30s", 2), ("1m", 3)))
    for attempt in ("first", "second"):
        load_zscores(
            spark, feed.topic, store, make_drain_options(tmp_path / attempt), windows
        ).run()

    assert {
        (options["database"], options["operationtype"]) for options, _ in recorded()
    } == {("prices", "replace")}
    documents_by_id = {
        row["_id"]: (options["collection"], row["window"], row["zscore_price"])
        for options, row in recorded()
    }
    assert sorted(documents_by_id.values()) == [
        ("price-zscore-1m", "1m", 3),
        ("price-zscore-30s", "30s", 1),
        ("price-zscore-30s", "30s", 2),
    ]
    assert {(row["timestamp"], row["symbol"]) for _, row in recorded()} == {
        ("2026-03-17T00:00:00+00:00", "A")
    }


def test_mongo_read_assigns_distinct_ids_to_externally_written_documents(
    spark, recorded
):
    documents_df = FakeMongo(
        "mongodb://store:1", "prices", WindowSet.of("30s"), "z-"
    ).read(spark)
    first, second = values(
        documents_df, "collection", "window_label", "score_time", "document_id"
    )
    assert first[:3] == ("z-30s", "30s", "2026-03-17T00:00:00.000Z")
    assert second[0] == "z-other"
    assert first[3] != second[3]
