"""Kafka and file-based topic implementations."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickloom.options import StreamOptions
from tickloom.schemas import MESSAGE
from tickloom.sources.base import Topic
from tickloom.sources.folders import Folder

_PARTITION_BITS = 16
_NULL_OFFSET_COLUMNS = ("bigint(NULL) AS partition_no", "bigint(NULL) AS log_offset")


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic accessed through Spark's Kafka connector.

    Messages have no key, so a high-volume symbol is spread across all partitions. Delivery is at least once:
    a partially failed batch is resent in full, and the ``message_id`` header identifies duplicates. A record
    without that header is identified by its partition and offset. ``settings`` are passed to the connector as is.
    """

    servers: str
    name: str
    settings: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: ClassVar[str] = "kafka"

    def read(self, spark: SparkSession) -> DataFrame:
        return _from_kafka_records(
            spark.read.format(self.connector)
            .options(**self._reader_options(spark))
            .load()
        )

    def read_stream(
        self, spark: SparkSession, options: StreamOptions, tolerate_loss: bool = False
    ) -> DataFrame:
        offset_options = {
            "startingOffsets": options.first_offsets,
            "failOnDataLoss": not tolerate_loss,
        }
        reader = spark.readStream.format(self.connector).options(
            **offset_options | self._reader_options(spark)
        )
        if options.batch_limit:
            reader = reader.option("maxOffsetsPerTrigger", options.batch_limit)
        return _from_kafka_records(reader.load())

    def write(self, df: DataFrame, batch_name: str) -> None:
        writer = _to_kafka_records(df).write.format(self.connector).mode("append")
        writer.options(**self._options(topic=self.name)).save()

    def stream_writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            _to_kafka_records(stream_df)
            .writeStream.format(self.connector)
            .options(**self._options(topic=self.name))
        )

    def _reader_options(self, spark: SparkSession) -> dict[str, str]:
        """Return the reader options. ``minPartitions`` splits a skewed Kafka partition across several tasks."""
        min_partitions = str(spark.sparkContext.defaultParallelism)
        return self._options(
            subscribe=self.name, minPartitions=min_partitions, includeHeaders="true"
        )

    def _options(self, **options: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **options, **self.settings}


def _to_kafka_records(messages_df: DataFrame) -> DataFrame:
    header_expr = (
        "named_struct('key', 'message_id', 'value', binary(string(message_id)))"
    )
    return messages_df.selectExpr("value", f"array({header_expr}) AS headers")


def _from_kafka_records(records_df: DataFrame) -> DataFrame:
    header_id_expr = "try_cast(string(get(filter(headers, header -> header.key = 'message_id'), 0).value) AS bigint)"
    return records_df.selectExpr(
        f"nvl({header_id_expr}, shiftleft(`offset`, {_PARTITION_BITS}) + `partition`) AS message_id",
        "bigint(`partition`) AS partition_no",
        "`offset` AS log_offset",
        "timestamp AS appended_at",
        "value AS payload",
    )


@dataclass(frozen=True)
class TopicFolder(Topic):
    """A topic stored as Parquet files of ``schemas.MESSAGE`` rows, for topic dumps or running without a broker.

    Each batch is published exactly once. Written messages keep their ID and have a null partition and offset.
    """

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return Folder(self.path, MESSAGE).read(spark)

    def read_stream(
        self, spark: SparkSession, options: StreamOptions, tolerate_loss: bool = False
    ) -> DataFrame:
        return Folder(self.path, MESSAGE).read_stream(spark, options, tolerate_loss)

    def write(self, df: DataFrame, batch_name: str) -> None:
        messages_df = df.selectExpr(
            "message_id",
            *_NULL_OFFSET_COLUMNS,
            "now() AS appended_at",
            "binary(value) AS payload",
        )
        Folder(self.path, MESSAGE).write(messages_df, batch_name)


@dataclass(frozen=True)
class JsonLinesTopic(Topic):
    """A topic stored as text files with one payload per line, matching console consumer output.

    Message IDs derive from the file path and line number, and timestamps from the file's modification time, so both
    are stable across replays. Files are read whole to number the lines, so each must fit in a task's memory.
    """

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return self._folder.read(spark)

    def read_stream(
        self, spark: SparkSession, options: StreamOptions, tolerate_loss: bool = False
    ) -> DataFrame:
        return self._folder.read_stream(spark, options, tolerate_loss)

    def write(self, df: DataFrame, batch_name: str) -> None:
        self._folder.write(df, batch_name)

    @property
    def _folder(self) -> Folder:
        return _LineFolder(self.path, "value string", file_format="text")


class _LineFolder(Folder):
    def _reader_options(self) -> dict[str, object]:
        return super()._reader_options() | {"wholetext": True}

    def _rows_of(self, scan_df: DataFrame) -> DataFrame:
        lines = F.split(F.regexp_replace("value", r"\r?\n\z", ""), r"\r?\n")
        lines_df = scan_df.filter("value != ''").select(
            "_metadata", F.posexplode(lines).alias("number", "line")
        )
        return lines_df.selectExpr(
            "xxhash64(_metadata.file_path, number) AS message_id",
            *_NULL_OFFSET_COLUMNS,
            "_metadata.file_modification_time AS appended_at",
            "binary(line) AS payload",
        )
