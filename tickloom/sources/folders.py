"""Append-only file sources and sinks."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tickloom.options import StreamOptions
from tickloom.sources.base import Sink
from tickloom.sources.files import Location, publish, publish_partitions

_FILE_PATH_COLUMN = "_metadata.file_path"
# By default, Spark ignores files more than a week older than the latest one, which can drop moved or copied files.
_UNLIMITED_FILE_AGE = "100000d"
# Spark's default minimum split size for file scans.
_MIN_SPLIT_BYTES = 4 << 20


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read the Parquet file or folder ``<name>.parquet`` in ``data_dir``."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{data_dir}/{name}.parquet")


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that Catalyst recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(F.inline(F.array().cast(f"array<struct<{schema}>>")))
        .limit(0)
    )


def select_schema_columns(df: DataFrame, schema: str) -> DataFrame:
    return df.select(*StructType.fromDDL(schema).names)


@dataclass(frozen=True)
class Folder(Sink):
    """An optionally partitioned file dataset with a declared ``schema``. Batch writes are idempotent.

    A folder is written either by a single stream through Spark's file sink (``stream_writer``),
    or by any number of jobs in named batches (``write``), but not both.
    """

    path: str
    schema: str
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"

    def write(self, df: DataFrame, batch_name: str) -> None:
        if Location(df.sparkSession, f"{self.path}/_spark_metadata").exists():
            raise ValueError(
                f"{self.path} belongs to a streaming file sink; its readers would not see this batch"
            )
        batch_df = select_schema_columns(df, self.schema).withColumn(
            "batch", F.lit(batch_name)
        )
        publish_partitions(
            batch_df, self.path, [*self.partition_by, "batch"], self.file_format
        )

    def stream_writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = select_schema_columns(stream_df, self.schema).writeStream.format(
            self.file_format
        )
        return writer.partitionBy(*self.partition_by).option("path", self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        if not Location(spark, self.path).exists():
            return empty_dataframe(spark, self.schema)
        return self._rows_of(self._files(spark))

    def read_stream(
        self, spark: SparkSession, options: StreamOptions, tolerate_loss: bool = False
    ) -> DataFrame:
        """Read the folder as a stream. With ``tolerate_loss``, ignore files deleted before they are read."""
        if options.first_offsets not in ("earliest", "latest"):
            raise ValueError(
                f"a folder is read from earliest or latest, not from {options.first_offsets}"
            )
        reader = spark.readStream.format(self.file_format).schema(self.schema)
        reader = reader.options(
            ignoreMissingFiles=tolerate_loss,
            maxFileAge=_UNLIMITED_FILE_AGE,
            **self._reader_options(),
        )
        if options.batch_limit:
            reader = reader.option("maxFilesPerTrigger", options.batch_limit)
        stream_df = reader.load(self._stream_path(spark))
        if options.first_offsets == "latest":
            initial_files_df = self._files_at_first_start(spark, options.checkpoint)
            stream_df = stream_df.select("*", "_metadata").join(
                initial_files_df,
                F.col(_FILE_PATH_COLUMN) == F.col("past_file"),
                "left_anti",
            )
        stream_df = self._rows_of(stream_df)
        return self._on_all_cores(stream_df) if options.drain else stream_df

    def _reader_options(self) -> dict[str, object]:
        return {"recursiveFileLookup": not self.partition_by}

    def _rows_of(self, scan_df: DataFrame) -> DataFrame:
        return select_schema_columns(scan_df, self.schema)

    def _on_all_cores(self, backlog_df: DataFrame) -> DataFrame:
        """Repartition a backlog whose scan would leave most cores idle. The shuffle is far cheaper than decoding."""
        spark = backlog_df.sparkSession
        parallelism = spark.sparkContext.defaultParallelism
        if Location(spark, self.path).size() / _MIN_SPLIT_BYTES >= parallelism / 3:
            return backlog_df
        return backlog_df.repartition(parallelism, backlog_df.columns[0])

    def _files(self, spark: SparkSession) -> DataFrame:
        return spark.read.load(
            self.path, self.file_format, self.schema, **self._reader_options()
        )

    def _stream_path(self, spark: SparkSession) -> str:
        location = Location(spark, self.path)
        if location.is_file():
            # The file stream source requires a folder or a glob, so wrap a single file name in a glob.
            parent, slash, name = self.path.rpartition("/")
            return f"{parent}{slash}{{{name}}}"
        # The reader may start before the first writer.
        location.make_folder()
        return self.path

    def _files_at_first_start(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Return the files present at first start. The list is checkpointed so a restart does not skip newer files."""
        root = f"{checkpoint}/past-files"
        name = uuid.uuid5(uuid.NAMESPACE_URL, self.path).hex
        publish(
            self._files(spark)
            .select(F.col(_FILE_PATH_COLUMN).alias("past_file"))
            .distinct(),
            root,
            name,
        )
        return spark.read.schema("past_file string").parquet(f"{root}/{name}")
