"""Document stores for z-scores, with one collection per window label."""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import dataclass, field
from functools import reduce
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.defaults import COLLECTION_PREFIX
from tickloom.ladder import LABEL_PATTERN, STANDARD_WINDOWS, WindowSet
from tickloom.plans.scratch import cached
from tickloom.schemas import DOCUMENT
from tickloom.sources.base import Sink
from tickloom.sources.folders import Folder, select_schema_columns

# Name suffix of the fallback collection for documents with an unrecognized window label.
OTHER_COLLECTION = "other"

_MONGO_FIELD_NAMES = {"score_time": "timestamp", "window_label": "window"}
_MONGO_SCHEMA = (
    "_id string, document_id bigint, timestamp string, symbol string, window string, "
    "zscore_price double, inserted_at timestamp"
)


class DocumentStore(Sink):
    """A sink for ``schemas.DOCUMENT`` rows. Writes are idempotent, so replaying a batch adds no duplicates."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all documents, with each document's collection name in the ``collection`` column."""


def with_collection(df: DataFrame, prefix: str = COLLECTION_PREFIX) -> DataFrame:
    """Add a ``collection`` column. Invalid window labels use the fallback collection, so they never reach a path."""
    label = F.col("window_label")
    suffix = F.when(label.rlike(rf"\A{LABEL_PATTERN}\z"), label).otherwise(
        OTHER_COLLECTION
    )
    return df.withColumn("collection", F.concat(F.lit(prefix), suffix))


@dataclass(frozen=True)
class DocumentFolder(DocumentStore):
    """A file-based store partitioned by collection. Each batch is written to all collections in a single pass."""

    path: str
    prefix: str = COLLECTION_PREFIX

    def read(self, spark: SparkSession) -> DataFrame:
        return self._folder.read(spark)

    def write(self, df: DataFrame, batch_name: str) -> None:
        self._folder.write(with_collection(df, self.prefix), batch_name)

    @property
    def _folder(self) -> Folder:
        return Folder(self.path, f"{DOCUMENT}, collection string", ("collection",))


@dataclass(frozen=True)
class MongoCollections(DocumentStore):
    """A MongoDB store with one collection per window plus a fallback, using MongoDB Spark Connector v10.

    Documents keep the message field names: ``timestamp``, ``symbol``, ``window`` and ``zscore_price``.
    Writes upsert on an ``_id`` derived from the document, so a replay overwrites the failed attempt's output.
    """

    uri: str = field(repr=False)
    database: str
    ladder: WindowSet = STANDARD_WINDOWS
    prefix: str = COLLECTION_PREFIX
    connector: ClassVar[str] = "mongodb"

    def read(self, spark: SparkSession) -> DataFrame:
        collection_dfs = (
            spark.read.format(self.connector)
            .schema(_MONGO_SCHEMA)
            .options(**self._options(label))
            .load()
            for label in (*self.ladder.labels, OTHER_COLLECTION)
        )
        documents_df = (
            reduce(DataFrame.unionByName, collection_dfs)
            .withColumnsRenamed(
                {
                    mongo_field: column
                    for column, mongo_field in _MONGO_FIELD_NAMES.items()
                }
            )
            .withColumn("document_id", F.coalesce("document_id", F.xxhash64("_id")))
        )
        return with_collection(
            select_schema_columns(documents_df, DOCUMENT), self.prefix
        )

    def write(self, df: DataFrame, batch_name: str) -> None:
        upsert_key = F.concat_ws(
            "/", "score_time", "symbol", F.col("document_id").cast("string")
        )
        documents_df = (
            select_schema_columns(df, DOCUMENT)
            .withColumn("_id", upsert_key)
            .withColumnsRenamed(_MONGO_FIELD_NAMES)
        )
        target_label = F.when(
            self.ladder.has(F.col("window")), F.col("window")
        ).otherwise(OTHER_COLLECTION)
        with cached(documents_df):
            for label in (*self.ladder.labels, OTHER_COLLECTION):
                writer = (
                    documents_df.filter(target_label == label)
                    .write.format(self.connector)
                    .mode("append")
                )
                writer.options(
                    **self._options(label), operationType="replace", upsertDocument=True
                ).save()

    def _options(self, label: str) -> dict[str, str]:
        return {
            "connection.uri": self.uri,
            "database": self.database,
            "collection": self.prefix + label,
        }
