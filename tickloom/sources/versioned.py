"""A versioned Parquet table that supports overwrites and upserts using immutable data files."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans.latest import latest_rows
from tickloom.sources.base import Sink
from tickloom.sources.files import (
    METADATA_FILE,
    Location,
    partition_folder_name,
    publish,
)
from tickloom.sources.folders import select_schema_columns, empty_dataframe

MergeFunction = Callable[[DataFrame], DataFrame]

# Upserts start at level 0 and each compaction adds one. Compaction never reaches this level.
_SNAPSHOT_LEVEL = 99


def last_write_wins(*keys: str) -> MergeFunction:
    return lambda df: latest_rows(df, keys, ["version"])


class _Manifest(NamedTuple):
    """Metadata stored with a version: the batch that wrote it, and the number and level of each live version."""

    number: int = -1
    batch: str | None = None
    live: Sequence[tuple[int, int]] = ()


@dataclass(frozen=True)
class VersionedTable(Sink):
    """A single-writer, merge-on-read table stored as numbered version folders, each with one row per key.

    Reads apply ``merge``, which receives the live rows with an increasing ``version`` and returns one row per key.
    An upsert therefore writes only its own rows, and commits atomically. Every ``fold_every`` versions at one level
    are compacted into a single version at the next. This limits the number of folders to read and keeps write
    amplification logarithmic. Reads and writes avoid listing the table, so they do not slow down as history grows.
    """

    path: str
    schema: str
    merge: MergeFunction
    partition_by: tuple[str, ...] = ()
    fold_every: int = 16

    def write(self, df: DataFrame, batch_name: str) -> None:
        """Upsert ``df`` (one row per key), unless this batch is already committed."""
        manifest, level = self._add_once(df, 0, batch_name), 0
        while (
            len(
                to_compact := [
                    version for version, tier in manifest.live if tier <= level
                ]
            )
            >= self.fold_every
        ):
            level += 1
            manifest = self._add(
                self._merged(df.sparkSession, to_compact),
                level,
                manifest.batch,
                manifest,
            )

    def replace(self, df: DataFrame, batch_name: str) -> None:
        """Overwrite the table with ``df`` (one row per key), unless this batch is already committed."""
        self._add_once(df, _SNAPSHOT_LEVEL, batch_name)

    def has(self, spark: SparkSession, batch_name: str) -> bool:
        return (
            self._newest(spark).batch == batch_name
            or self._receipt(spark, batch_name).exists()
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._merged(spark, [version for version, _ in self._newest(spark).live])

    def superseded(self, spark: SparkSession) -> list[str]:
        """Return the paths of unreferenced version folders, which a retention policy can delete."""
        names = Location(spark, self.path).names("version=")
        live_folders = {_folder(version) for version, _ in self._newest(spark).live}
        return [f"{self.path}/{name}" for name in names if name not in live_folders]

    def _newest(self, spark: SparkSession) -> _Manifest:
        """Load the latest manifest, starting from a version hint that may be stale or empty after a crash."""
        root = Location(spark, self.path)
        if (version := (root / "_newest").read_note()) is None:
            version = max(
                (int(name.partition("=")[2]) for name in root.names("version=")),
                default=-1,
            )
        while (root / _folder(version + 1)).exists():
            version += 1
        return (
            _Manifest(*(root / f"{_folder(version)}/{METADATA_FILE}").read_note())
            if version >= 0
            else _Manifest()
        )

    def _receipt(self, spark: SparkSession, batch_name: str) -> Location:
        """Locate a batch's commit marker. The latest batch may lack one, since its manifest records the commit."""
        return Location(
            spark, f"{self.path}/_receipts/{partition_folder_name('batch', batch_name)}"
        )

    def _merged(self, spark: SparkSession, versions: list[int]) -> DataFrame:
        if not versions:
            return empty_dataframe(spark, self.schema)
        reader = spark.read.schema(f"{self.schema}, version string").option(
            "basePath", self.path
        )
        df = reader.parquet(
            *(f"{self.path}/{_folder(version)}" for version in versions)
        )
        return select_schema_columns(
            df if len(versions) == 1 else self.merge(df), self.schema
        )

    def _add_once(self, df: DataFrame, level: int, batch_name: str) -> _Manifest:
        spark = df.sparkSession
        latest_manifest = self._newest(spark)
        if latest_manifest.batch is not None:
            self._receipt(spark, latest_manifest.batch).make_folder()
        if not self._receipt(spark, batch_name).exists():
            return self._add(df, level, batch_name, latest_manifest)
        # A stateful stream commits its state only if the rows are consumed.
        df.write.format("noop").mode("append").save()
        return latest_manifest

    def _add(
        self, df: DataFrame, level: int, batch_name: str, latest_manifest: _Manifest
    ) -> _Manifest:
        retained = (
            []
            if level == _SNAPSHOT_LEVEL
            else [entry for entry in latest_manifest.live if entry[1] >= level]
        )
        manifest = _Manifest(
            latest_manifest.number + 1,
            batch_name,
            [*retained, (latest_manifest.number + 1, level)],
        )
        publish(
            select_schema_columns(df, self.schema),
            self.path,
            _folder(manifest.number),
            self.partition_by,
            manifest,
        )
        Location(df.sparkSession, f"{self.path}/_newest").write_note(manifest.number)
        return manifest


def _folder(version: int) -> str:
    return f"version={version:010d}"
