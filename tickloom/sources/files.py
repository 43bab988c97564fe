"""File system helpers for publishing a batch of files atomically and at most once.

Like Spark's streaming checkpoints, these rely on atomic renames.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

METADATA_FILE = "_note.json"


class Location:
    """A path on any Hadoop-compatible file system available to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._spark = spark
        self.handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self.files = self.handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self.files.exists(self.handle)

    def is_file(self) -> bool:
        return self.files.isFile(self.handle)

    def is_mounted(self) -> bool:
        """Return whether the path is on a local or mounted file system rather than behind a storage client."""
        return self.files.getUri().getScheme() == "file"

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self.files.getContentSummary(self.handle).getLength()

    def make_folder(self) -> None:
        self.files.mkdirs(self.handle)

    def names(self, prefix: str) -> list[str]:
        """Return the sorted entry names starting with ``prefix``, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self.files.listStatus(self.handle)
        )
        return sorted(name for name in names if name.startswith(prefix))

    def read_note(self) -> object | None:
        """Return the JSON value saved by ``write_note``, or ``None`` if the file is missing or empty."""
        if not self.exists():
            return None
        with closing(self.files.open(self.handle)) as stream:
            return json.loads(stream.readAllBytes() or "null")

    def write_note(self, note: object) -> None:
        """Save a small JSON value in a single write. An interrupted write reads back as ``None``."""
        with closing(self.files.create(self.handle, True)) as stream:
            stream.write(json.dumps(note).encode())

    def move_to(self, target: Location) -> None:
        self.files.mkdirs(target.handle.getParent())
        if not self.files.rename(self.handle, target.handle):
            raise OSError(f"could not move {self.path} to {target.path}")


class ManagedFolder:
    """A folder containing only the rows it was created with. No other kind of folder is ever deleted."""

    def __init__(
        self, rows: DataFrame, root: str, partition_by: Sequence[str], file_format: str
    ):
        """Write the rows to a new staging folder under ``root`` that readers ignore."""
        self.location = Location(
            rows.sparkSession, f"{root}/_staging/{uuid.uuid4().hex}"
        )
        rows.write.format(file_format).partitionBy(*partition_by).save(
            self.location.path
        )

    def move_to(self, target: Location) -> None:
        self.location.move_to(target)
        self.location = target

    def discard(self) -> None:
        self.location.files.delete(self.location.handle, True)


def partition_folder_name(column: str, value: str) -> str:
    return f"{column}={quote(value, safe='')}"


def publish(
    rows: DataFrame,
    root: str,
    target: str,
    partition_by: Sequence[str] = (),
    note: object | None = None,
) -> ManagedFolder | None:
    """Atomically write the rows as Parquet to ``root/target``. If it exists, skip the write and return ``None``.

    If given, ``note`` is committed together with the data, as ``METADATA_FILE`` in the same folder.
    """
    destination = Location(rows.sparkSession, f"{root}/{target}")
    if destination.exists():
        return None
    staged_folder = ManagedFolder(rows, root, partition_by, "parquet")
    if note is not None:
        (staged_folder.location / METADATA_FILE).write_note(note)
    staged_folder.move_to(destination)
    return staged_folder


def publish_partitions(
    rows: DataFrame, root: str, partition_by: Sequence[str], file_format: str
) -> None:
    """Write the rows to partitions under ``root``, skipping partitions that already exist.

    Retrying with the same rows completes an interrupted write.
    """
    staged_folder = ManagedFolder(rows, root, partition_by, file_format)
    for partition in list(_list_partitions(staged_folder.location, partition_by)):
        destination = Location(rows.sparkSession, f"{root}/{partition}")
        if not destination.exists():
            (staged_folder.location / partition).move_to(destination)
    staged_folder.discard()


def _list_partitions(folder: Location, columns: Sequence[str]) -> Iterator[str]:
    for name in folder.names(f"{columns[0]}="):
        if len(columns) == 1:
            yield name
        else:
            yield from (
                f"{name}/{subpath}"
                for subpath in _list_partitions(folder / name, columns[1:])
            )
