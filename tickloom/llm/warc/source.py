"""The ``warc`` data source for ``spark.read`` and ``DataFrame.write``.

Each row is one WARC record. ``payload`` holds its content, with the head of an HTTP message split into ``http_head``.
``file`` is the source path. All other columns map to headers: standard headers use the names in ``HEADERS``, and
other headers use their own name with ``-`` replaced by ``_``.

Header predicates are evaluated before a record's content block is read. Blocks are skipped if the schema has neither
``payload`` nor ``http_head``. Paths are opened through Arrow, so they may be local, ``hdfs://``, ``s3://`` or ``gs://``.

Read options:
    partitionBytes: Target partition size when combining small files. Defaults to 128 MB.
    minPartitions: Minimum number of partitions, capped at the number of files.
    verifyDigests: Whether to verify each payload against its record's SHA-1 digest. Defaults to false.
    skipDamage: Whether to keep the records read so far and skip the rest of a corrupt file instead of failing.
        Defaults to false.

Write options:
    fileBytes: Size at which a task rolls over to a new file. Defaults to 1 GB.
    gzipLevel: Compression level from 1 (the default) to 9, or 0 for uncompressed files.
"""

from __future__ import annotations

import heapq
import io
import math
import operator
import os
import posixpath
import re
import uuid
import zlib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from gzip import BadGzipFile

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql.types import StructType

from tickloom.llm.warc import records
from tickloom.plans.scratch import evaluate_once

# Maps column names to standard WARC header names.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
_HEADER_COLUMNS = ", ".join(f"{name} string" for name in HEADERS)
SCHEMA = f"{_HEADER_COLUMNS}, content_length long, http_head binary, payload binary, file string"
_NON_STRING_TYPES = {
    "content_length": pa.int64(),
    "http_head": pa.binary(),
    "payload": pa.binary(),
}
_REQUIRED_COLUMNS = ("record_type", "record_id", "date")

_COMPARISONS: dict[type, Callable] = {
    api.EqualTo: operator.eq,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
    api.In: lambda value, choices: value in choices
    or (None if None in choices else False),
}

_BATCH_ROWS, _BATCH_BYTES = 4096, 4 << 20
_BUFFER_BYTES = 1 << 16


def register_warc(spark: SparkSession) -> None:
    """Register the ``warc`` format with the session and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession,
    path: str,
    schema: str = SCHEMA,
    where: Column | str = "true",
    **options: object,
) -> DataFrame:
    """Read a WARC file, or all ``.warc`` and ``.warc.gz`` files under a directory. Missing headers are null.

    ``where`` is pushed down, but filters applied to the result are not. In Spark 4.1, all scans of a loaded Python
    data source share the most recently pushed predicates, so a DataFrame loaded directly with ``spark.read`` must
    not be reused with different filters. The DataFrame returned here is safe to reuse.
    """
    register_warc(spark)
    reader = spark.read.format(WarcSource.name()).option(
        "minPartitions", 2 * spark.sparkContext.defaultParallelism
    )
    filtered = reader.options(**options).load(path, schema=schema).filter(where)
    return evaluate_once(filtered, *filtered.columns)


class WarcSource(api.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema.names, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are only ever added to; write with mode 'append'"
            )
        if missing := set(_REQUIRED_COLUMNS).difference(schema.names):
            raise ValueError(f"a record needs the columns {sorted(missing)}")
        return WarcWriter(self.options)


class WarcReader(api.DataSourceReader):
    def __init__(self, columns: list[str], options: Mapping[str, str]):
        self._columns = columns
        self._options = options
        self._predicates: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> list[api.Filter]:
        self._predicates = [
            predicate for predicate in filters if _is_header_filter(predicate)
        ]
        return [predicate for predicate in filters if not _is_header_filter(predicate)]

    def partitions(self) -> list[api.InputPartition]:
        """Assign each file, largest first, to the currently smallest partition.

        Files are not splittable because record boundaries cannot be found from an arbitrary offset.
        """
        files = sorted(
            _list_archives(self._options["path"]),
            key=lambda file: (-file.size, file.path),
        )
        by_size = math.ceil(
            sum(file.size for file in files)
            / int(self._options.get("partitionBytes", 128 << 20))
        )
        num_partitions = min(
            len(files), max(by_size, int(self._options.get("minPartitions", 1)))
        )
        partition_heap = [
            (0, partition_id, []) for partition_id in range(max(num_partitions, 1))
        ]
        for file in files:
            size, partition_id, paths = partition_heap[0]
            paths.append(file.path)
            heapq.heapreplace(partition_heap, (size + file.size, partition_id, paths))
        return [api.InputPartition(paths) for _, _, paths in partition_heap]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        arrow_schema = pa.schema(
            (name, _NON_STRING_TYPES.get(name, pa.string())) for name in self._columns
        )
        rows, batch_bytes = [], 0
        for row in (row for path in partition.value for row in self._rows(path)):
            rows.append(row)
            batch_bytes += len(row.get("payload", b""))
            if len(rows) == _BATCH_ROWS or batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    def _rows(self, path: str) -> Iterator[dict]:
        header_names = {
            column: _header_name(column).lower() for column in self._columns
        }
        needs_block = not {"http_head", "payload"}.isdisjoint(header_names)
        verify = self._is_on("verifyDigests")
        filesystem, _ = _resolve_path(self._options["path"])
        try:
            with io.BufferedReader(
                filesystem.open_input_file(path), _BUFFER_BYTES
            ) as file:
                for headers, read_block in records.scan_records(file):
                    row = {
                        column: headers[name]
                        for column, name in header_names.items()
                        if name in headers
                    }
                    row.update(content_length=int(headers["content-length"]), file=path)
                    if all(
                        _evaluate_filter(predicate, row)
                        for predicate in self._predicates
                    ):
                        if needs_block:
                            row["http_head"], row["payload"] = _extract_content(
                                headers, read_block(), verify
                            )
                        yield row
        except (
            records.CorruptArchiveError,
            BadGzipFile,
            EOFError,
            zlib.error,
        ) as error:
            if not self._is_on("skipDamage"):
                raise records.CorruptArchiveError(f"{path}: {error}") from error

    def _is_on(self, option: str) -> bool:
        return self._options.get(option, "false").lower() == "true"


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    names: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Stages output in hidden files, then renames the files of one successful attempt per task on commit."""

    def __init__(self, options: Mapping[str, str]):
        self._path = (
            options["path"]
            if ":" in options["path"]
            else os.path.abspath(options["path"])
        )
        self._file_bytes = int(options.get("fileBytes", 1 << 30))
        self._level = int(options.get("gzipLevel", 1))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, root = _resolve_path(self._path)
        filesystem.create_dir(root)
        members = (self._encode(row) for batch in iterator for row in _rows_of(batch))
        names = []
        for first_member in members:
            names.append(f"{uuid.uuid4().hex}.warc{'.gz' if self._level else ''}")
            with filesystem.open_output_stream(
                f"{root}/_{names[-1]}", compression=None, buffer_size=1 << 20
            ) as file:
                bytes_written = file.write(first_member)
                while bytes_written < self._file_bytes and (
                    member := next(members, None)
                ):
                    bytes_written += file.write(member)
        return _WarcCommitMessage(names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, root = _resolve_path(self._path)
        filesystem.create_dir(root)
        for name in (name for message in messages for name in message.names):
            filesystem.move(f"{root}/_{name}", f"{root}/{name}")

    def _encode(self, row: dict) -> bytes:
        block = (row.pop("Http-Head", None) or b"") + (row.pop("Payload", None) or b"")
        record = records.encode_record(
            {name: str(value) for name, value in row.items() if value is not None},
            block,
        )
        return records.gzip_member(record, self._level) if self._level else record


def _rows_of(batch: pa.RecordBatch) -> Iterator[dict]:
    """Yield rows as dicts keyed by header name, dropping the source metadata columns."""
    batch = batch.drop_columns(
        [name for name in batch.schema.names if name in ("content_length", "file")]
    )
    header_names = [_header_name(name) for name in batch.schema.names]
    for offset in range(0, batch.num_rows, 256):
        columns = (column.to_pylist() for column in batch.slice(offset, 256).columns)
        yield from (dict(zip(header_names, values)) for values in zip(*columns))


def _header_name(column: str) -> str:
    return HEADERS.get(column) or column.replace("_", "-").title()


def _extract_content(
    headers: Mapping[str, str], block: bytes, verify: bool
) -> tuple[bytes | None, bytes]:
    is_http = headers.get("content-type", "").startswith("application/http")
    http_head, payload = records.split_http(block) if is_http else (None, block)
    expected_digest = (
        headers.get("warc-payload-digest", "")
        if headers.get("warc-type") != "revisit"
        else ""
    )
    if (
        verify
        and expected_digest.startswith("sha1:")
        and expected_digest != records.compute_digest(payload)
    ):
        raise records.CorruptArchiveError(
            f"the payload of {headers.get('warc-record-id')} does not match its digest"
        )
    return http_head, payload


def _is_header_filter(predicate: api.Filter) -> bool:
    if isinstance(predicate, api.Not):
        return _is_header_filter(predicate.child)
    is_supported = type(predicate) in (*_COMPARISONS, api.IsNull, api.IsNotNull)
    return is_supported and predicate.attribute[0] not in ("http_head", "payload")


def _evaluate_filter(predicate: api.Filter, row: Mapping[str, object]) -> bool | None:
    """Evaluate the predicate using SQL three-valued logic, where a comparison with null returns None."""
    if type(predicate) is api.Not:
        return (
            None
            if (child_result := _evaluate_filter(predicate.child, row)) is None
            else not child_result
        )
    value = row.get(predicate.attribute[0])
    if compare := _COMPARISONS.get(type(predicate)):
        return None if value is None else compare(value, predicate.value)
    return (value is None) == (type(predicate) is api.IsNull)


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), os.path.abspath(re.sub("^file:/*", "/", path))
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))


def _list_archives(path: str) -> Iterator[fs.FileInfo]:
    filesystem, root = _resolve_path(path)
    if (root_info := filesystem.get_file_info(root)).is_file:
        yield root_info
        return
    for file in filesystem.get_file_info(fs.FileSelector(root, recursive=True)):
        is_hidden = any(
            name.startswith(("_", "."))
            for name in posixpath.relpath(file.path, root).split("/")
        )
        if file.is_file and file.path.endswith((".warc", ".warc.gz")) and not is_hidden:
            yield file
