"""Encode and parse WARC records, uncompressed or as one gzip member each. Content blocks are read lazily."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

# Gzip header whose "sl" extra field holds the member's compressed and uncompressed sizes, so readers can skip it.
_MEMBER_MAGIC = b"\x1f\x8b\x08\x04"
_SKIP_FIELD = b"\x0c\x00sl\x08\x00"
_MEMBER_HEADER = "<4s6x6sII"
_MEMBER_HEADER_BYTES = struct.calcsize(_MEMBER_HEADER)

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_HEADER_CHUNK_BYTES = 512
_MAX_HEADER_BYTES = 1 << 20
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")


class CorruptArchiveError(ValueError):
    """Raised when the input is corrupt or is not a WARC file."""


class Record(NamedTuple):
    """A WARC record with lowercase header names. Call ``read_block`` at most once, before reading the next record."""

    headers: dict[str, str]
    read_block: Callable[[], bytes]


def compute_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, adding ``Content-Length`` and percent-encoding control characters in header values."""
    lines = ["WARC/1.1"]
    for name, value in headers.items():
        lines.append(
            f"{name}: {value if value.isprintable() else _CONTROL_CHARS.sub(_percent_encode, value)}"
        )
    lines += [f"Content-Length: {len(block)}", "", ""]
    return b"".join(["\r\n".join(lines).encode(), block, b"\r\n\r\n"])


def gzip_member(record: bytes, level: int) -> bytes:
    body = zlib.compress(record, level, -zlib.MAX_WBITS) + struct.pack(
        "<II", zlib.crc32(record), len(record)
    )
    return (
        struct.pack(
            _MEMBER_HEADER,
            _MEMBER_MAGIC,
            _SKIP_FIELD,
            _MEMBER_HEADER_BYTES + len(body),
            len(record),
        )
        + body
    )


def scan_records(file: BinaryIO) -> Iterator[Record]:
    """Yield the records of a seekable file.

    Unread blocks are skipped by seeking in uncompressed files and in gzip members that declare their size.
    Other gzip members must be decompressed to find their end, but their unread blocks are never materialized.
    """
    offset = 0
    while len(prefix := file.read(_MEMBER_HEADER_BYTES)) == _MEMBER_HEADER_BYTES:
        magic, extra_field, member_size, _ = struct.unpack(_MEMBER_HEADER, prefix)
        if (magic, extra_field) != (_MEMBER_MAGIC, _SKIP_FIELD) or member_size <= len(
            prefix
        ):
            break
        yield _read_sized_member(file, prefix, member_size)
        offset += member_size
        file.seek(offset - 1)
        _require_length(1, file.read(1))
    file.seek(offset)
    yield from _scan_stream(
        gzip.GzipFile(fileobj=file) if prefix[:2] == _MEMBER_MAGIC[:2] else file
    )


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its head (including the trailing blank line) and its raw payload."""
    separator = _BLANK_LINE.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def _read_sized_member(file: BinaryIO, gzip_header: bytes, member_size: int) -> Record:
    decompressor, remaining = zlib.decompressobj(_GZIP_WBITS), member_size - len(
        gzip_header
    )
    buffer = decompressor.decompress(gzip_header)
    while (end := buffer.find(b"\r\n\r\n")) < 0:
        if (
            not (chunk := file.read(min(_HEADER_CHUNK_BYTES, remaining)))
            or len(buffer) > _MAX_HEADER_BYTES
        ):
            raise CorruptArchiveError("a record's headers do not end")
        buffer, remaining = buffer + decompressor.decompress(chunk), remaining - len(
            chunk
        )
    headers = _parse_headers(buffer[:end])

    def read_block() -> bytes:
        body = buffer[end + 4 :] + decompressor.decompress(file.read(remaining))
        length = int(headers["content-length"])
        return _require_length(length, body[:length])

    return Record(headers, read_block)


def _scan_stream(stream: BinaryIO) -> Iterator[Record]:
    raw_headers = b""
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line.strip():
            raw_headers += line
            if len(raw_headers) > _MAX_HEADER_BYTES:
                break
        elif raw_headers:
            headers = _parse_headers(raw_headers.rstrip())
            raw_headers = b""
            length = int(headers["content-length"])
            block_end = stream.tell() + length
            yield Record(
                headers,
                lambda length=length: _require_length(length, stream.read(length)),
            )
            if remaining := block_end - stream.tell():
                stream.seek(remaining - 1, io.SEEK_CUR)
                _require_length(1, stream.read(1))
    if raw_headers:
        raise CorruptArchiveError("a record's headers do not end")


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse WARC headers, unfolding continuation lines and keeping the last value of any duplicate header."""
    version, *lines = raw_headers.decode(errors="replace").split("\n")
    headers, name = {}, None
    for line in lines:
        if name and line.startswith((" ", "\t")):
            headers[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip()
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise CorruptArchiveError(f"not a record with a length: {version[:40]!r}")
    return headers


def _require_length(length: int, data: bytes) -> bytes:
    if len(data) != length:
        raise CorruptArchiveError("the file ends inside a record")
    return data


def _percent_encode(match: re.Match) -> str:
    return f"%{ord(match[0]):02X}"
