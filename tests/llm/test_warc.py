"""Tests for reading and writing WARC files. All URLs and corrupt archives in this file are synthetic."""

from __future__ import annotations

import gzip
import io
from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import datasource as api

from tests.llm.corpus import collect_row_counts, make_df, plan_of
from tickloom.llm.warc import WarcSource, archive_pages, read_warc, records
from tickloom.llm.warc.source import WarcReader, WarcWriter

BLOCKS = [
    b"",
    b"WARC/1.1\r\nContent-Length: 9\r\n\r\n",
    Random(23).randbytes(200_000),
    b"last",
]
RECORDS = [
    records.encode_record(
        {"WARC-Type": record_type, "WARC-Target-URI": f"http://example.org/{i}"}, block
    )
    for i, (record_type, block) in enumerate(
        zip(["request", "resource", "metadata", "resource"], BLOCKS)
    )
]
ARCHIVE_ENCODINGS = {
    "plain": b"".join(RECORDS),
    "sized members": b"".join(records.gzip_member(record, 1) for record in RECORDS),
    "ordinary members": b"".join(map(gzip.compress, RECORDS)),
    "one member": gzip.compress(b"".join(RECORDS)),
    "mixed members": records.gzip_member(RECORDS[0], 1)
    + b"".join(map(gzip.compress, RECORDS[1:])),
}


class CountingFile(io.BytesIO):
    bytes_read = 0

    def read(self, size: int = -1) -> bytes:
        data = super().read(size)
        self.bytes_read += len(data)
        return data


def read_without_spark(path, columns, predicates=(), **options) -> list[tuple]:
    reader = WarcReader(columns, {"path": str(path), **options})
    assert not reader.pushFilters(list(predicates))
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


def pages_of(spark, rows):
    return make_df(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


@pytest.mark.parametrize("packing", ARCHIVE_ENCODINGS)
@pytest.mark.parametrize("wanted", [(0, 1, 2, 3), (1, 3), ()])
def test_reads_any_subset_of_blocks(packing, wanted):
    indexed_records = enumerate(
        records.scan_records(io.BytesIO(ARCHIVE_ENCODINGS[packing]))
    )
    assert [record.read_block() for i, record in indexed_records if i in wanted] == [
        BLOCKS[i] for i in wanted
    ]


def test_sized_members_are_valid_gzip_and_scan_skips_their_blocks():
    assert (
        gzip.decompress(ARCHIVE_ENCODINGS["sized members"])
        == ARCHIVE_ENCODINGS["plain"]
    )
    file = CountingFile(ARCHIVE_ENCODINGS["sized members"])
    assert len(list(records.scan_records(file))) == 4 and file.bytes_read < 2000


@pytest.mark.parametrize("packing", ["plain", "sized members", "ordinary members"])
def test_truncated_file_raises_unless_skip_damage_is_set(tmp_path, packing):
    (tmp_path / "cut.warc").write_bytes(ARCHIVE_ENCODINGS[packing][:100_000])
    with pytest.raises(records.CorruptArchiveError, match="cut.warc"):
        read_without_spark(tmp_path, ["record_type"])
    assert read_without_spark(tmp_path, ["payload"], skipDamage="true") == [
        (block,) for block in BLOCKS[:2]
    ]


def test_digest_mismatch_raises_only_when_verification_is_enabled(tmp_path):
    (tmp_path / "a.warc").write_bytes(
        records.encode_record(
            {"WARC-Payload-Digest": records.compute_digest(b"a")}, b"b"
        )
    )
    assert read_without_spark(tmp_path / "a.warc", ["payload"]) == [(b"b",)]
    with pytest.raises(records.CorruptArchiveError, match="digest"):
        read_without_spark(tmp_path, ["payload"], verifyDigests="true")


@pytest.mark.parametrize(
    ("predicate", "count"),
    [
        (api.EqualTo(("record_type",), "resource"), 2),
        (api.Not(api.In(("record_type",), ("request", "metadata"))), 2),
        (api.Not(api.In(("record_type",), ("request", None))), 0),
        (api.StringEndsWith(("target_uri",), "/3"), 1),
        (api.GreaterThan(("content_length",), 4), 2),
        (api.IsNull(("refers_to",)), 4),
        (api.Not(api.EqualTo(("refers_to",), "x")), 0),
    ],
)
def test_predicate_pushdown_on_header_columns(tmp_path, predicate, count):
    (tmp_path / "a.warc").write_bytes(ARCHIVE_ENCODINGS["plain"])
    columns = ["record_type", "target_uri", "content_length", "refers_to"]
    assert len(read_without_spark(tmp_path, columns, [predicate])) == count


def test_packs_files_into_balanced_partitions(tmp_path):
    for name, size in {
        "a.warc": 90,
        "b.warc.gz": 50,
        "c.warc": 40,
        "_d.warc": 9,
        "e.txt": 9,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    partitions = WarcReader(
        [], {"path": f"file:{tmp_path}", "partitionBytes": "100"}
    ).partitions()
    file_names = sorted(
        [path.rpartition("/")[2] for path in partition.value]
        for partition in partitions
    )
    assert file_names == [["a.warc"], ["b.warc.gz", "c.warc"]]


def test_uncommitted_task_output_is_not_visible(tmp_path):
    writer = WarcWriter({"path": str(tmp_path), "fileBytes": "1"})
    _, retry_message = (
        writer.write(iter([pa.record_batch({"record_id": ["a", "b"]})]))
        for _ in range(2)
    )
    assert read_without_spark(tmp_path, ["record_id"]) == []
    writer.commit([retry_message])
    assert (
        sorted(read_without_spark(tmp_path, ["record_id"])) == [("a",), ("b",)]
        and len(retry_message.names) == 2
    )
    with pytest.raises(ValueError, match="append"):
        WarcSource({}).writer(None, overwrite=True)


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path):
    shared_payload = "é\r\n\r\nshared"
    long_payload = "long " * 1_000_000
    response_pages = [
        (3, "http://example.org/é", shared_payload),
        (4, None, None),
        (5, "u", ""),
        (6, "u", long_payload),
        *[(7, "u", "ab")] * 2,
    ]
    revisit_pages = [
        (None, "u", shared_payload),
        (9, "u\r\nInjected: header", shared_payload),
    ]
    archive_pages(
        pages_of(spark, revisit_pages + response_pages),
        str(tmp_path),
        least_shared_bytes=1,
    )

    schema = "record_type string, record_id string, refers_to string, page_id string, target_uri string, payload binary"
    archive_df = read_warc(spark, str(tmp_path), schema, verifyDigests=True)
    responses_df = read_warc(
        spark,
        str(tmp_path),
        schema,
        where="record_type = 'response' AND length(payload) >= 0",
    )
    (residual_filter,) = (
        line for line in plan_of(responses_df).splitlines() if " Filter " in line
    )
    assert "payload" in residual_filter and "record_type" not in residual_filter
    actual = collect_row_counts(
        responses_df, "bigint(page_id)", "target_uri", "string(payload)", "record_id"
    )
    assert Counter(row[:3] for row in actual.elements()) == Counter(
        (*page[:2], page[2] or "") for page in response_pages
    )

    (original_record_id,) = (row[3] for row in actual if row[0] == 3)
    assert collect_row_counts(
        archive_df.filter("record_type = 'revisit'"),
        "page_id",
        "target_uri",
        "refers_to",
        "payload",
    ) == {
        (None, "u", original_record_id, b""): 1,
        ("9", "u%0D%0AInjected: header", original_record_id, b""): 1,
    }
    assert archive_df.count() == read_warc(spark, str(tmp_path)).count() == 8
    assert (
        archive_df.filter("record_type = 'revisit'")
        .union(archive_df.filter("page_id = '3'"))
        .count()
        == 3
    )


def test_empty_table(spark, tmp_path):
    archive_pages(pages_of(spark, []), str(tmp_path / "archive"))
    assert read_warc(spark, str(tmp_path / "archive")).isEmpty()
