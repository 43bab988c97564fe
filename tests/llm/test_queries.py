"""Test the built-in corpus queries against reference implementations on the sample tables."""

from __future__ import annotations

import base64
import hashlib
import html
import math
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import collect_row_counts
from tests.llm.test_repeats import brute_force_remove_repeats
from tickloom.llm import queries
from tickloom.llm.__main__ import main
from tickloom.llm.tokens import get_tokenizer_path
from tickloom.queries import duckdb_sql


@pytest.fixture(scope="module")
def tables(data_root) -> Path:
    return data_root / "sf0.01"


def read_parquet_rows(data_dir: Path, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(data_dir / f"{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def docs(tables) -> list[tuple[int, str]]:
    return read_parquet_rows(tables, "documents", "doc_id", "text")


@pytest.mark.parametrize(
    "query", [queries.nearest_vectors, queries.near_duplicate_classes]
)
def test_query_matches_reference_sql(spark, tables, query):
    assert_same_rows(
        query(spark, str(tables)).toArrow(), run_sql(duckdb_sql(query), tables)
    )


def test_balanced_shards_via_cli(spark, tables, docs, tmp_path):
    main(["balanced_shards", str(tables), str(tmp_path / "shards.parquet")])
    assignments = read_parquet_rows(
        tmp_path, "shards", "doc_id", "size", "text_crc32", "shard"
    )
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in docs
    ]
    assert sorted(row[:3] for row in assignments) == sorted(expected)
    shard_sizes = np.bincount(
        [row[3] for row in assignments], [row[1] for row in assignments]
    )
    assert len(shard_sizes) == 24 and shard_sizes.max() < 1.05 * shard_sizes.mean()


def test_benchmark_contamination(spark, tables, docs):
    benchmark_items = [
        item for (item,) in read_parquet_rows(tables, "benchmark", "text")
    ]
    actual = collect_row_counts(
        queries.benchmark_contamination(spark, str(tables)), "doc_id", "contaminated"
    )
    assert actual == Counter(
        (doc_id, any(item in text for item in benchmark_items)) for doc_id, text in docs
    )


def test_quality_scores_on_held_out_labels(spark, tables):
    labels = dict(read_parquet_rows(tables, "labels", "doc_id", "quality"))
    predictions = collect_row_counts(
        queries.quality_scores(spark, str(tables)), "doc_id", "held_out", "predicted"
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, _ in predictions
    )
    for label in (0, 1):
        is_correct = [
            predicted == label
            for doc_id, held_out, predicted in predictions
            if held_out and labels.get(doc_id) == label
        ]
        assert np.mean(is_correct) >= 0.95


def test_archived_pages(spark, tables, tmp_path):
    pages = read_parquet_rows(tables, "pages", "page_id", "url", "html")
    pages += [
        (-1, *pages[0][1:]),
        (1000, *pages[0][1:]),
        (1001, None, None),
        (1002, None, ""),
    ]
    pq.write_table(
        pa.table(list(zip(*pages)), ["page_id", "url", "html"]),
        tmp_path / "pages.parquet",
    )
    expected, first_id_by_payload = Counter(), {}
    for page_id, _, text in sorted(pages):
        payload = (text or "").encode()
        dedup_fields = (
            ("revisit", first_id_by_payload[payload])
            if first_id_by_payload.setdefault(payload, page_id) != page_id
            else ("response", None)
        )
        expected[
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *dedup_fields,
        ] += 1
    archived_df = queries.archived_pages(spark, str(tmp_path))
    assert (
        collect_row_counts(
            archived_df,
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
        )
        == expected
    )


def test_packed_pieces(spark, tables, docs):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.TOKENIZER))
    expected = Counter()
    for doc_id, text in docs:
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        chunks = enumerate(np.split(token_ids, range(4096, len(token_ids), 4096)))
        expected.update(
            (doc_id, i, 4096 * i, len(chunk), zlib.crc32(chunk)) for i, chunk in chunks
        )
    packed_df = queries.packed_pieces(spark, str(tables))
    assert (
        collect_row_counts(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    assert (
        len(collect_row_counts(packed_df, "sequence_id"))
        <= math.ceil(sum(row[3] for row in expected) / 4096) + 1
    )


def test_secret_spans(spark, tables, docs):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    expected = Counter()
    for doc_id, text in docs:
        spans_by_kind = [
            [
                (kind, *match.span())
                for match in re.finditer(pattern, text)
                if len(match[group]) >= min_length
            ]
            for kind, pattern, group, min_length in rules
        ]
        serialized_spans = ",".join(
            "{}:{}:{}".format(*span)
            for span in sorted(sum(spans_by_kind, []), key=lambda span: span[1])
        )
        expected[
            doc_id,
            *map(len, spans_by_kind),
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        ] += 1
    result_df = queries.secret_spans(spark, str(tables))
    assert (
        collect_row_counts(
            result_df, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256"
        )
        == expected
    )


def test_page_texts(spark, data_root):
    """Check text extraction on pages that are mostly outside the network's training set."""
    expected = Counter()
    for page_id, page_html in read_parquet_rows(
        data_root / "sf0.1", "pages", "page_id", "html"
    ):
        blocks = re.split(
            "<[^>]*>", page_html.partition("<article>")[2].partition("</article>")[0]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected[page_id, text, len(text)] += 1
    assert (
        collect_row_counts(
            queries.page_texts(spark, str(data_root / "sf0.1")),
            "page_id",
            "text",
            "n_chars",
        )
        == expected
    )


def test_repeated_passages(spark, tables, docs):
    expected = Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduplicated),
            n_spans,
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, n_bytes, n_spans, deduplicated in brute_force_remove_repeats(
            docs, 100
        )
    )
    result_df = queries.repeated_passages(spark, str(tables))
    assert (
        collect_row_counts(
            result_df, "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"
        )
        == expected
    )
