"""Data skew tests: one hot key holds a third of the rows, and broadcasting is disabled to force large-table plans."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import collect_row_counts, make_documents_df, prose
from tests.llm.test_repeats import brute_force_remove_repeats
from tickloom.llm.queries import archived_pages
from tickloom.llm.repeats import remove_repeats
from tickloom.plans import lookup
from tickloom.session import default_settings


@pytest.fixture(autouse=True)
def salted_shuffles(spark, monkeypatch) -> Iterator[None]:
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 5)
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Generate texts that cycle through an exact duplicate, a text with a shared passage, and a unique text."""
    random = Random(40)
    duplicate_text = prose(random, 40)
    passage = prose(random, 30)
    templates = [duplicate_text, f"{{}} {passage}", "{}"]
    return [templates[i % 3].format(prose(random, 20)) for i in range(150)]


def test_remove_repeats_matches_brute_force_on_skewed_input(spark, texts):
    docs = list(enumerate(texts))
    actual = collect_row_counts(
        remove_repeats(make_documents_df(spark, docs)),
        "doc_id",
        "n_bytes",
        "size(spans)",
        "kept",
    )
    assert actual == Counter(brute_force_remove_repeats(docs, 100))


def test_duplicates_of_hot_page_are_revisit_records_of_first_occurrence(
    spark, texts, tmp_path
):
    ids = range(len(texts))
    pq.write_table(
        pa.table({"page_id": ids, "url": map(str, ids), "html": texts}),
        tmp_path / "pages.parquet",
    )
    actual = collect_row_counts(
        archived_pages(spark, str(tmp_path)), "page_id", "record_type", "refers_to"
    )
    assert actual == Counter(
        (n, "revisit", 0) if n and n % 3 == 0 else (n, "response", None) for n in ids
    )
