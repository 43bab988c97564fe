from __future__ import annotations

from collections import Counter
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    collect_row_counts,
    make_documents_df,
    replace_random_words,
    prose,
)
from tests.llm.test_quality import junk
from tickloom.plans.scratch import stored

BENCHMARK_ITEM = prose(Random(30), 20)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write the documents, labels and benchmark tables and return their directory. Even doc ids are low quality."""
    random = Random(31)
    ids = list(range(60))
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": {
            "doc_id": ids,
            "text": [
                (prose if i % 2 else junk)(random, random.randint(5, 90)) for i in ids
            ],
        },
        "labels": {"doc_id": ids, "quality": [i % 2 for i in ids]},
        "benchmark": {"item_id": [0], "text": [BENCHMARK_ITEM]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), path / f"{name}.parquet")
    return str(path)


def test_each_stage_removes_only_its_target_content(spark, folder):
    random = Random(32)
    original_text = prose(random, 200)
    long_text = prose(random, 60_000)
    clean_docs = [(1, original_text), (None, prose(random, 30)), (2, long_text)]
    # This is a fake credential used only for testing.
    secret_doc = (3, f"{long_text[:300]} password=made-up")
    masked_doc = (3, f"{long_text[:300]} [REDACTED]")
    low_quality_doc = (4, junk(random, 40))
    contaminated_doc = (
        5,
        f"{prose(random, 30)} {replace_random_words(random, BENCHMARK_ITEM, 1)}",
    )
    duplicate_docs = [
        (1, original_text),
        (6, original_text),
        (7, replace_random_words(random, original_text, 2)),
    ]
    expected_by_stage = [
        [*clean_docs, secret_doc, contaminated_doc, *duplicate_docs],
        [*clean_docs, secret_doc, contaminated_doc],
        [*clean_docs, secret_doc],
        [*clean_docs, masked_doc],
    ]

    docs_df = input_df = make_documents_df(
        spark, [low_quality_doc, *expected_by_stage[0]]
    )
    for (name, stage), expected_docs in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs_df = stored(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes and collect_row_counts(
            docs_df, "doc_id", "text"
        ) == Counter(expected_docs), name
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
    assert collect_row_counts(packed_df.filter("piece = 0"), "doc_id") == Counter(
        [(1,), (None,), (2,), (3,)]
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stages_handle_empty_tables_and_null_texts(spark, folder, stage):
    assert stage(spark, make_documents_df(spark, []), folder).isEmpty()
    allowed_counts = (0, 3) if stage is corpus_pipeline.keep_good_quality else (3,)
    assert (
        stage(
            spark, make_documents_df(spark, [(1, None), (2, ""), (None, None)]), folder
        ).count()
        in allowed_counts
    )


def test_pipeline_packs_only_high_quality_documents(spark, folder):
    assert sorted(collect_row_counts(corpus_pipeline.run(spark, folder), "doc_id")) == [
        (i,) for i in range(1, 60, 2)
    ]
