"""Tests for secret detection and masking. All credentials in this file are fake."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import collect_row_counts, make_documents_df, plan_of, prose
from tickloom.llm.secrets import DEFAULT_RULES, SecretRule, find_secrets, mask_secrets
from tickloom.llm.trigrams import (
    Clause,
    Query,
    find_candidates,
    build_trigram_index,
    build_trigram_query,
)

FRAGMENTS = [
    *(
        "password",
        "PassWD",
        "secret",
        "ToKeN",
        "api_key",
        "apikey",
        "İ",
        "😀",
        "\n",
        '"',
        "'",
        " = ",
        "=",
        ":",
        " ",
    ),
    *(
        "abcde",
        "value.1",
        "0123456789ab",
        "AKIA",
        "MADEUP0123456789",
        "ghp_" + "x" * 36,
        " xoxb-made-up-token ",
    ),
    "-----BEGIN PRIVATE KEY-----\nTWFkZSB1cA==\n-----END PRIVATE KEY-----",
]


def brute_force_scan(text: str | None) -> str:
    """Apply every default rule to the full text, without an index, and return the formatted spans."""
    spans = [
        (match.start(), rule_index, f"{rule.kind}:{match.start()}:{match.end()}")
        for rule_index, rule in enumerate(DEFAULT_RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.least_length
    ]
    return ",".join(span for *_, span in sorted(spans))


def collect_formatted_secrets(secrets_df) -> Counter[tuple]:
    return collect_row_counts(
        secrets_df,
        "doc_id",
        "array_join(transform(secrets, s -> concat_ws(':', s.kind, s.start, s.end)), ',')",
    )


def satisfies(text: str, query: Query) -> bool:
    if isinstance(query, Clause):
        return (all if query.every else any)(
            satisfies(text, subquery) for subquery in query.parts
        )
    return query is None or query in text.lower()


@pytest.mark.parametrize(
    ("pattern", "query"),
    [
        ("AKIA[A-Z0-9]+", Clause(True, ("aki", "kia"))),
        ("ab[cd]", Clause(False, ("abc", "abd"))),
        ("(key)+.*=end", Clause(True, ("key", Clause(True, ("=en", "end"))))),
        ("keys?", "key"),
        ("[0-9a-f]{24,}", None),
        ("key|x", None),
        ("(key)*", None),
        (r"key\p{L}", None),
    ],
)
def test_builds_trigram_query_from_regex(pattern, query):
    assert build_trigram_query(pattern) == query


patterns = st.recursive(
    st.sampled_from(
        ["a", "B", "ab", "abc", "é", ".", "[ab]", "[^a]", "[a-c]", r"\b", "(?!c)"]
    ),
    lambda inner: st.builds(
        str.format,
        st.sampled_from(["{}{}", "({}|{})", "({})?{}", "({})+{}", "({}){{2,}}{}"]),
        inner,
        inner,
    ),
    max_leaves=8,
)


@settings(deadline=None, database=None, max_examples=300)
@given(patterns, st.lists(st.text("abBcé ", max_size=10), min_size=20, max_size=20))
def test_trigram_query_has_no_false_negatives(pattern, texts):
    query = build_trigram_query(pattern)
    assert all(satisfies(text, query) for text in texts if re.search(pattern, text))


def test_indexed_search_matches_full_scan(spark):
    rng = Random(2)
    docs = [(doc_id, "".join(rng.choices(FRAGMENTS, k=30))) for doc_id in range(300)]
    docs += [(None, "token=made-up"), (1, "secret: made-up"), docs[2]]
    docs += [(900, None), (901, ""), (902, "token=token = abcdefg")]
    docs += [
        (903, prose(rng, 50_000) + " passwd=made-up" * 5000),
        (904, "é" * 2047 + "token=made-up"),
    ]
    secrets_df = find_secrets(make_documents_df(spark, docs))
    assert collect_formatted_secrets(secrets_df) == Counter(
        (doc_id, brute_force_scan(text)) for doc_id, text in docs
    )
    assert "Python" not in plan_of(secrets_df) and "Arrow" not in plan_of(secrets_df)


def test_saved_index_supports_new_rules(spark, tmp_path):
    docs_df = make_documents_df(
        spark, [(1, "the PIN=1234"), (2, "pin, in=5"), (3, "nothing")]
    )
    build_trigram_index(docs_df).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    rule = SecretRule("pin", r"(?i)pin=\d+")
    assert (
        find_candidates(index_df, {0: build_trigram_query(rule.pattern)}).count() == 2
    )
    assert collect_formatted_secrets(
        find_secrets(docs_df, [rule], index_df)
    ) == Counter([(1, "pin:4:12"), (2, ""), (3, "")])


def test_masking_merges_overlapping_spans_and_preserves_other_data(spark):
    docs = [
        (1, f"é token = {'0a' * 20}, é {'f' * 24}"),
        (1, "clean"),
        (None, None),
        *[(2, "token=made-up")] * 2,
    ]
    input_df = make_documents_df(spark, docs).withColumn("n_chars", F.lit(-1))
    masked_df = mask_secrets(input_df, mask="#")
    assert masked_df.dtypes == input_df.dtypes
    assert collect_row_counts(masked_df, "doc_id", "text", "n_chars", "spans") == {
        (1, "é #, é #", 8, "extra"): 1,
        (1, "clean", -1, "extra"): 1,
        (None, None, -1, "extra"): 1,
        (2, "#", 1, "extra"): 2,
    }


def test_empty_table(spark):
    assert find_secrets(make_documents_df(spark, [])).isEmpty()
