"""Detect and mask credentials in documents, using only built-in Spark functions.

A rule's regular expression runs only on the candidate documents selected by the trigram index. A rule without
required trigrams, such as a run of hexadecimal digits, scans all documents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.frames import (
    DOC_KEY,
    select_keyed_rows,
    select_keyed_texts,
    merge_spans,
    parts_between,
    flatten_struct,
)
from tickloom.llm.trigrams import (
    find_candidates,
    posting_id,
    build_trigram_index,
    build_trigram_query,
)
from tickloom.plans.lookup import broadcast_if_small


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one ``kind`` of secret: the leftmost non-overlapping matches of ``pattern``.

    The pattern must never produce an empty match. A match is dropped if its capturing ``group`` has fewer than
    ``least_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1


# Values assigned to a credential keyword, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus the published formats of other common credentials.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]{0,31}-----",
    ),
    SecretRule("github_token", r"(?<![A-Za-z0-9])gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"(?<![A-Za-z0-9])xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule(
        "web_token",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id, secrets`` per row, with an array of ``(kind, start, end)`` sorted by start and then by rule.

    Positions are 0-based code point offsets with an exclusive end. Secrets of different kinds may overlap. ``index``
    is the stored ``build_trigram_index`` of these documents; if omitted, the required postings are built on the fly.

    Null and empty texts have no secrets. Each row is matched on its own text even if its id is null or not unique.
    Duplicate rows get the same result, other columns are ignored, and empty input gives an empty result.
    """
    kinds = F.lit([rule.kind for rule in rules])
    sorted_matches = F.sort_array(F.collect_list(F.struct("start", "rule", "end")))
    secrets = F.transform(
        sorted_matches,
        lambda match: F.struct(
            kinds[match.rule].alias("kind"),
            match.start.alias("start"),
            match.end.alias("end"),
        ),
    )
    secrets_by_doc = (
        _find_matches(docs, rules, index).groupBy(DOC_KEY).agg(secrets.alias("secrets"))
    )
    rows = select_keyed_texts(docs).join(secrets_by_doc, DOC_KEY, "left")
    return rows.select("doc_id", F.coalesce("secrets", F.array()).alias("secrets"))


def mask_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    mask: str = "[REDACTED]",
    index: DataFrame | None = None,
) -> DataFrame:
    """Replace each merged span of ``find_secrets`` matches with ``mask``, and update ``n_chars`` if present.

    All rows and columns are preserved. Rows without secrets are unchanged, so a null text remains null.
    """
    spans = broadcast_if_small(
        merge_spans(_find_matches(docs, rules, index), "first_byte", "end_byte")
    )
    masked = F.array_join(
        parts_between(F.col("data"), F.col("spans")).cast("array<string>"), mask
    )
    has_secrets = F.isnotnull("spans")
    rows = (
        select_keyed_rows(docs)
        .join(spans, DOC_KEY, "left")
        .withColumn("data", F.col("doc.text").cast("binary"))
        .withColumn("text", F.when(has_secrets, masked).otherwise(F.col("doc.text")))
    )
    if "n_chars" not in docs.columns:
        return flatten_struct(rows, "doc", "text")
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    rows = rows.withColumn(
        "n_chars", F.when(has_secrets, length).otherwise(F.col("doc.n_chars"))
    )
    return flatten_struct(rows, "doc", "text", "n_chars")


def _find_matches(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Return one row per secret with its ``DOC_KEY``, its ``rule`` index and its offsets in code points and bytes.

    Spark does not report match offsets, so they are computed as running totals of the match and gap lengths.
    """
    queries = {
        rule_id: query
        for rule_id, rule in enumerate(rules)
        if (query := build_trigram_query(rule.pattern))
    }
    texts = select_keyed_texts(docs)
    if queries:
        candidates = find_candidates(
            build_trigram_index(docs) if index is None else index, queries
        )
        texts = texts.withColumn("posting_id", posting_id()).join(
            broadcast_if_small(candidates), "posting_id", "left"
        )

    def apply_rule(rule_id: int, rule: SecretRule) -> Column:
        is_candidate = (
            F.array_contains("satisfied", rule_id).eqNullSafe(True)
            if rule_id in queries
            else F.lit(True)
        )
        return F.when(
            is_candidate & F.col("text").rlike(rule.pattern),
            _match_and_gap_lengths(rule_id, rule),
        ).otherwise(F.array())

    cumulative_window = Window.partitionBy(*DOC_KEY, "rule").orderBy("ordinal")
    return (
        texts.select(
            *DOC_KEY,
            F.inline(
                F.concat(
                    *(apply_rule(rule_id, rule) for rule_id, rule in enumerate(rules))
                )
            ),
        )
        .distinct()
        .withColumn(
            "end", F.sum(F.col("gap_chars") + F.col("chars")).over(cumulative_window)
        )
        .withColumn(
            "end_byte",
            F.sum(F.col("gap_bytes") + F.col("bytes")).over(cumulative_window),
        )
        .filter("is_secret")
        .selectExpr(
            *DOC_KEY,
            "rule",
            "`end` - chars AS start",
            "`end`",
            "end_byte - bytes AS first_byte",
            "end_byte",
        )
    )


def _match_and_gap_lengths(rule_id: int, rule: SecretRule) -> Column:
    """Return the length of each match of the rule in ``text``, and of the gap before it."""
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("whole"),
        F.regexp_extract_all("text", pattern, rule.group).alias("value"),
    )

    def measure_match(match: Column, ordinal: Column) -> Column:
        return F.struct(
            F.lit(rule_id).alias("rule"),
            ordinal.alias("ordinal"),
            F.length(match.gap).alias("gap_chars"),
            F.octet_length(match.gap).alias("gap_bytes"),
            F.length(match.whole).alias("chars"),
            F.octet_length(match.whole).alias("bytes"),
            (F.length(match.value) >= rule.least_length).alias("is_secret"),
        )

    return F.transform(matches, measure_match)
