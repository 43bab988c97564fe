"""Trigram inverted index for prefiltering regular expression searches (based on Cox, 2012).

The index and its queries are case-insensitive. They may produce false positives, but never false negatives.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping
from functools import reduce
from re import _parser as syntax
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.frames import DOC_KEY, select_keyed_texts

_DOCS_PER_SEGMENT = 4096
_MIN_SEGMENTS = 1024
_CHUNK_BYTES = 4096

# Limits on exact-string expansion. Beyond these, the analysis falls back to a less selective query.
_MAX_EXACT_STRINGS = 64
_MAX_CHAR_CLASS_SIZE = 8


class Clause(NamedTuple):
    """A boolean combination of ``parts``: AND if ``every`` is true, otherwise OR."""

    every: bool
    parts: tuple[Clause | str, ...]


# A trigram, a clause, or None to match any text.
Query = Clause | str | None


class _RegexInfo(NamedTuple):
    """Analysis of a subpattern: its exact matches (``spellings``) if few, otherwise a trigram query (``needs``)."""

    spellings: set[str] | None = None
    needs: Query = None

    def query(self) -> Query:
        if self.spellings is None:
            return self.needs
        minimal = sorted(
            text
            for text in self.spellings
            if not any(other in text for other in self.spellings - {text})
        )
        return _any_of(
            _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in minimal
        )


def build_trigram_query(pattern: str) -> Query:
    """Build a trigram query that every match of the pattern must satisfy. Return None for Java-only syntax."""
    if "&&" in pattern or re.search(r"\[[^\]]*\[", pattern):
        return None
    try:
        return _analyze_sequence(syntax.parse(pattern)).query()
    except re.error:
        return None


def posting_id() -> Column:
    """Hash ``DOC_KEY`` into the document ID used in posting lists. A collision only adds a false positive."""
    return F.xxhash64(*DOC_KEY).alias("posting_id")


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Index documents by the byte trigrams of their lowercased text, returning ``segment, trigram, postings``.

    Segments bound the length of a posting list regardless of trigram frequency. The index can be written once and
    reused for later rules. If it is queried without being persisted, Catalyst pushes the trigram filter below the
    shuffle, so only the required posting lists are built.
    """
    num_segments = max(_MIN_SEGMENTS, math.ceil(docs.count() / _DOCS_PER_SEGMENT))
    data, chunk = F.col("data"), F.col("chunk")
    chunk_starts = F.sequence(
        F.lit(1), F.greatest(F.length(data) - 2, F.lit(1)), F.lit(_CHUNK_BYTES)
    )
    chunks = F.transform(
        chunk_starts, lambda start: data.substr(start, F.lit(_CHUNK_BYTES + 2))
    )
    offsets = F.when(F.length(chunk) >= 3, F.sequence(F.lit(1), F.length(chunk) - 2))
    return (
        select_keyed_texts(docs)
        .select(posting_id(), F.lower("text").cast("binary").alias("data"))
        .select("posting_id", F.explode(chunks).alias("chunk"))
        .select("posting_id", "chunk", F.explode(offsets).alias("at"))
        .select(
            "posting_id",
            chunk.substr(F.col("at"), F.lit(3)).cast("string").alias("trigram"),
        )
        .groupBy(F.pmod("posting_id", F.lit(num_segments)).alias("segment"), "trigram")
        .agg(F.collect_set("posting_id").alias("postings"))
    )


def find_candidates(index: DataFrame, queries: Mapping[int, Clause | str]) -> DataFrame:
    """Return each matching document's ``posting_id``, with the IDs of the queries it matches in ``satisfied``."""
    query_trigrams = sorted(set().union(*map(_collect_trigrams, queries.values())))
    query_postings = (
        F.struct(
            F.lit(query_id).alias("number"),
            _merge_postings(query, F.col("lists")).alias("postings"),
        )
        for query_id, query in queries.items()
    )
    return (
        index.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("segment")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("trigram", "postings"))).alias(
                "lists"
            )
        )
        .select(F.inline(F.array(*query_postings)))
        .select("number", F.explode("postings").alias("posting_id"))
        .groupBy("posting_id")
        .agg(F.collect_set("number").alias("satisfied"))
    )


def _merge_postings(query: Clause | str, postings: Column) -> Column:
    if isinstance(query, str):
        return F.coalesce(
            F.try_element_at(postings, F.lit(query)), F.array().cast("array<bigint>")
        )
    return reduce(
        F.array_intersect if query.every else F.array_union,
        (_merge_postings(part, postings) for part in query.parts),
    )


def _collect_trigrams(query: Clause | str) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(_collect_trigrams, query.parts))
    )


def _all_of(parts: Iterable[Query]) -> Query:
    return _build_clause(True, [part for part in parts if part is not None])


def _any_of(parts: Iterable[Query]) -> Query:
    parts = list(parts)
    return None if None in parts else _build_clause(False, parts)


def _build_clause(match_all: bool, parts: list[Clause | str]) -> Query:
    distinct = tuple(dict.fromkeys(parts))
    return (
        Clause(match_all, distinct) if len(distinct) > 1 else next(iter(distinct), None)
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> _RegexInfo:
    queries, exact = [], {""}
    for node in nodes:
        info = _read(*node)
        if info.spellings and len(exact) * len(info.spellings) <= _MAX_EXACT_STRINGS:
            exact = {prefix + suffix for prefix in exact for suffix in info.spellings}
        else:
            queries += [_RegexInfo(exact).query(), info.needs]
            exact = info.spellings or {""}
    return (
        _RegexInfo(needs=_all_of([*queries, _RegexInfo(exact).query()]))
        if queries
        else _RegexInfo(exact)
    )


def _read(opcode: int, operand: object) -> _RegexInfo:
    match opcode, operand:
        case syntax.LITERAL, codepoint if codepoint < 0x80:
            return _RegexInfo({chr(codepoint).lower()})
        case (syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT), _:
            return _RegexInfo({""})
        case syntax.SUBPATTERN, (*_, subpattern):
            return _analyze_sequence(subpattern)
        case syntax.IN, members if len(members) <= _MAX_CHAR_CLASS_SIZE:
            return _analyze_alternation([_read(*member) for member in members])
        case syntax.BRANCH, (_, branches):
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in branches]
            )
        case (syntax.MAX_REPEAT | syntax.MIN_REPEAT), (0, 1, subpattern):
            return _analyze_alternation(
                [_RegexInfo({""}), _analyze_sequence(subpattern)]
            )
        case (syntax.MAX_REPEAT | syntax.MIN_REPEAT), (min_repeats, _, subpattern) if (
            min_repeats > 0
        ):
            return _RegexInfo(
                needs=_analyze_sequence(list(subpattern) * min(min_repeats, 3)).query()
            )
    return _RegexInfo()


def _analyze_alternation(branches: list[_RegexInfo]) -> _RegexInfo:
    if all(branch.spellings for branch in branches):
        return _RegexInfo(set().union(*(branch.spellings for branch in branches)))
    return _RegexInfo(needs=_any_of(branch.query() for branch in branches))
