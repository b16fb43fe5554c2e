"""An inverted trigram index for finding candidate documents for a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index", 2012. A pattern is compiled to a
Boolean query over the trigrams that any match must contain. The index is partitioned by document
into segments of bounded size, so posting lists don't grow with the corpus, even for common
trigrams.

Trigrams are lowercase printable ASCII. All corpus processing runs in Spark SQL.
"""

import logging
import math
import re
from collections.abc import Collection, Iterable, Mapping
from functools import reduce
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtape.cluster import get_target_parallelism

log = logging.getLogger(__name__)

SEGMENT_DOCS = 4096
# Stop enumerating a subpattern's matches once it can match more than this many strings.
_MAX_STRINGS = 32
_MAX_CHAR_CLASS_SIZE = 8
# Nested classes, class intersections and Unicode case folding, which Python parses differently.
_JAVA_ONLY_SYNTAX = re.compile(r"\[[^\]]*\[|&&|\(\?[a-zA-Z]*[uU]")


class Query(NamedTuple):
    """A Boolean AND (if `needs_all`) or OR over `parts`, which are trigrams or subqueries."""

    needs_all: bool
    parts: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *({p} if isinstance(p, str) else p.trigrams() for p in self.parts)
        )


MATCH_ALL = Query(True, ())


def _and_query(parts: Iterable[Query]) -> Query:
    parts = tuple(dict.fromkeys(part for part in parts if part != MATCH_ALL))
    return parts[0] if len(parts) == 1 else Query(True, parts)


def _or_query(parts: Iterable[Query]) -> Query:
    parts = tuple(dict.fromkeys(parts))
    if MATCH_ALL in parts:
        return MATCH_ALL
    return parts[0] if len(parts) == 1 else Query(False, parts)


def _to_query(known: set[str] | Query) -> Query:
    """Convert a set of strings to a query satisfied by any text that contains one of them.

    Strings that contain another string in the set are redundant and are dropped. A `Query` is
    returned unchanged.
    """
    if isinstance(known, Query):
        return known
    minimal_strings = [
        text
        for text in sorted(known)
        if not any(other in text for other in known - {text})
    ]
    return _or_query(
        Query(True, tuple(dict.fromkeys(text[i : i + 3] for i in range(len(text) - 2))))
        for text in minimal_strings
    )


def _expand_char_class(members: list[tuple]) -> set[str] | Query:
    code_points = []
    for opcode, value in members:
        if str(opcode) not in ("LITERAL", "RANGE"):
            return MATCH_ALL
        code_points += (
            [value] if str(opcode) == "LITERAL" else range(value[0], value[1] + 1)
        )
    if len(code_points) > _MAX_CHAR_CLASS_SIZE or not all(
        32 <= code < 127 for code in code_points
    ):
        return MATCH_ALL
    return {chr(code).lower() for code in code_points}


def _analyse_item(opcode: str, value: object) -> set[str] | Query:
    if opcode in ("LITERAL", "IN"):
        return _expand_char_class(value if opcode == "IN" else [(opcode, value)])
    if opcode in ("AT", "ASSERT", "ASSERT_NOT"):
        return {""}
    if opcode == "SUBPATTERN":
        return _analyse(value[-1])
    if opcode == "BRANCH":
        branches = [_analyse(branch) for branch in value[1]]
        if all(isinstance(branch, set) for branch in branches):
            return set().union(*branches)
        return _or_query(map(_to_query, branches))
    if opcode in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
        min_repeats = value[0]
        max_repeats = value[1]
        inner = _analyse(value[2])
        if min_repeats == 0:
            return (
                inner | {""}
                if max_repeats == 1 and isinstance(inner, set)
                else MATCH_ALL
            )
        return _to_query(inner)
    return MATCH_ALL


def _analyse(sequence: Iterable[tuple]) -> set[str] | Query:
    """Return the strings a parsed pattern matches, or a trigram query if there are too many."""
    strings, conjuncts = {""}, []
    for result in (_analyse_item(str(opcode), value) for opcode, value in sequence):
        if isinstance(result, Query):
            strings, conjuncts = {""}, [*conjuncts, strings, result]
        elif len(strings) * len(result) > _MAX_STRINGS:
            strings, conjuncts = result, [*conjuncts, strings]
        else:
            strings = {prefix + suffix for prefix in strings for suffix in result}
    return _and_query(map(_to_query, [*conjuncts, strings])) if conjuncts else strings


def trigram_query(pattern: str) -> Query:
    """Build a trigram query satisfied by every text that contains a match for `pattern`.

    Returns `MATCH_ALL` if the pattern has no required trigram or uses Java-only syntax, or if this
    Python version doesn't expose the `re` parser.
    """
    if (parser := getattr(re, "_parser", None)) is None:
        log.warning(
            "This Python can't analyse patterns, so %r scans every document", pattern
        )
        return MATCH_ALL
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _to_query(_analyse(parser.parse(pattern)))
    except re.error:
        return MATCH_ALL


def document_key() -> Column:
    """Return a document's hash key in the index. Collisions only add false-positive candidates."""
    return F.xxhash64("doc_id", "text")


def _trigram_pattern(trigrams: Collection[str] | None) -> str:
    if trigrams is None:
        return r"(?=([\x20-\x7e]{3}))"
    suffixes_by_prefix = {
        re.escape(prefix): "|".join(re.escape(trigram[1:]) for trigram in group)
        for prefix, group in groupby(sorted(trigrams), lambda trigram: trigram[0])
    }
    branches = "|".join(
        f"{prefix}(?:{suffixes})" for prefix, suffixes in suffixes_by_prefix.items()
    )
    return f"(?i)(?=({branches}))"


def build_index(docs: DataFrame, trigrams: Collection[str] | None = None) -> DataFrame:
    """Build an index with one row per `segment` and `trigram`, listing document keys in `postings`.

    An index of all trigrams can be stored and queried with any pattern. For a single scan, it is
    cheaper to pass only the `trigrams` referenced by the queries.
    """
    n_segments = max(
        get_target_parallelism(docs.sparkSession),
        math.ceil(docs.count() / SEGMENT_DOCS),
    )
    doc_trigrams = F.regexp_extract_all("text", F.lit(_trigram_pattern(trigrams)), 1)
    entries = docs.select(
        document_key(), F.explode_outer(F.array_distinct(doc_trigrams))
    )
    entries = entries.toDF("key", "trigram").dropna()
    segment = F.pmod(F.col("key"), F.lit(n_segments)).alias("segment")
    grouped_entries = entries.groupBy(segment, F.lower("trigram").alias("trigram"))
    return grouped_entries.agg(F.collect_set("key").alias("postings"))


def _evaluate_query(query: Query | str, postings: Column) -> Column:
    if isinstance(query, str):
        return F.coalesce(postings[query], F.array())
    combine = F.array_intersect if query.needs_all else F.array_union
    return reduce(combine, [_evaluate_query(part, postings) for part in query.parts])


def find_candidates(index: DataFrame, queries: Mapping[int, Query]) -> DataFrame:
    """Return each document `key` that matches any query, with those query ids in `satisfied`."""
    query_trigrams = set().union(*(query.trigrams() for query in queries.values()))
    segments = index.filter(F.col("trigram").isin(sorted(query_trigrams))).groupBy(
        "segment"
    )
    postings = F.map_from_entries(F.collect_list(F.struct("trigram", "postings")))
    query_exprs = [
        F.struct(
            F.lit(query_id).alias("number"),
            _evaluate_query(query, F.col("postings")).alias("keys"),
        )
        for query_id, query in queries.items()
    ]
    query_results = segments.agg(postings.alias("postings")).select(
        F.inline(F.array(*query_exprs))
    )
    candidates = query_results.select("number", F.explode("keys").alias("key"))
    return candidates.groupBy("key").agg(F.collect_list("number").alias("satisfied"))
