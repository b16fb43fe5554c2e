"""Test secret scanning against a reference that runs every pattern on every text."""

import hashlib
import random
import re

import pytest

from moodtape.llm import jobs
from moodtape.llm.secret_scan import (
    DEFAULT_RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from moodtape.llm.trigram_index import (
    MATCH_ALL,
    Query,
    build_index,
    find_candidates,
    trigram_query,
)
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, physical_plan
from tests.support import assert_same_rows

# All credentials in this file are made up for the tests.
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP00" * 2
PARTS = ["token", "API_Key", "paSSwd", "secret", "=", ":", " ", '"', "'", "abc", "x_9/"]
PARTS += ["\n", "😀é", HEX[:12], HEX, ACCESS[:12], ACCESS, "toKen", "İ"]
ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def reference_secret_scan(text: str) -> tuple:
    spans = sorted(
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, end, kind in spans
    )
    counts = [sum(span[1] == rule_index for span in spans) for rule_index in range(3)]
    return (
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def matches_query(text: str, query: Query | str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(text, part) for part in query.parts
    )


def test_scan_matches_reference_on_random_edge_case_and_very_long_texts(
    spark, tmp_path
):
    rng = random.Random(7)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(40))) for _ in range(1500)]
    texts += ["token=token: abcdefgh", f"é token={HEX} " * 20_000, "f" * 1_000_000]
    rows = list(enumerate(texts)) + EDGE_CASE_ROWS + [(None, ACCESS), (9004, ACCESS)]
    make_corpus(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result = jobs.secret_spans(spark, str(tmp_path))
    assert_same_rows(
        result, [(doc_id, *reference_secret_scan(text or "")) for doc_id, text in rows]
    )
    assert not re.search("Python|Arrow|Pandas", physical_plan(result))


@pytest.mark.parametrize(
    "pattern",
    [
        "abc(ab|ca)c?b",
        "(abc)+|cc[ab]a",
        "a[bc]{2}abca*",
        r"(?i)\bAB(?=c)ca.b",
        "a(b|)cab",
    ],
)
def test_trigram_query_has_no_false_negatives(pattern):
    rng = random.Random(1)
    query = trigram_query(pattern)
    texts = ["".join(rng.choices("abc", k=9)) for _ in range(5000)]
    matching = [text for text in texts if re.search(pattern, text)]
    assert matching and all(matches_query(text, query) for text in matching)
    assert not all(matches_query(text, query) for text in texts)


def test_rules_without_required_trigrams_fall_back_to_full_scan():
    assert [r.kind for r in DEFAULT_RULES if trigram_query(r.pattern) == MATCH_ALL] == [
        "hex"
    ]
    for pattern in ("abc|ab", "(abc)*x", r"\p{L}abc", "[a[b]]cd"):
        assert trigram_query(pattern) == MATCH_ALL


def test_full_index_returns_candidates_for_custom_rule(spark):
    docs = make_corpus(
        spark, [(1, "a PIN-code"), (2, "pin in- n-c -co cod ode"), (3, "pin code")]
    )
    index = build_index(docs)
    rule = SecretRule("pin", "(?i)pin-code")
    assert find_candidates(index, {0: trigram_query(rule.pattern)}).count() == 2
    actual = find_secrets(docs, [rule], index).select("doc_id", "secrets.start")
    assert_same_rows(actual, [(1, [2]), (2, []), (3, [])])


def test_redaction(spark):
    marker = "-----{} PRIVATE KEY-----"
    cases = {
        f'😀 token = "{HEX}" é {ACCESS}': '😀 token = "<SECRET>" é <SECRET>',
        f"secret:x{HEX}y{HEX}z.": "secret:<SECRET>",
        f"{marker.format('BEGIN')}\nmadeup==\n{marker.format('END')} on": "<SECRET> on",
        f"ghp_{'X' * 36} xoxb-{'Y' * 12}": "<SECRET> <SECRET>",
        f"eyJ{'Z' * 9}.eyJ{'Z' * 9}.{'Z' * 9}": "<SECRET>",
        "db://me:madeup@example.com/": "db://me:<SECRET>@example.com/",
        "token=short": "token=short",
    }
    result = redact_secrets(make_corpus(spark, [*enumerate(cases), *EDGE_CASE_ROWS]))
    assert_same_rows(
        result, make_corpus(spark, [*enumerate(cases.values()), *EDGE_CASE_ROWS])
    )


def test_empty_corpus(spark):
    assert redact_secrets(make_corpus(spark, [])).count() == 0


def test_all_rules_fall_back_to_full_scan_without_regex_parser(monkeypatch, caplog):
    monkeypatch.setattr("moodtape.llm.trigram_index.re", object())
    assert {trigram_query(rule.pattern) for rule in DEFAULT_RULES} == {MATCH_ALL}
    assert "scans every document" in caplog.text
