"""Test benchmark decontamination against a brute-force comparison of all position pairs."""

import random
import re

import pytest

from moodtape.llm.decontamination import (
    find_longest_matches,
    mark_contamination,
    remove_contaminated,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    physical_plan,
    random_text,
    mask_to_spans,
    table,
)
from tests.support import assert_same_rows

COLUMNS = [
    "doc_id",
    "n_words",
    "n_hit",
    "longest_match",
    "spans",
    "items",
    "contaminated",
]


def split(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def find_matches(
    doc_words: list[str], item_words: list[str]
) -> list[tuple[int, int, int]]:
    """Return (length, document offset, item offset) for the longest match at each position pair."""
    matches = []
    for start in range(len(doc_words)):
        for offset in range(len(item_words)):
            pairs = zip(doc_words[start : start + len(item_words)], item_words[offset:])
            matches.append(
                ([*(a == b for a, b in pairs), False].index(False), start, offset)
            )
    return [match for match in matches if match[0]]


def reference_decontamination(
    rows: list[tuple], items: list[tuple], window: int
) -> list[tuple]:
    expected = []
    for doc_id, doc_words in ((doc_id, split(text)) for doc_id, text in rows):
        hit_mask, matched_ids, longest = [False] * len(doc_words), set(), 0
        for item_id, item_words in ((item_id, split(item)) for item_id, item in items):
            for length, start, _ in find_matches(doc_words, item_words):
                if length >= min(window, len(item_words)):
                    hit_mask[start : start + length] = [True] * length
                    matched_ids, longest = matched_ids | {item_id}, max(longest, length)
        item_ids = sorted(str(item_id) for item_id in matched_ids - {None})
        expected.append(
            (
                doc_id,
                len(doc_words),
                sum(hit_mask),
                longest,
                mask_to_spans(hit_mask),
                item_ids,
                any(hit_mask),
            )
        )
    return expected


def make_benchmark(spark, items):
    return table(spark, items, "item_id long, text string")


@pytest.fixture(scope="module")
def case() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(5)
    items = [(n, random_text(f"item {n}", rng.randrange(5, 25), 2)) for n in range(12)]
    items += [
        (20, None),
        (21, " ?! "),
        (22, "Same ROW"),
        (22, "Same ROW"),
        (None, "without an"),
    ]
    items += [(23, "ÉMOJI"), (24, "la " * 14), (25, random_text("rare", 30))]
    rows = [
        (n, random_text(n, rng.randrange(50), 2)) for n in range(40)
    ] + EDGE_CASE_ROWS
    rows += [
        (50, "la, " * 9),
        (51, "LA-" * 30),
        (52, random_text("rare", 9)),
        (53, random_text("rare", 40)),
    ]
    return rows, items


@pytest.mark.parametrize("window, block_bytes", [(10, 10**6), (3, 10**6), (10, 400)])
def test_contamination_matches_reference_on_random_and_edge_case_texts(
    spark, case, window, block_bytes
):
    rows, items = case
    result = mark_contamination(
        make_corpus(spark, rows), make_benchmark(spark, items), window, block_bytes
    )
    assert_same_rows(
        result.select(COLUMNS), reference_decontamination(rows, items, window)
    )


def test_longest_matches_and_their_locations(spark, case):
    rows, items = case
    expected = []
    for item_id, item in set(items):
        matches = [
            (-length, doc_id, start, offset)
            for doc_id, text in rows
            if doc_id is not None
            for length, start, offset in find_matches(split(text), split(item))
        ]
        if matches:
            item_key = None if item_id is None else str(item_id)
            expected.append((item_key, -min(matches)[0], *min(matches)[1:]))
    assert_same_rows(
        find_longest_matches(
            make_corpus(spark, rows), make_benchmark(spark, items), 600
        ),
        expected,
    )


def test_very_long_documents_and_benchmark_items(spark):
    item = random_text("item", 5000)
    rows = [(1, f"{random_text(1, 200_000)} {item}"), (2, "la " * 100_000)]
    result = mark_contamination(
        make_corpus(spark, rows), make_benchmark(spark, [(7, item), (8, "la " * 50)])
    )
    actual = result.select("doc_id", "n_hit", "longest_match", "items")
    assert_same_rows(actual, [(1, 5000, 5000, ["7"]), (2, 100_000, 50, ["8"])])


def test_removal_preserves_clean_rows_in_one_pass_without_shuffle(spark):
    docs = make_corpus(spark, EDGE_CASE_ROWS)
    clean_docs = remove_contaminated(docs, make_benchmark(spark, [(1, "row twice")]))
    assert_same_rows(clean_docs, docs.filter("NOT text <=> 'the same row twice'"))
    plan = physical_plan(clean_docs)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_empty_tables(spark):
    clean_docs = remove_contaminated(
        make_corpus(spark, EDGE_CASE_ROWS), make_benchmark(spark, [])
    )
    assert clean_docs.count() == len(EDGE_CASE_ROWS)
    assert (
        mark_contamination(
            make_corpus(spark, []), make_benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )
