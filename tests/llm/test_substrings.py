"""Test substring deduplication against a reference that counts every sliding window."""

import random
import re
from collections import Counter

import pytest

from moodtape.llm.substrings import remove_duplicate_substrings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    physical_plan,
    random_text,
    mask_to_spans,
)
from tests.support import assert_same_rows


def reference_duplicate_substrings(rows: list[tuple], window: int) -> list[tuple]:
    docs = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    counts = Counter(
        tuple(d[i : i + window]) for d in docs for i in range(len(d) - window + 1)
    )
    expected = []
    for (doc_id, _), words in zip(rows, docs):
        removed = [False] * len(words)
        for start in range(len(words) - window + 1):
            if counts[tuple(words[start : start + window])] > 1:
                removed[start : start + window] = [True] * window
        deduped_text = " ".join(
            word for word, is_removed in zip(words, removed) if not is_removed
        )
        expected.append(
            (doc_id, len(words), sum(removed), mask_to_spans(removed), deduped_text)
        )
    return expected


def test_removes_only_full_window_duplicates_at_any_offset(spark):
    rows = []
    for doc_id in (*range(3400, 3437), *range(3500, 3537)):
        length, offset = divmod(doc_id, 100)
        prefixes = (
            random_text(f"one {doc_id}", offset),
            random_text(f"other {doc_id}", 2 * offset + 1),
        )
        rows += [
            (doc_id, f"{prefix} {random_text(doc_id, length)} {len(prefix)}")
            for prefix in prefixes
        ]
    result = remove_duplicate_substrings(make_corpus(spark, rows)).toArrow().to_pylist()
    assert {(row["doc_id"] // 100, row["n_removed"]) for row in result} == {
        (34, 0),
        (35, 35),
    }


@pytest.mark.parametrize("window, vocabulary", [(1, 3000), (4, 9), (7, 3), (35, 2)])
def test_matches_reference_on_random_and_edge_case_texts(spark, window, vocabulary):
    lengths = random.Random(window).choices(range(90), k=60)
    rows = [
        (n, random_text(n, length, vocabulary)) for n, length in enumerate(lengths)
    ] + EDGE_CASE_ROWS
    rows += [
        (70, "again " * 36),
        (71, "once " * 35),
        (72, random_text(1, 40)),
        (72, random_text(1, 40)),
    ]
    result = remove_duplicate_substrings(
        make_corpus(spark, rows), window, chunk_bytes=500
    )
    assert_same_rows(result, reference_duplicate_substrings(rows, window))


def test_removes_frequent_passage_from_short_and_long_documents(spark):
    passage = random_text("passage", 60)
    rows = [
        (n, f"{random_text(n, n % 23)} {passage}\n{random_text(-n, 5)}")
        for n in range(1, 500)
    ]
    rows.append(
        (0, f"{random_text('long', 150_000)} {passage} {random_text('long', 100)}")
    )
    assert_same_rows(
        remove_duplicate_substrings(make_corpus(spark, rows)),
        reference_duplicate_substrings(rows, 35),
    )


def test_texts_are_shuffled_once(spark, tiny_dir):
    result = remove_duplicate_substrings(
        spark.read.parquet(f"{tiny_dir}/documents.parquet")
    )
    result.collect()
    assert physical_plan(result).count("FileScan") == 1


def test_empty_corpus_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_corpus(spark, [])).count() == 0
