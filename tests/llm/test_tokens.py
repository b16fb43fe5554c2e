"""Test token encoding against tiktoken and length statistics against NumPy."""

import os
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken

from moodtape.llm.bpe import DEFAULT_RANK_FILE, SPLIT_PATTERN, Tokenizer, read_ranks
from moodtape.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
)
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, random_text, table
from tests.support import assert_same_rows

SYMBOLS = [*"aabst   ''\n\t01.-é中😀\xa0\x85\x1c ́　", "'ll", "<|endoftext|>", "the"]


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer(spark) -> Tokenizer:
    return Tokenizer(spark)


def test_encoding_matches_tiktoken_and_round_trips(spark, tokenizer, library, tiny_dir):
    rng = random.Random(3)
    texts = ["".join(rng.choices(SYMBOLS, k=rng.randrange(30))) for _ in range(3000)]
    texts += pq.read_table(f"{tiny_dir}/documents.parquet")["text"].to_pylist()
    texts += ["a" * n for n in range(1, 70)] + [
        "ab" * 4000,
        " " * 3000 + "x",
        random_text(1, 700_000),
    ]
    rows = list(enumerate(texts)) + EDGE_CASE_ROWS
    encoded = make_corpus(spark, rows).select(
        "doc_id", "text", tokenizer.encode("text").alias("ids")
    )
    extra_columns = {
        "back": tokenizer.decode("ids"),
        "trip": tokenizer.round_trip("text"),
    }
    result = encoded.withColumns(extra_columns).toArrow().to_pylist()
    assert len(result) == len(rows)
    for row in result:
        text = row["text"] or ""
        ids = library.encode_ordinary(text)
        assert (row["ids"], row["back"]) == (ids, text.encode())
        packed = np.array(ids, "<u4").tobytes()
        assert list(row["trip"].values()) == [len(ids), packed, text.encode()]


def test_splitting_matches_tiktoken_for_unicode_planes_0_to_3(
    spark, tokenizer, library
):
    characters = [chr(code) for code in range(0x40000) if not 0xD800 <= code < 0xE000]
    # An apostrophe joins a preceding symbol's pre-token; otherwise it starts a contraction.
    texts = ["'s ".join(characters[start::200]) + "'s" for start in range(200)]
    encoded = make_corpus(spark, enumerate(texts)).select(
        "doc_id", tokenizer.encode("text")
    )
    mismatches = [
        n for n, ids in encoded.collect() if ids != library.encode_ordinary(texts[n])
    ]
    assert mismatches == []


def test_handles_batches_of_only_null_or_empty_values(spark, tokenizer):
    docs = make_corpus(spark, [(1, None), (2, "")])
    assert_same_rows(
        docs.select(tokenizer.round_trip("text")["n_tokens"]), [(0,), (0,)]
    )
    ids = table(spark, [(None,), ([],)], "ids array<int>")
    assert_same_rows(ids.select(tokenizer.decode("ids")), [(b"",), (b"",)])


def test_histogram_totals_quantiles_and_truncation_match_numpy(
    spark, tokenizer, library
):
    rows = [
        (n, random_text(n % 40, (n % 40) ** 2 * 3)) for n in range(100)
    ] + EDGE_CASE_ROWS
    lengths = np.array([len(library.encode_ordinary(text or "")) for _, text in rows])
    histogram = length_histogram(make_corpus(spark, rows), tokenizer)
    expected = [
        (
            n,
            sum(lengths == n),
            sum(lengths >= n),
            lengths[lengths >= n].sum(),
            len(rows),
        )
        + (lengths.sum(), np.mean(lengths <= n), np.minimum(lengths, n).sum())
        for n in set(lengths)
    ]
    assert lengths.max() > 10_000
    assert_same_rows(histogram, expected)

    limits = [0, 1, 100, int(lengths[7]), 4096, 10**7]
    excess_tokens = [np.maximum(lengths - limit, 0) for limit in limits]
    assert_same_rows(
        truncated_totals(histogram, limits),
        [
            (n, sum(excess > 0), excess.sum(), (lengths - excess).sum())
            for n, excess in zip(limits, excess_tokens)
        ],
    )
    probabilities = [0.0, 0.25, 0.5, 0.99, 1.0]
    assert_same_rows(
        length_quantiles(histogram, probabilities),
        zip(probabilities, np.quantile(lengths, probabilities, method="inverted_cdf")),
    )


def test_length_statistics_handle_empty_corpus(spark, tokenizer):
    histogram = length_histogram(make_corpus(spark, []), tokenizer)
    assert histogram.count() == 0
    assert_same_rows(truncated_totals(histogram, [8]), [(8, 0, 0, 0)])
    assert_same_rows(length_quantiles(histogram, [0.5]), [(0.5, None)])
