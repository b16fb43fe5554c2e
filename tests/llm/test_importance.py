"""Test importance resampling against a reference that builds and hashes every n-gram."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from moodtape.llm import word_automaton
from moodtape.llm.importance import Resampling, rank_documents, resample
from moodtape.llm.jobs import importance_draw
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    physical_plan,
    random_text,
    table,
)
from tests.support import assert_same_rows

COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def reference_tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").encode().lower()
    )


def ngram_crcs(text: str | None, max_words: int) -> list[int]:
    tokens = reference_tokenize(text)
    ngrams = [
        tokens[n : n + size]
        for n in range(len(tokens))
        for size in range(1, max_words + 1)
    ]
    sizes = [*range(1, max_words + 1)] * len(tokens)
    return [
        zlib.crc32(b" ".join(ngram))
        for ngram, size in zip(ngrams, sizes)
        if len(ngram) == size
    ]


def reference_importance_scores(
    rows: list[tuple], target: list[str], config: Resampling
) -> list[tuple]:
    def hash_to_buckets(text: str | None) -> list[int]:
        return [crc % config.n_buckets for crc in ngram_crcs(text, config.ngram_words)]

    source_counts = Counter(
        bucket for _, text in rows for bucket in hash_to_buckets(text)
    )
    target_counts = Counter(
        bucket for text in target for bucket in hash_to_buckets(text)
    )
    source_total = source_counts.total() + config.n_buckets
    target_total = target_counts.total() + config.n_buckets
    ratios = {
        b: (target_counts[b] + 1)
        * source_total
        / ((source_counts[b] + 1) * target_total)
        for b in source_counts
    }
    scored = []
    for doc_id, text in rows:
        log_ratios = [
            math.floor(1000 * math.log(ratios[bucket]))
            for bucket in hash_to_buckets(text)
        ]
        weight = sum(log_ratios) // max(len(log_ratios), 1)
        hash_key = f"{config.seed}:{'' if doc_id is None else doc_id}"
        hash_value = int(hashlib.sha256(hash_key.encode()).hexdigest()[:8], 16)
        score = weight + math.floor(
            -1000 * math.log(-math.log((hash_value + 0.5) / 2**32))
        )
        scored.append([doc_id, len(log_ratios), weight, score, None])
    eligible = [
        r
        for r, (_, text) in zip(scored, rows)
        if len(reference_tokenize(text)) >= config.min_words
    ]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: len(eligible) * config.percent // 100], 1):
        row[4] = rank
    return scored


@pytest.mark.parametrize("max_word_bytes", [0, 3, 1000])
def test_combined_crcs_match_directly_hashed_ngrams(monkeypatch, max_word_bytes):
    monkeypatch.setattr(word_automaton, "MAX_WORD_BYTES", max_word_bytes)
    rng = random.Random(1)
    fragments = [*"aab  Z09_@[`{/:\x7f\x00\n\x85\xa0É😀", "a a", "ab" * 600]
    texts = [None, "", "..."] + [
        "".join(rng.choices(fragments, k=n % 40)) for n in range(400)
    ]
    crcs, offsets, n_words = word_automaton.compute_ngram_crcs(pa.array(texts), 3)
    assert [doc_crcs.tolist() for doc_crcs in np.split(crcs, offsets[1:-1])] == [
        ngram_crcs(t, 3) for t in texts
    ]
    assert n_words.tolist() == [len(reference_tokenize(text)) for text in texts]


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    rows = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    target = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    result = importance_draw(spark, sample_dir)
    assert result.dtypes == [(name, "bigint") for name in COLUMNS]
    assert_same_rows(
        result,
        reference_importance_scores(
            [tuple(r.values()) for r in rows], target, Resampling()
        ),
    )
    assert "text" not in physical_plan(result)


@pytest.mark.parametrize("method", [Resampling(), Resampling(100, 0, 3, 70_000, 3)])
def test_ranking_handles_ties_edge_cases_and_very_long_texts(spark, method):
    rows = [(doc_id, random_text("same", 20)) for doc_id in range(3000)]
    rows += [
        *EDGE_CASE_ROWS,
        (-1, random_text(1, 19)),
        (-2, random_text(2, 300_000)),
        (-3, "x" * 3_000_000 + " y"),
    ]
    rows += [(None, random_text("same", 20)), rows[0]]
    target = [random_text("same", 5), None, random_text(3, 50)]
    ranked = rank_documents(
        make_corpus(spark, rows), table(spark, zip(target), "text string"), method
    )
    assert_same_rows(
        ranked.select(COLUMNS), reference_importance_scores(rows, target, method)
    )


def test_resample_favors_target_distribution_and_preserves_columns(spark):
    docs = make_corpus(
        spark,
        [(n, random_text(n, 60, 30 if n % 10 == 0 else 100_000)) for n in range(1000)],
    )
    target = table(spark, [(random_text("target", 20_000, 30),)], "text string")
    sampled = resample(docs, target, Resampling(percent=10))
    assert sampled.columns == docs.columns and sampled.count() == 100
    assert sampled.filter("doc_id % 10 = 0").count() > 60


@pytest.mark.parametrize(
    "rows, target", [([], ["a"]), ([(1, random_text(1, 30))], []), ([(1, "")], [])]
)
def test_empty_tables(spark, rows, target):
    ranked = rank_documents(
        make_corpus(spark, rows), table(spark, zip(target), "text string")
    )
    assert_same_rows(
        ranked.select(COLUMNS), reference_importance_scores(rows, target, Resampling())
    )


def test_job_writes_sampled_documents(spark, tmp_path):
    docs = make_corpus(
        spark,
        [(doc_id, random_text(doc_id, 30)) for doc_id in range(40)] + EDGE_CASE_ROWS,
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [(random_text(1, 30),)], "text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    sampled = importance_draw(
        spark, str(tmp_path), output_dir=f"{tmp_path}/out"
    ).dropna()
    written = spark.read.parquet(f"{tmp_path}/out/drawn_documents")
    assert written.count() == 10
    assert_same_rows(written, docs.join(sampled, "doc_id", "left_semi"))


def test_saved_gains_reproduce_scores_on_later_batch(spark, tmp_path):
    rows = [
        (doc_id, random_text(doc_id, 30, 200)) for doc_id in range(40)
    ] + EDGE_CASE_ROWS
    target = [random_text(1, 90, 50)]
    batch_dir = f"{tmp_path}/later"
    gains_path = f"{tmp_path}/out/gains"
    make_corpus(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    make_corpus(spark, rows[20:]).write.parquet(f"{batch_dir}/documents.parquet")
    table(spark, zip(target), "text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    importance_draw(spark, str(tmp_path), output_dir=f"{tmp_path}/out")

    scored = [
        row[:4] for row in reference_importance_scores(rows, target, Resampling())[20:]
    ]
    top_rows = sorted(scored[:20], key=lambda row: (-row[3], row[0]))[:5]
    expected = [
        (*row, top_rows.index(row) + 1 if row in top_rows else None) for row in scored
    ]
    assert_same_rows(importance_draw(spark, batch_dir, gains_path=gains_path), expected)
    with pytest.raises(ValueError, match="10000 buckets of up to 2 words"):
        importance_draw(
            spark, batch_dir, Resampling(ngram_words=3), gains_path=gains_path
        )
