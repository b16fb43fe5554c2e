"""Test the quality classifier on held-out labels and edge-case input."""

import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from moodtape.llm import jobs, quality
from moodtape.llm.network import fit_temperature, fit_network
from moodtape.llm.quality import QualityModel, learn_word_vectors
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, random_text, table
from tests.support import assert_same_rows, to_sorted_pandas


def make_labels(spark, rows):
    return table(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def scores(spark, sample_dir):
    return to_sorted_pandas(jobs.quality_scores(spark, sample_dir), "doc_id")


def test_held_out_accuracy(spark, sample_dir, scores):
    labeled = scores[scores.held_out].merge(
        to_sorted_pandas(jobs.read_table(spark, sample_dir, "labels"))
    )
    assert (labeled.predicted == labeled.quality).mean() >= 0.95
    assert labeled.predicted[labeled.quality == 0].mean() <= 0.2
    assert scores.score.between(0, 1).all()


def test_held_out_labels_and_extra_columns_do_not_affect_scores(
    spark, sample_dir, scores, tmp_path
):
    is_held_out = F.col("doc_id").isin(scores.doc_id[scores.held_out].tolist())
    flipped_quality = F.when(is_held_out, 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    flipped_labels = jobs.read_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped_quality
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = jobs.read_table(spark, sample_dir, "documents").select("doc_id", "text")
    docs.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    rescored = to_sorted_pandas(jobs.quality_scores(spark, str(tmp_path)), "doc_id")
    assert np.allclose(rescored.score, scores.score, atol=1e-8)


def test_scoring_handles_edge_cases_and_does_not_truncate_long_texts(spark):
    junk = " ".join(
        f"{word}!!!" for word in random_text("junk", 100_000, 50).upper().split()
    )
    rows = [(n, random_text(n, 80, 500)) for n in range(60)]
    rows += [(n, junk[n * 300 : n * 300 + 600]) for n in range(60, 100)]
    labels = [(n, int(n < 60)) for n in range(100)]
    labels += [(1, 1), (2, None), (None, 0), (9004, 0), (3, 7)]
    docs = make_corpus(
        spark, [*rows, *EDGE_CASE_ROWS, (200, f"{random_text(200, 2000, 500)} {junk}")]
    )
    model = QualityModel.fit(docs, make_labels(spark, labels), max_examples=80)
    scored = model.score(docs).select("doc_id", "score").collect()
    assert len(scored) == docs.count() and all(0 <= score <= 1 for _, score in scored)
    score_by_id = dict(scored)
    assert [score_by_id[n] > 0.7 for n in range(100)] == [n < 60 for n in range(100)]
    assert (
        score_by_id[200] < 0.3
        and score_by_id[9001] == score_by_id[9002] == score_by_id[9003]
    )
    regular_docs = docs.where("doc_id < 1000")
    assert_same_rows(model.keep_good(regular_docs, 0.7), docs.where("doc_id < 60"))


def test_model_fit_on_empty_tables_returns_neutral_scores(spark):
    model = QualityModel.fit(make_corpus(spark, []), make_labels(spark, []))
    assert {
        row.score for row in model.score(make_corpus(spark, EDGE_CASE_ROWS)).collect()
    } == {0.5}
    assert model.score(make_corpus(spark, [])).collect() == []


def test_word_vectors_use_all_documents_regardless_of_partitioning(spark):
    docs = make_corpus(spark, [(n, random_text(n, 30, 40)) for n in range(50)])
    vectors = learn_word_vectors(docs)
    assert np.array_equal(vectors, learn_word_vectors(docs.repartition(7)))
    assert not np.array_equal(vectors, learn_word_vectors(docs.where("doc_id != 49")))


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(1).uniform(-1, 1, (1500, 2))
    labels = (features[:, 0] * features[:, 1] > 0).astype(float)
    network = fit_network(features[:1000], labels[:1000], seed=1)
    assert (
        np.mean((network.probabilities(features[1000:]) > 0.5) == labels[1000:]) > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def reference_feature_slots(text: str | None) -> list[list[int]]:
    """Return the hashed feature slots for a text's words and for their word shapes."""

    def hash_to_slot(word: bytes, n_slots: int) -> int:
        return int.from_bytes(xxhash.xxh3_128_digest(word)[:8], "little") % n_slots

    def to_shape(word: bytes) -> bytes:
        for pattern, replacement in (
            (rb"[a-z\x80-\xff]", b"a"),
            (b"[A-Z]", b"A"),
            (b"[0-9]", b"0"),
        ):
            word = re.sub(pattern, replacement, word)
        return re.sub(rb"(?s)(.)\1+", rb"\1", word)

    tokens = (text or "").encode().split()
    shape_slots = [
        quality.WORD_SLOTS + hash_to_slot(to_shape(word), quality.SHAPE_SLOTS)
        for word in tokens
    ]
    return [[hash_to_slot(word, quality.WORD_SLOTS) for word in tokens], shape_slots]


def test_vectors_pooling_and_scores_match_per_word_reference(spark):
    rows = [
        (n, random_text(n, 30, 40) + " BUY!! Now, 24/7" * (n % 2 * 5))
        for n in range(40)
    ] + EDGE_CASE_ROWS
    model = QualityModel.fit(
        make_corpus(spark, rows), make_labels(spark, [(n, n % 2) for n in range(40)])
    )

    index_vectors = np.zeros(model.vectors.T.shape)
    contexts = np.zeros(model.vectors.T.shape)
    for dimensions, sign in zip(quality._build_index_dimensions(), (1, 1, -1, -1)):
        index_vectors[np.arange(len(index_vectors)), dimensions] = sign
    for slots in (slots for _, text in rows for slots in reference_feature_slots(text)):
        for left, right in zip(slots, slots[1:]):
            contexts[left] += index_vectors[right]
            contexts[right] += index_vectors[left][::-1]
    vectors = (
        contexts / np.maximum(np.linalg.norm(contexts, axis=1, keepdims=True), 1)
        + index_vectors / 4
    )
    assert np.allclose(model.vectors.T, vectors, atol=1e-6)

    def reference_score(text: str | None) -> float:
        tokens = (text or "").encode().split()
        net = model.network
        trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
        repeat_indices = [
            i for i, trigram in enumerate(trigrams) if trigram in trigrams[:i]
        ]
        pools = [
            pool
            for slots in reference_feature_slots(text)
            for pool in (slots, [slots[n] for n in repeat_indices])
        ]
        means = [vectors[pool].sum(axis=0) / max(len(tokens), 1) for pool in pools]
        features = np.append(means, max(len(tokens), 1) ** -0.5) - net.centre
        hidden = np.maximum(features @ net.hidden_weights + net.hidden_bias, 0)
        logit = hidden @ net.output_weights + net.output_bias[0]
        return float(1 / (1 + np.exp(-logit / net.temperature)))

    actual = model.score(make_corpus(spark, rows)).select("doc_id", "text", "score")
    assert_same_rows(
        actual, [(*row, reference_score(row[1])) for row in rows], tolerance=1e-5
    )
