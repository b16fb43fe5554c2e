"""Test near-duplicate clustering against brute-force pairwise edit distances."""

import math
import random
import subprocess
import sys
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from moodtape.cluster import get_target_parallelism
from moodtape.llm import alignment, near_duplicates
from moodtape.llm import corpus as corpus_module
from moodtape.llm.near_duplicates import drop_near_duplicates, find_duplicate_clusters
from moodtape.llm.order_minhash import OrderMinHash
from moodtape.sources import scratch
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, random_text, words
from tests.support import assert_same_rows


def reference_edit_distance(left: list, right: list) -> int:
    offsets = np.arange(len(right) + 1)
    right_words = np.array(right, object)
    row = offsets
    for i, word in enumerate(left, 1):
        row = np.r_[i, np.minimum(row[1:] + 1, row[:-1] + (right_words != word))]
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row[-1])


def apply_random_edits(text: list[str], n_edits: int, seed: object) -> list[str]:
    rng, result = random.Random(seed), list(text)
    for i in sorted(rng.sample(range(len(text)), n_edits), reverse=True):
        new_word = f"new{rng.randrange(10**9)}"
        result[i : i + 1] = rng.choice([[new_word], [], [new_word, text[i]]])
    return result


def reference_near_duplicates(rows: list[tuple]) -> list[tuple]:
    texts = {doc_id: text.lower().split() for doc_id, text in rows}
    word_counts = {doc_id: Counter(text) for doc_id, text in texts.items()}
    cluster_ids = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        max_length = max(len(texts[a]), len(texts[b]))
        if (
            cluster_ids[a] != cluster_ids[b]
            and 5 * (word_counts[a] & word_counts[b]).total() >= 4 * max_length
        ):
            if 5 * reference_edit_distance(texts[a], texts[b]) <= max_length:
                low, high = sorted((cluster_ids[a], cluster_ids[b]))
                cluster_ids = {
                    n: low if label == high else label
                    for n, label in cluster_ids.items()
                }
    return list(cluster_ids.items())


@pytest.mark.parametrize("strip_rows", [1, 3, 8, 1024])
def test_banded_edit_distance_matches_full_matrix(monkeypatch, strip_rows):
    monkeypatch.setattr(alignment, "_STRIP_ROWS", strip_rows)
    rng = random.Random(strip_rows)
    for seed in range(300):
        original = words(seed, rng.randrange(60), rng.choice([2, 5, 100]))
        edited = apply_random_edits(original, rng.randrange(len(original) + 1), seed)[
            rng.choice([0, 0, 7]) :
        ]
        distance = reference_edit_distance(original, edited)
        for limit in {0, max(distance - 1, 0), distance, distance + 1, 200}:
            expected = distance if distance <= limit else None
            assert alignment.edit_distance(original, edited, limit) == expected


def apply_periodic_edits(text: list[str], step: int, seed: object) -> list[str]:
    """Edit every `step`-th word, either replacing all of them or deleting all of them."""
    masked = [None if i % step == step - 1 else word for i, word in enumerate(text)]
    if random.Random(seed).random() < 0.25:
        return [word for word in masked if word]
    return [word or f"new{seed}-{i}" for i, word in enumerate(masked)]


def sketch_overlap(left: list[str], right: list[str]) -> float:
    profiles = OrderMinHash().profile_texts(pa.array([" ".join(left), " ".join(right)]))
    left_buckets, right_buckets = profiles.field("buckets").to_pylist()
    return len(set(left_buckets) & set(right_buckets)) / len(left_buckets)


@pytest.mark.parametrize("edits, recall", [(40, 0.9), (20, 1.0)])
def test_sketch_recall_at_and_above_similarity_threshold(edits, recall):
    texts = [words(seed, 200) for seed in range(300)]
    hits = [
        sketch_overlap(text, apply_random_edits(text, edits, n)) > 0
        for n, text in enumerate(texts)
    ]
    assert np.mean(hits) >= recall


@pytest.mark.parametrize("step", [5, 6, 7])
@pytest.mark.parametrize("length", [10, 20, 200, 1000])
def test_sketch_recall_with_evenly_spaced_edits(length, step):
    texts = [words(seed, length) for seed in range(300)]
    hits = [
        sketch_overlap(text, apply_periodic_edits(text, step, n)) > 0
        for n, text in enumerate(texts)
    ]
    assert np.mean(hits) >= 0.9


def test_sketches_are_sensitive_to_word_order_and_repetition():
    first, second = words(1, 2000), words(2, 2000)
    assert sketch_overlap(first + second, first + second) == 1
    assert sketch_overlap(first + second, second + first) < 3 / 4
    assert sketch_overlap(first[:20] * 3, first[:20] * 30) < 1 / 8


def test_minhash_unpickles_without_package_on_executors(tmp_path):
    script = "import pickle, sys; sys.modules['moodtape'] = None; pickle.load(sys.stdin.buffer)"
    serialized = cloudpickle.dumps(OrderMinHash())
    subprocess.run(
        [sys.executable, "-c", script], input=serialized, cwd=tmp_path, check=True
    )


def test_clustering_handles_duplicates_transitive_chains_and_near_misses(spark):
    texts = [words(seed, 5 + 3 * seed) for seed in range(40)]
    texts += [
        apply_random_edits(text, len(text) // 12, n)
        for n, text in enumerate(texts)
        for _ in range(2)
    ]
    chain = words("chain", 400)
    texts += [chain[start : start + 100] for start in range(0, 300, 9)]
    base = words("base", 100)
    texts += [base, base[:80] + words("in", 20), words("out", 21) + base[21:]]
    texts.append(base[50:] + base[:50])
    random.Random(1).shuffle(texts)
    rows = [
        (n, " ".join(t).upper() if n % 2 else "\n".join(t)) for n, t in enumerate(texts)
    ]
    result = find_duplicate_clusters(make_corpus(spark, rows)).select(
        "doc_id", "class_id"
    )
    assert_same_rows(result, reference_near_duplicates(rows))


def test_end_to_end_recall_at_similarity_threshold(spark):
    texts = [words(seed, [10, 20, 60, 200][seed % 4]) for seed in range(200)]
    texts += [apply_periodic_edits(text, 5, n) for n, text in enumerate(texts)]
    rows = [(n, " ".join(text)) for n, text in enumerate(texts)]
    expected = {
        (n, cluster_id)
        for n, cluster_id in reference_near_duplicates(rows)
        if n != cluster_id
    }
    actual = (
        find_duplicate_clusters(make_corpus(spark, rows))
        .filter("NOT is_first")
        .select("doc_id", "class_id")
    )
    actual = set(map(tuple, actual.collect()))
    assert (
        len(expected) == 200
        and actual <= expected
        and len(actual) >= 0.9 * len(expected)
    )


@pytest.mark.parametrize("own_words", [200, 30])
def test_bucket_sizes_and_pair_counts_stay_bounded_with_shared_passage(
    spark, own_words
):
    # Synthetic data: all texts share one passage, and every tenth has a near-duplicate.
    for count in (500, 2000):
        texts = [
            words("passage", 70) + words(seed, own_words, 10**7)
            for seed in range(count)
        ]
        texts += [apply_random_edits(text, 3, n) for n, text in enumerate(texts[::10])]
        docs = make_corpus(spark, [(n, " ".join(text)) for n, text in enumerate(texts)])
        members = near_duplicates._NearDuplicateSearch(
            docs, OrderMinHash(), scratch.store
        ).members()
        buckets = members.select("node", F.explode("open")).groupBy("col")
        bucket_nodes = buckets.agg(
            F.sort_array(F.collect_list("node")).alias("nodes")
        ).select("nodes")
        sizes = [len(row.nodes) for row in bucket_nodes.distinct().collect()]
        assert max(sizes) <= near_duplicates.CROWDED_ABOVE
        assert sum(math.comb(size, 2) for size in sizes) < 8 * count


@pytest.mark.parametrize("broadcast_bytes", [0, corpus_module.MAX_BROADCAST_BYTES])
def test_clustering_matches_reference_with_skewed_buckets(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(near_duplicates, "PAIRS_PER_SALT", 100)
    monkeypatch.setattr(corpus_module, "MAX_BROADCAST_BYTES", broadcast_bytes)
    template = words("template", 75)
    frequent_text = words("popular", 100)
    texts = [template + words(seed, 25) for seed in range(60)]
    texts += [text[:85] + words(f"end {n}", 15) for n, text in enumerate(texts[:20])]
    texts += [apply_random_edits(frequent_text, 3, seed) for seed in range(150)]
    # Add per-document prefixes and suffixes to the template, within and beyond the edit threshold.
    texts += [
        words(f"a{n}", n % 23) + template + words(f"b{n}", n % 5 * 4)
        for n in range(9, 120)
    ]
    rows = [(n, " ".join(text)) for n, text in enumerate(texts)]
    result = find_duplicate_clusters(make_corpus(spark, rows)).select(
        "doc_id", "class_id"
    )
    assert_same_rows(result, reference_near_duplicates(rows))


def test_copies_with_scattered_edits_match_any_member_of_large_cluster(spark):
    # Synthetic data: many variants of one template, plus copies of some with 12 to 18% of words edited.
    variants = [words("template", 91) + words(seed, 9) for seed in range(450)]
    copies = [
        apply_random_edits(text, 12 + n % 7, n) for n, text in enumerate(variants[:42])
    ]
    rows = [(n, " ".join(text)) for n, text in enumerate(variants + copies)]
    docs = make_corpus(spark, rows)
    assert_same_rows(
        find_duplicate_clusters(docs).select("doc_id", "class_id"),
        reference_near_duplicates(rows),
    )
    assert_same_rows(drop_near_duplicates(docs).select("doc_id"), [(0,)])


def test_deduplication_keeps_one_row_per_cluster_for_edge_cases_and_long_texts(spark):
    long_text = words("long", 60_000)
    rows = [
        *EDGE_CASE_ROWS,
        (1, " ".join(long_text)),
        (2, " ".join(apply_random_edits(long_text, 300, 1))),
        (3, random_text(3, 9)),
    ]
    docs = make_corpus(spark, [*rows, (None, random_text(3, 9))])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected_ids = [9001, None, 9004, 9004, 9005, 1, 3]
    assert_same_rows(
        deduplicated.select("doc_id", "digest"),
        [(doc_id, "digest") for doc_id in expected_ids],
    )


def test_empty_corpus(spark):
    assert find_duplicate_clusters(make_corpus(spark, [])).count() == 0


def test_candidate_pairs_are_unique_across_shared_buckets(spark):
    # Synthetic data: permutations of the same passages, which only alignment can distinguish.
    rng = random.Random(2)
    passages = [words(seed, 8) for seed in range(8)]
    texts = {" ".join(sum(rng.sample(passages, 8), [])) for _ in range(30)}
    docs = make_corpus(spark, list(enumerate(sorted(texts))))
    search = near_duplicates._NearDuplicateSearch(docs, OrderMinHash(), scratch.store)
    members = search.members()
    empty_roots = members.select("digest", F.col("digest").alias("root")).limit(0)
    pairs = search.meetings(search.contestants(members, empty_roots))
    assert pairs.count() == pairs.distinct().count() > 300


def test_pivots_per_text_stay_bounded_across_many_skewed_buckets(spark, monkeypatch):
    # Synthetic data: texts built from a few shared passages.
    monkeypatch.setattr(near_duplicates, "CROWDED_ABOVE", 1)
    rng = random.Random(3)
    passages = [words(seed, 15) for seed in range(12)]
    texts = [sum(rng.sample(passages, 4), []) for _ in range(200)]
    texts += [apply_random_edits(text, 3, n) for n, text in enumerate(texts[::5])]
    rows = [(n, " ".join(text)) for n, text in enumerate(texts)]
    docs = make_corpus(spark, rows)
    members = near_duplicates._NearDuplicateSearch(
        docs, OrderMinHash(), scratch.store
    ).members()
    assert members.agg(F.max(F.size(F.array_distinct("pivots")))).first()[0] <= 4
    assert_same_rows(
        find_duplicate_clusters(docs).select("doc_id", "class_id"),
        reference_near_duplicates(rows),
    )


def collect_candidates(spark, texts: list[list[str]]) -> list:
    docs = make_corpus(spark, [(n, " ".join(text)) for n, text in enumerate(texts)])
    search = near_duplicates._NearDuplicateSearch(docs, OrderMinHash(), scratch.store)
    members = search.members()
    empty_roots = members.select("digest", F.col("digest").alias("root")).limit(0)
    return (
        search.contestants(members, empty_roots)
        .select("digest", "profile.n_words")
        .collect()
    )


def test_buckets_with_identical_members_attach_profiles_once(spark, monkeypatch):
    # Synthetic data: one passage shared by all texts, plus long passages shared by two texts each.
    monkeypatch.setattr(near_duplicates, "CROWDED_ABOVE", 2)
    prefixes = [words("passage", 300) + words(seed, 600, 10**7) for seed in range(10)]
    texts = [prefix + [suffix] for prefix in prefixes for suffix in ("one", "other")]
    rows_per_text = Counter(
        bytes(row.digest) for row in collect_candidates(spark, texts)
    )
    assert list(rows_per_text.values()) == [1] * len(texts)


def test_length_filter_prunes_texts_without_similar_length_candidate(spark):
    text = words("text", 200)
    candidates = collect_candidates(
        spark, [text[:length] for length in (63, 80, 100, 126, 200)]
    )
    assert {row.n_words for row in candidates} == {80, 100}


def test_salt_replication_scales_with_bucket_size_not_pair_count(spark, monkeypatch):
    shuffled = []
    monkeypatch.setattr(near_duplicates, "PAIRS_PER_SALT", 1)
    monkeypatch.setattr(
        near_duplicates, "spread", lambda df, _: shuffled.append(df) or df
    )
    search = near_duplicates._NearDuplicateSearch(
        make_corpus(spark, []), OrderMinHash(), scratch.store
    )
    replication_factors = set()
    for size in (8 * get_target_parallelism(spark), 16 * get_target_parallelism(spark)):
        candidates = spark.range(size).selectExpr(
            "id AS digest",
            "named_struct('n_words', 5, 'parity', array(0L)) AS profile",
            "id AS root",
            f"named_struct('size', {size}, 'key', 1, 'label', 0, 'votes', 1) AS bucket",
            "id AS party",
            "CAST(array() AS array<long>) AS before",
        )
        pairs = search.meetings(candidates)
        assert pairs.count() == pairs.distinct().count() == math.comb(size, 2)
        replication_factors.add(shuffled[-1].count() / (size - 1))
    assert len(replication_factors) == 1


def test_sketches_of_unrelated_texts_are_deleted_from_scratch_storage_early(
    spark, monkeypatch, tmp_path
):
    folders = (str(tmp_path / str(i)) for i in range(100))
    monkeypatch.setattr(scratch, "new_scratch_folder", lambda _: next(folders))
    docs = make_corpus(
        spark, [(n, " ".join(words(n, 100, 10**7))) for n in range(1000)]
    )
    assert (
        near_duplicates._NearDuplicateSearch(
            docs, OrderMinHash(), scratch.store
        ).texts.count()
        == 1000
    )
    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 100 * 1000
