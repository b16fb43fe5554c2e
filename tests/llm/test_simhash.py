"""Test SimHash components against a brute-force, all-pairs reference implementation."""

import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from moodtape.llm import simhash
from moodtape.llm.jobs import simhash_components
from moodtape.sources import scratch
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, random_text, table, words
from tests.support import assert_same_rows


def reference_fingerprint(text: str | None, length: int = 4) -> int:
    tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    starts = range(max(len(tokens) - length + 1, bool(tokens)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(tokens[n : n + length]), 42) for n in starts
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes: list, edges: list[tuple]) -> dict:
    neighbours = {node: [] for node in nodes}
    roots = {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += neighbours[node]
    return roots


def pairs_within_distance(values: list[int], max_distance: int) -> list[tuple]:
    bits = np.array([value % 2**64 for value in values], np.uint64)
    pairs = np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    return [(values[i], values[j]) for i, j in pairs]


def reference_simhash_clusters(rows: list[tuple]) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = reference_connected_components(
        fingerprints, pairs_within_distance(sorted(set(fingerprints)), 4)
    )
    ids_by_root = {root: [] for root in roots.values()}
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        ids_by_root[roots[fingerprint]] += [] if doc_id is None else [doc_id]
    return [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(ids_by_root[roots[fingerprint]], default=None),
        )
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    rows = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
    ).to_pylist()
    expected = reference_simhash_clusters([tuple(row.values()) for row in rows])
    assert_same_rows(simhash_components(spark, sample_dir), expected)


def test_job_matches_reference_on_edge_cases_and_near_duplicates(spark, tmp_path):
    base = words("base", 400)
    texts = [random_text(count, count) for count in range(1, 8)] + [
        "É a B c",
        "é A b C",
        "É\ta b\x0bc ",
    ]
    texts += [" ".join([*base[:pos], "edit", *base[pos + 1 :]]) for pos in range(300)]
    texts += ["a b c d " * 50 + "e", random_text("long", 400_000)]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    make_corpus(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        simhash_components(spark, str(tmp_path)), reference_simhash_clusters(rows)
    )


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    docs = make_corpus(spark, [(1, "one émoji 😀 here")])
    assert docs.filter(simhash.fingerprint("text") == F.xxhash64("text")).count() == 1


@pytest.mark.parametrize(
    "max_bucket, distance", [(1024, 4), (200, 4), (300, 2), (1024, 0)]
)
def test_components_match_all_pairs_for_any_bucket_size(
    spark, monkeypatch, max_bucket, distance
):
    monkeypatch.setattr(simhash, "MAX_BUCKET", max_bucket)
    rng = random.Random(1)

    def flip_bits(value: int, n_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    values = [rng.getrandbits(64) for _ in range(300)]
    values += [flip_bits(value, 1 + i % 6) for i, value in enumerate(values)]
    values += [flip_bits(values[0], rng.randint(2, 5)) for _ in range(1500)]
    values = sorted(set(np.array(values, np.uint64).view(np.int64).tolist()))
    fingerprints_df = scratch.store(table(spark, zip(values), "fingerprint long"))
    edges = simhash.build_fingerprint_edges(
        fingerprints_df, distance, scratch.store
    ).collect()
    pairs = pairs_within_distance(values, distance)
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, pairs)
    assert len(edges) < len(pairs) / 4


def test_drop_similar_keeps_one_row_per_component(spark):
    docs = make_corpus(
        spark,
        [
            *EDGE_CASE_ROWS,
            (2, random_text(1, 900)),
            (1, random_text(1, 900) + " more"),
            (3, "a b"),
        ],
    )
    deduped_df = simhash.drop_similar(docs)
    assert deduped_df.columns == docs.columns
    ids = [9001, None, 9004, 9004, 9005, 1, 3]
    assert_same_rows(
        deduped_df.select("doc_id", "digest"), [(doc_id, "digest") for doc_id in ids]
    )


def test_empty_corpus_has_no_components(spark):
    assert simhash.find_components(make_corpus(spark, [])).count() == 0


def test_job_writes_first_document_per_component(spark, tmp_path):
    docs = make_corpus(
        spark, [(doc_id, random_text(doc_id % 3, 30)) for doc_id in range(12)]
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    simhash_components(spark, str(tmp_path), output_dir=f"{tmp_path}/out")
    deduped_df = spark.read.parquet(f"{tmp_path}/out/distinct_documents")
    assert_same_rows(deduped_df, docs.filter("doc_id < 3"))


def test_incremental_run_prefers_existing_documents(spark, tmp_path):
    old = [(10, random_text(1, 900)), (11, random_text(2, 30)), (12, None)]
    new = [
        (1, random_text(1, 900) + " more"),
        (2, random_text(3, 30)),
        (3, random_text(3, 30)),
        (4, ""),
        old[1],
    ]
    for name, rows in (("old", old), ("new", new)):
        make_corpus(spark, rows).write.parquet(f"{tmp_path}/{name}/documents.parquet")
    simhash_components(spark, f"{tmp_path}/old", output_dir=f"{tmp_path}/one")
    paths = {
        "output_dir": f"{tmp_path}/two",
        "fingerprints_path": f"{tmp_path}/one/fingerprints",
    }
    result = simhash_components(spark, f"{tmp_path}/new", **paths).drop("fingerprint")
    assert_same_rows(
        result, zip([10, 11, 12, 1, 2, 3, 4, 11], [10, 11, 12, 10, 2, 2, 12, 11])
    )
    deduped_df = spark.read.parquet(f"{tmp_path}/two/distinct_documents")
    assert_same_rows(deduped_df, make_corpus(spark, [new[1]]))
    with pytest.raises(ValueError, match="had 4 words"):
        simhash_components(spark, f"{tmp_path}/new", shingle_words=5, **paths)


def test_new_document_merges_two_existing_components(spark):
    new_hash = int(np.uint64(reference_fingerprint("a b c d")).view(np.int64))
    rows = [
        (7, new_hash ^ 0x0F, b"", 4),
        (8, new_hash ^ 0xF0, b"", 4),
        (9, new_hash ^ 0x1F00, b"", 4),
    ]
    existing_df = table(
        spark, rows, "doc_id long, fingerprint long, digest binary, shingle_words int"
    )
    result = simhash.find_components(
        make_corpus(spark, [(1, "a b c d")]), earlier=existing_df
    )
    assert_same_rows(
        result.select("doc_id", "component_id"), [(1, 7), (7, 7), (8, 7), (9, 9)]
    )
