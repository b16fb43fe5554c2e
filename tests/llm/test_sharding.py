"""Test sharding against an item-by-item best-fit decreasing bin packing reference."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from moodtape.cluster import session_settings
from moodtape.llm.bin_packing import pack_by_capacity, pack_evenly
from moodtape.llm.jobs import even_shards
from moodtape.llm.sharding import assign_shards, write_shards
from tests.llm.support import EDGE_CASE_ROWS, make_corpus, random_text
from tests.support import assert_same_rows, to_sorted_pandas

ROWS = [(n, random_text(n % 700, n % 700 % 90)) for n in range(900)] + EDGE_CASE_ROWS
ROWS += [(n, f"{n}") for n in range(1000, 1600)]


def reference_bin_packing(sizes: list[int], capacity: int) -> list[list[int]]:
    bins = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [items for items in bins if sum(items) + size <= capacity]
        if candidate_bins:
            max(candidate_bins, key=sum).append(size)
        else:
            bins.append([size])
    return bins


def bin_contents(plan) -> list[list[int]]:
    bins = defaultdict(list)
    for placement in plan:
        bins[placement.bin] += [placement.size] * placement.count
    return [bins[bin_id] for bin_id in sorted(bins)]


@pytest.mark.parametrize("seed", range(20))
def test_histogram_packing_matches_per_item_packing(seed):
    rng = random.Random(seed)
    sizes = rng.choices(range(1, rng.choice([5, 40, 130])), k=300)
    assert bin_contents(
        pack_by_capacity(Counter(sizes).items(), 100)
    ) == reference_bin_packing(sizes, 100)


@pytest.mark.parametrize(
    "histogram, loads",
    [
        ([], []),
        ([(5, 2)], [5, 5]),
        ([(7, 9)], [14, 14, 14, 21]),
        ([(1000, 1), (3, 10), (1, 3)], [10, 11, 12, 1000]),
    ],
)
def test_even_packing_into_four_bins(histogram, loads):
    assert sorted(map(sum, bin_contents(pack_evenly(histogram, 4)))) == loads


def test_balanced_shards_colocate_duplicates_regardless_of_partitioning(
    spark, tmp_path
):
    docs = make_corpus(spark, ROWS)
    assignment = assign_shards(docs, n_shards=16)
    assignment_pdf = to_sorted_pandas(assignment, "shard", "slot")
    shard_sizes = assignment_pdf.groupby("shard")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(16))
        and shard_sizes.max() - shard_sizes.min() <= 10
    )
    assert (assignment_pdf.groupby("digest").shard.nunique() == 1).all()
    assert (assignment_pdf.slot == assignment_pdf.groupby("shard").cumcount()).all()
    settings = {
        "spark.sql.shuffle.partitions": "13",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        assert_same_rows(assign_shards(docs.repartition(5), n_shards=16), assignment)
    write_shards(docs, assignment, f"{tmp_path}/shards")
    written = spark.read.parquet(f"{tmp_path}/shards")
    assert_same_rows(written.select("doc_id", "text"), ROWS)


def test_fixed_capacity_shards_match_reference(spark):
    rows = [*ROWS, (5000, random_text("long", 100_000))]
    bytes_by_text = Counter()
    for _, text in rows:
        bytes_by_text[text or ""] += len((text or "").encode()) + 1
    shard_sizes = (
        assign_shards(make_corpus(spark, rows), capacity=3000)
        .groupBy("shard")
        .sum("size")
    )
    assert_same_rows(
        shard_sizes,
        enumerate(map(sum, reference_bin_packing(list(bytes_by_text.values()), 3000))),
    )


def test_accepts_empty_corpus_and_rejects_conflicting_options(spark):
    assert assign_shards(make_corpus(spark, []), n_shards=16).count() == 0
    with pytest.raises(ValueError):
        assign_shards(make_corpus(spark, []), n_shards=4, capacity=100)


def test_job_returns_metadata_for_every_row_and_balances_shard_sizes(spark, tmp_path):
    make_corpus(spark, ROWS).write.parquet(f"{tmp_path}/documents.parquet")
    result = even_shards(spark, str(tmp_path)).toArrow()
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in ROWS]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in encoded_rows
    ]
    assert_same_rows(result.drop_columns(["shard", "slot"]), expected)
    shards = to_sorted_pandas(result, "slot").groupby("shard")
    assert list(shards.groups) == list(range(16))
    assert all(slots.tolist() == list(range(len(slots))) for _, slots in shards.slot)
    assert shards["size"].sum().max() < 1.01 * shards["size"].sum().min()
