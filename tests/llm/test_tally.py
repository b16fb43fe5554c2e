"""Test shared-key aggregation against in-memory reference counts."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from moodtape.llm import tally
from tests.llm.support import table


@pytest.mark.parametrize("n_labels, per_key", [(2, False), (2, True), (10**9, False)])
def test_adds_shared_key_counts_and_labels_to_rows(
    spark, monkeypatch, n_labels, per_key
):
    monkeypatch.setattr(tally, "CHUNK_KEYS", 100)
    rng = random.Random(n_labels)
    rows = [
        (n, rng.sample(range(-900, 900), n % 7) + [2**63 - 1] * (n % 2))
        for n in range(600)
    ]
    label_counts = defaultdict(Counter)
    for row_id, keys in rows:
        for key in keys:
            label_counts[key][row_id % n_labels] += 1
    input_df = table(spark, rows, "n long, keys array<long>")
    label = F.col("n") % n_labels
    weight = F.size("keys")
    label = F.array_repeat(label, weight) if per_key else label
    result = tally.with_shared_keys(
        input_df, "n", F.col("keys"), label, weight
    ).collect()
    assert sorted((row.n, row["keys"]) for row in result) == rows
    for row in result:
        sizes = sorted((label_counts[key].total(), key) for key in row["keys"])
        assert [(item.size, item.key) for item in row.shared] == [
            (n, k) for n, k in sizes if n > 1
        ]
        for size, key, label, votes in row.shared:
            assert 1 <= votes <= label_counts[key][label] and (votes == size) == (
                len(label_counts[key]) == 1
            )
            assert len(label_counts[key]) < size or label == min(label_counts[key])


def test_key_source_columns_can_be_dropped(spark):
    input_df = table(spark, [(1, "7 8"), (2, "8 9")], "n long, text string")
    keys = F.split("text", " ").cast("array<long>")
    result = tally.with_shared_keys(
        input_df, "n", keys, F.col("n"), F.size(keys), drop=["text"]
    )
    assert sorted(result.collect()) == [(1, [(2, 8, 1, 1)]), (2, [(2, 8, 1, 1)])]
