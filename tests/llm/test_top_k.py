"""Test bit-sliced top-k search against brute-force inner products."""

import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from moodtape.llm.top_k import quantise, top_inner_products
from tests.llm.support import table
from tests.support import assert_same_rows

EDGE_CASE_VECTORS = [
    (1000, None),
    (1010, [0.5, None, 0.5]),
    (1020, [math.nan, 1.0]),
    (1030, [-math.inf]),
    (None, [9.0, 9.0]),
    (1040, []),
    (1050, [0.0] * 6),
    (1060, [-0.25]),
    (1071, [3e9, -2e9]),
    (1080, [0.5, -0.5]),
    (1080, [0.5, -0.5]),
    (-10, [0.1] * 9),
]


def reference_top_k(rows: list[tuple], k: int) -> list[tuple]:
    valid_rows = [
        (vec_id, tuple(math.floor(1024 * x) for x in vector))
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    expected = []
    for query_id, query in {row for row in valid_rows if row[0] % 10 == 0}:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, codes)), vec_id)
            for vec_id, codes in valid_rows
            if vec_id != query_id
        )
        expected += [
            (query_id, n, vec_id, -s) for n, (s, vec_id) in enumerate(scored[:k], 1)
        ]
    return expected


def search(spark, rows, k, **options):
    vectors = quantise(
        table(spark, rows, "vec_id long, embedding array<double>, score int")
    )
    return top_inner_products(vectors, vectors.filter("vec_id % 10 = 0"), k, **options)


@pytest.mark.parametrize("levels", [2, 2000])
@pytest.mark.parametrize("options", [{}, {"block_values": 700, "block_queries": 9}])
def test_matches_reference_with_many_or_few_ties(spark, levels, options):
    values = np.random.default_rng(levels).integers(-levels, levels, (300, 6)) / levels
    rows = list(enumerate(values.tolist())) + EDGE_CASE_VECTORS
    assert_same_rows(search(spark, rows, 10, **options), reference_top_k(rows, 10))


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(0, []), (1, [])], EDGE_CASE_VECTORS]
)
def test_handles_fewer_than_k_candidates(spark, rows):
    assert_same_rows(search(spark, rows, 10), reference_top_k(rows, 10))


def test_raises_on_64_bit_score_overflow(spark):
    with pytest.raises(PythonException, match="OverflowError"):
        search(spark, [(0, [1e9, 1e9]), (1, [1e9, 1e9])], 1).collect()
