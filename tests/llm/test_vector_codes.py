"""Test product quantisation against a brute-force reference implementation."""

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from moodtape.llm import vector_codes
from moodtape.llm.jobs import compress_vectors
from moodtape.llm.vector_codes import ProductQuantiser
from tests.llm.support import table
from tests.support import assert_same_rows

SCHEMA = "vec_id long, embedding array<float>, label int"
INVALID_VECTORS = [
    (-1, None, 0),
    (-2, [1.0, None], 0),
    (-3, [math.nan], 0),
    (-4, [-math.inf], 0),
]


def reference_vector_codes(rows: list[tuple], n_entries: int = 256) -> list[tuple]:
    valid_rows = [
        r
        for r in rows
        if r[1] is not None and None not in r[1] and np.isfinite(r[1]).all()
    ]
    valid_rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    dim = 4 * math.ceil(max(len(vector) for _, vector, _ in valid_rows) / 4)
    quantised = [
        [math.floor(1024 * float(np.float32(x))) for x in vector]
        for _, vector, _ in valid_rows
    ]
    matrix = np.array(
        [vector + [0] * (dim - len(vector)) for vector in quantised], np.int64
    )
    codes, errors, components = [], 0, []
    for subvectors in np.hsplit(matrix, 4):
        codebook = subvectors[:n_entries].copy()
        for is_last in [False] * 4 + [True]:
            distances = ((subvectors[:, None] - codebook) ** 2).sum(axis=2)
            nearest = distances.argmin(axis=1)
            for entry in [] if is_last else set(nearest):
                codebook[entry] = (
                    subvectors[nearest == entry].sum(axis=0) // (nearest == entry).sum()
                )
        codes.append(nearest.tolist())
        errors += distances.min(axis=1)
        components += map(str, codebook.ravel())
    digest = hashlib.sha256(",".join(components).encode()).hexdigest()
    error_by_label = Counter()
    for (_, _, label), error in zip(valid_rows, errors.tolist()):
        error_by_label[label] += error
    return [
        (vec_id, bytes(code).hex(), error, error_by_label[label], digest)
        for (vec_id, _, label), code, error in zip(
            valid_rows, zip(*codes), errors.tolist()
        )
    ]


def random_rows(count: int, dim: int) -> list[tuple]:
    vectors = np.random.default_rng(count).normal(0, 0.2, (count, dim)).tolist()
    return [
        (vec_id, vector, [None, 0, 0, 1][vec_id % 4])
        for vec_id, vector in enumerate(vectors)
    ]


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    expected = reference_vector_codes([tuple(row.values()) for row in rows])
    assert_same_rows(compress_vectors(spark, sample_dir), expected)


@pytest.mark.parametrize("count, n_entries", [(3000, 256), (3000, 5), (7, 256)])
def test_handles_ties_duplicates_and_edge_cases(
    spark, tmp_path, monkeypatch, count, n_entries
):
    monkeypatch.setattr(vector_codes, "_DICTIONARY_VALUES", 1000)
    rows = random_rows(count, 9)
    rows += [
        *INVALID_VECTORS,
        (None, [0.5], None),
        (1, [], 2),
        rows[0],
        (2, [-1e-9, 3e4], 1),
    ]
    rows += [(10_000 + i, rows[3][1], 3) for i in range(count // 2)]
    table(spark, rows, SCHEMA).repartition(5).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    result = compress_vectors(spark, str(tmp_path), n_entries=n_entries)
    assert_same_rows(result, reference_vector_codes(rows, n_entries))


def test_round_trip_matches_reported_error_and_overwrites_conflicting_columns(spark):
    conflicting_columns = dict.fromkeys(["code", "sums"], F.lit("x"))
    vectors = table(spark, random_rows(600, 8), SCHEMA).withColumns(conflicting_columns)
    quantiser = ProductQuantiser.fit(vectors)
    decoded = quantiser.decode(quantiser.encode(vectors))
    assert decoded.columns == [*vectors.columns, "error", "decoded"]
    for row in decoded.collect():
        residuals = np.floor(1024 * np.array(row.embedding)) - np.floor(
            1024 * np.array(row.decoded)
        )
        assert len(row.code) == 4 and (residuals**2).sum() == row.error


@pytest.mark.parametrize("rows", [[], INVALID_VECTORS, [(1, [], None), (2, [], None)]])
def test_handles_empty_or_invalid_training_data(spark, tmp_path, rows):
    table(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = [
        (vec_id, "00000000", 0, 0) for vec_id, vector, _ in rows if vector == []
    ]
    assert_same_rows(
        compress_vectors(spark, str(tmp_path)).drop("codebooks_sha256"), expected
    )


def test_raises_on_64_bit_distance_overflow(spark):
    with pytest.raises(OverflowError, match="smaller scale"):
        ProductQuantiser.fit(table(spark, [(1, [1e30] * 4, 0)], SCHEMA))


def test_stored_codebooks_decode_stored_codes_and_encode_new_vectors(spark, tmp_path):
    rows = random_rows(600, 8)
    codebooks_path = f"{tmp_path}/out/codebooks"
    for name, input_rows in (
        ("old", rows),
        ("new", rows[300:]),
        ("longer", random_rows(1, 9)),
    ):
        table(spark, input_rows, SCHEMA).write.parquet(
            f"{tmp_path}/{name}/embeddings.parquet"
        )
    old = compress_vectors(spark, f"{tmp_path}/old", output_dir=f"{tmp_path}/out")
    new = compress_vectors(spark, f"{tmp_path}/new", codebooks_path=codebooks_path)
    assert_same_rows(
        new.drop("label_error"), old.filter("vec_id >= 300").drop("label_error")
    )

    quantiser = ProductQuantiser.from_table(spark.read.parquet(codebooks_path))
    decoded = quantiser.decode(spark.read.parquet(f"{tmp_path}/out/codes")).orderBy(
        "vec_id"
    )
    vectors = np.array([row[1] for row in rows], np.float32), [
        r.decoded for r in decoded.collect()
    ]
    residuals = np.subtract(*np.floor(1024 * np.array(vectors)))
    assert (residuals**2).sum() == old.agg(F.sum("error")).first()[0]
    assert (
        quantiser.decode(table(spark, [(None,)], "code binary")).first().decoded is None
    )
    with pytest.raises(PythonException, match="codes of 4 bytes"):
        quantiser.decode(table(spark, [(b"abc",)], "code binary")).collect()
    with pytest.raises(PythonException, match="cover 8 components, not 9"):
        quantiser.encode(
            spark.read.parquet(f"{tmp_path}/longer/embeddings.parquet")
        ).collect()


def test_empty_codebooks_can_be_stored(spark):
    codebooks_df = ProductQuantiser.fit(table(spark, [], SCHEMA)).as_table(spark)
    assert ProductQuantiser.from_table(codebooks_df).codebooks.shape == (4, 0, 0)
