"""Integer product quantisation that compresses vectors to one byte per subvector.

After Jégou, Douze and Schmid, "Product Quantization for Nearest Neighbor Search", 2011. A vector is
split into subvectors, and each is replaced by the index of the nearest centroid in its codebook.

Quantised dimensions have low cardinality regardless of batch size, so each one is
dictionary-encoded. Squared differences between its distinct values and all centroids are
precomputed, and subvector distances are summed from these lookup tables.

Each training iteration is one pass over all vectors. Tasks emit only per-centroid sums and counts,
and integer arithmetic makes the result independent of partitioning.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtape.cluster import collect_aggregates
from moodtape.llm import batches

# Chunk sizes: components dictionary-encoded together, and rows per distance computation.
_DICTIONARY_VALUES = 1 << 16
_DISTANCE_BATCH_ROWS = 256


def filter_valid_embeddings(vectors: DataFrame) -> DataFrame:
    """Keep rows whose `embedding` is not null and has no null, NaN or infinite component."""
    return vectors.filter(
        F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    )


def _quantise_subvectors(
    vectors: pa.ListArray, n_parts: int, sub_dim: int, scale: int
) -> np.ndarray:
    """Scale, floor and zero-pad the vectors into an array of shape (n_parts, n_rows, sub_dim)."""
    values = np.floor(vectors.flatten().to_numpy(False).astype(np.float64) * scale)
    if n_parts * sub_dim * (2 * np.abs(values).max(initial=0)) ** 2 >= 2.0**63:
        raise OverflowError(
            "Squared distances would exceed 64 bits. Choose a smaller scale."
        )
    lengths = vectors.value_lengths().to_numpy()
    if lengths.max(initial=0) > n_parts * sub_dim:
        raise ValueError(
            f"The codebooks cover {n_parts * sub_dim} components, not {lengths.max()}."
        )
    matrix = np.zeros((len(vectors), n_parts * sub_dim), np.int64)
    matrix[np.arange(n_parts * sub_dim) < lengths[:, None]] = values
    return matrix.reshape(len(vectors), n_parts, sub_dim).swapaxes(0, 1)


def _iter_squared_distances(
    subvectors: np.ndarray, codebook: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield squared distances from the subvectors to all centroids, in batches of rows."""
    dictionaries = [
        np.unique(dimension, return_inverse=True) for dimension in subvectors.T
    ]
    tables = [
        (values[:, None] - coords) ** 2
        for (values, _), coords in zip(dictionaries, codebook.T)
    ]
    for start in range(0, len(subvectors), _DISTANCE_BATCH_ROWS):
        distances = np.zeros(
            (min(_DISTANCE_BATCH_ROWS, len(subvectors) - start), len(codebook)),
            np.int64,
        )
        for table, (_, codes) in zip(tables, dictionaries):
            distances += table[codes[start : start + _DISTANCE_BATCH_ROWS]]
        yield distances


def _find_nearest_centroids(subvectors: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return a (2, n) array of nearest centroid indices (lowest on ties) and squared distances."""
    chunk_size = max(_DICTIONARY_VALUES // max(subvectors.shape[1], 1), 1)
    nearest = [
        (distances.argmin(axis=1), distances.min(axis=1))
        for start in range(0, len(subvectors), chunk_size)
        for distances in _iter_squared_distances(
            subvectors[start : start + chunk_size], codebook
        )
    ]
    return np.hstack([np.empty((2, 0), np.int64), *nearest])


class ProductQuantiser(NamedTuple):
    """A quantiser with `codebooks` of shape (n_parts, n_entries, sub_dim), scaled by `scale`."""

    codebooks: np.ndarray
    scale: int

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        n_parts: int = 4,
        n_entries: int = 256,
        n_iterations: int = 4,
        scale: int = 1024,
    ) -> "ProductQuantiser":
        """Fit the codebooks with k-means on all valid rows of `vectors` (`vec_id`, `embedding`).

        Centroids are initialised from the `n_entries` rows with the lowest ids, or all rows if
        there are fewer. Null ids sort last, and ties are broken by embedding. Each iteration sets
        every centroid to the floored mean of its cluster; empty clusters keep their centroid.

        Vectors are zero-padded to the maximum length, rounded up to a multiple of `n_parts`. Rows
        are not deduplicated. Empty input gives empty codebooks. Raises an error if components are
        large enough for a squared distance to overflow 64 bits.
        """
        if n_parts < 1 or not 1 <= n_entries <= 256:
            raise ValueError(
                "A code has at least one part, and a part has 1 to 256 entries."
            )
        rows = filter_valid_embeddings(vectors).select("vec_id", "embedding")
        sub_dim = math.ceil(
            (collect_aggregates(rows, size=F.max(F.size("embedding")))["size"] or 0)
            / n_parts
        )
        seed_rows = (
            rows.orderBy(F.asc_nulls_last("vec_id"), "embedding")
            .limit(n_entries)
            .toArrow()
        )
        initial_codebooks = _quantise_subvectors(
            seed_rows["embedding"].combine_chunks(), n_parts, sub_dim, scale
        )
        quantiser = cls(initial_codebooks, scale)
        for _ in range(n_iterations if quantiser.codebooks.size else 0):
            quantiser = quantiser._moved_to_means(rows)
        return quantiser

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the quantiser as one row per `part`, with its `entries` and the `scale`."""
        rows = [
            (part, codebook.tolist(), self.scale)
            for part, codebook in enumerate(self.codebooks)
        ]
        return spark.createDataFrame(
            rows, "part int, entries array<array<long>>, scale long"
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "ProductQuantiser":
        """Load a quantiser from `as_table` output, to decode stored codes or encode new vectors."""
        rows = table.orderBy("part").collect()
        centroids = np.array([row.entries for row in rows], np.int64)
        codebooks = (
            centroids if centroids.ndim == 3 else centroids.reshape(len(rows), 0, 0)
        )
        return cls(codebooks, rows[0].scale)

    def _parts(self, vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair the quantised subvectors of each subspace with its codebook."""
        n_parts, _, sub_dim = self.codebooks.shape
        return zip(
            _quantise_subvectors(vectors, n_parts, sub_dim, self.scale), self.codebooks
        )

    def _moved_to_means(self, rows: DataFrame) -> "ProductQuantiser":
        n_parts, n_entries, sub_dim = self.codebooks.shape

        def aggregate_partition(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((n_parts, n_entries, sub_dim + 1), np.int64)
            for batch in record_batches:
                for subspace_sums, (subvectors, codebook) in zip(
                    sums, self._parts(batch["embedding"])
                ):
                    with_count = np.pad(subvectors, [(0, 0), (0, 1)], constant_values=1)
                    np.add.at(
                        subspace_sums,
                        _find_nearest_centroids(subvectors, codebook)[0],
                        with_count,
                    )
            sums = sums.reshape(-1, sub_dim + 1)
            nonempty_ids = np.flatnonzero(sums[:, -1])
            sum_lists = batches.to_list_array(
                sums[nonempty_ids].ravel(),
                np.arange(len(nonempty_ids) + 1) * (sub_dim + 1),
            )
            yield pa.record_batch([nonempty_ids, sum_lists], ["entry", "sums"])

        partial_sums = rows.select("embedding").mapInArrow(
            aggregate_partition, "entry long, sums array<long>"
        )
        total = F.array([F.sum(F.col("sums")[i]) for i in range(sub_dim + 1)])
        centroids = self.codebooks.reshape(-1, sub_dim).copy()
        for centroid_id, (*sums, count) in (
            partial_sums.groupBy("entry").agg(total).collect()
        ):
            centroids[centroid_id] = np.array(sums) // count
        return self._replace(codebooks=centroids.reshape(self.codebooks.shape))

    def encode(self, vectors: DataFrame) -> DataFrame:
        """Return valid rows with their `code` (one byte per subvector) and total squared `error`.

        Raises an error if a vector is longer than the padded training vectors.
        """

        @F.arrow_udf("code binary, error long")
        def encode_batch(embeddings: pa.Array) -> pa.Array:
            assignments = [
                _find_nearest_centroids(*subspace)
                for subspace in self._parts(embeddings)
            ]
            centroid_ids, errors = np.stack(assignments, axis=2)
            offsets = np.arange(len(embeddings) + 1) * len(self.codebooks)
            codes = batches.from_bytes(
                centroid_ids.astype(np.uint8).ravel(), offsets
            ).cast(pa.binary())
            return pa.StructArray.from_arrays(
                [codes, errors.sum(axis=1)], ["code", "error"]
            )

        encoded = encode_batch("embedding")
        return filter_valid_embeddings(vectors).withColumns(
            {"code": encoded["code"], "error": encoded["error"]}
        )

    def decode(self, codes: DataFrame) -> DataFrame:
        """Add `decoded`, the vector reconstructed from each `code`, in the original units.

        Null codes decode to null. Raises an error if a code does not have one byte per subvector.
        """
        # Add half a quantisation step to correct the average bias from flooring.
        centroids = (self.codebooks + 0.5) / self.scale

        @F.arrow_udf("array<double>")
        def decode_batch(packed_codes: pa.Array) -> pa.Array:
            centroid_ids, offsets = batches.to_bytes(packed_codes)
            if (np.diff(offsets) != len(centroids)).sum() > packed_codes.null_count:
                raise ValueError(
                    f"These codebooks decode only codes of {len(centroids)} bytes."
                )
            subvectors = centroids[
                np.arange(len(centroid_ids)) % len(centroids), centroid_ids
            ]
            return batches.to_list_array(
                subvectors.ravel(), offsets * centroids.shape[2]
            )

        return codes.withColumn(
            "decoded", F.when(F.col("code").isNotNull(), decode_batch("code"))
        )
