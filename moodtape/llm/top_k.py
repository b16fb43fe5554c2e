"""Exact top-k inner product search on a bit-sliced index.

Based on Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic", SIGMOD 2001. A block of
quantised vectors is stored as one bitmap per attribute and bit. For each query, bitmap adders sum
shifted slices into the bit slices of all scores, 64 rows per machine word, and the top rows are
selected by scanning from the most significant slice downward.

Rows and queries are both partitioned into blocks of bounded size, and a task processes one block of
each. Nothing is broadcast or collected, and only k rows per query and block are shuffled for the
final ranking.
"""

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtape.llm import batches

_HITS_SCHEMA = "query_id long, query_hash long, vec_id long, score long"


def quantise(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantise each `embedding` component x to floor(x * `scale`), returning `vec_id` and `codes`.

    Drops rows with a null id or vector, or with a null, NaN or infinite vector component.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    codes = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    valid_vectors = vectors.filter(is_finite & F.col("vec_id").isNotNull())
    return valid_vectors.select(F.col("vec_id").cast("long"), codes.alias("codes"))


def _to_padded_matrix(vectors: pa.Table) -> np.ndarray:
    """Convert the codes to a matrix, zero-padded to the length of the longest vector."""
    codes = vectors["codes"].combine_chunks()
    lengths = codes.value_lengths().to_numpy()
    matrix = np.zeros((len(codes), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = codes.flatten().to_numpy()
    return matrix


def _pack_bitmaps(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padding = [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % 64)]
    packed = np.packbits(np.pad(bits.astype(bool), padding), axis=-1, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")


def _get_set_bit_indices(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _sum_bitmaps(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum bitmaps of equal weight with full adders, returning the sum slice and the carries."""
    carries = [bitmaps[:0]]
    while (n_triples := len(bitmaps) // 3) > 0:
        a, b, c = bitmaps[: 3 * n_triples].reshape(3, n_triples, -1)
        partial_sum = a ^ b
        carries.append(a & b | partial_sum & c)
        c ^= partial_sum
        bitmaps = bitmaps[2 * n_triples :]
    if len(bitmaps) == 2:
        carries.append(bitmaps[:1] & bitmaps[1:])
    return np.bitwise_xor.reduce(bitmaps, axis=0), np.concatenate(carries)


class _BitSlicedIndex:
    """A bit-sliced index over one block of rows, sorted by id.

    Each attribute is stored as its offset from the block minimum, along with the complement of that
    offset for negative weights. A score is then a constant plus a sum of non-negative terms.
    """

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by("vec_id")
        self.ids = rows["vec_id"].to_numpy()
        values = _to_padded_matrix(rows).T
        self._minima = values.min(axis=1).tolist()
        offsets = (values - values.min(axis=1, keepdims=True)).view(np.uint64)
        self._depth = max(int(offsets.max(initial=0)).bit_length(), 1)
        slices = np.stack(
            [_pack_bitmaps(offsets & (1 << bit)) for bit in range(self._depth)], axis=1
        )
        self._slices = np.stack([slices, ~slices])

    def _score_slices(self, weights: np.ndarray) -> np.ndarray:
        """Compute the bit slices of every row's weighted sum, least significant first.

        Each set bit in a weight's magnitude contributes one shifted term.
        """
        magnitudes = np.abs(weights).view(np.uint64)[:, None]
        attributes, shifts = np.nonzero(
            magnitudes >> np.arange(64, dtype=np.uint64) & 1
        )
        signs = (weights[attributes] < 0).astype(int)
        slices = []
        carries = np.empty((0, self._slices.shape[-1]), np.uint64)
        for bit in count():
            if bit >= shifts.max(initial=0) + self._depth and not carries.any():
                return np.array(slices)
            in_range = (shifts <= bit) & (bit - shifts < self._depth)
            terms = self._slices[
                signs[in_range], attributes[in_range], bit - shifts[in_range]
            ]
            sum_slice, carries = _sum_bitmaps(np.concatenate([terms, carries]))
            slices.append(sum_slice)

    def top(
        self, weights: np.ndarray, k: int, exclude_id: int
    ) -> tuple[np.ndarray, list[int]]:
        """Return the ids and scores of the top k rows, excluding rows whose id is `exclude_id`."""
        weights = weights[: len(self._minima)]
        slices = self._score_slices(weights)
        candidates = _pack_bitmaps(self.ids != exclude_id)
        selected = np.zeros_like(candidates)
        n_remaining = k
        for bits in slices[::-1]:
            higher = candidates & bits
            if (n_higher := int(np.bitwise_count(higher).sum())) > n_remaining:
                candidates = higher
            else:
                selected = selected | higher
                candidates = candidates ^ higher
                n_remaining = n_remaining - n_higher
        # The remaining candidates have equal scores, so break ties by smallest id.
        rows = np.concatenate(
            [
                _get_set_bit_indices(selected),
                _get_set_bit_indices(candidates)[:n_remaining],
            ]
        )
        base_score = sum(
            weight * (minimum + ((1 << self._depth) - 1) * (weight < 0))
            for weight, minimum in zip(weights.tolist(), self._minima)
        )
        packed_sums = _pack_bitmaps(
            (slices[:, rows // 64] >> (rows % 64).astype(np.uint64) & 1).T
        )
        return self.ids[rows], [
            base_score + int.from_bytes(row.tobytes(), "little") for row in packed_sums
        ]


def _search_block(rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    ids, scores, counts = [], [], []
    if rows.num_rows and queries.num_rows:
        index = _BitSlicedIndex(rows)
        for query_id, weights in zip(
            queries["vec_id"].to_numpy(), _to_padded_matrix(queries)
        ):
            top_ids, top_scores = index.top(weights, k, query_id)
            ids += top_ids.tolist()
            scores += top_scores
            counts.append(len(top_scores))
    query_indices = batches.owners(batches.lengths_to_offsets(counts))
    return pa.table(
        {
            "query_id": queries["vec_id"].take(query_indices),
            "query_hash": queries["query_hash"].take(query_indices),
            "vec_id": pa.array(ids, pa.int64()),
            "score": pa.array(scores, pa.int64()),
        }
    )


def _assign_block_id(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "codes"), F.lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


def top_inner_products(
    rows: DataFrame,
    queries: DataFrame,
    k: int = 10,
    block_values: int = 1 << 21,
    block_queries: int = 4096,
) -> DataFrame:
    """Find the `k` rows with the highest inner product for each query.

    `rows` and `queries` are both outputs of `quantise`. Returns `query_id`, `rank` (1-based),
    `vec_id` and the exact `score`. Ties go to the smaller id, and rows with the query's own id are
    excluded. A query with fewer than k candidates returns all of them. Shorter vectors are
    zero-padded. Duplicate rows count as separate candidates, while queries are deduplicated. A
    score that overflows 64 bits raises an error.

    A task holds about `block_values` vector components from `rows` and at most about
    `block_queries` queries.
    """
    n_rows, max_dim = rows.agg(F.count("*"), F.max(F.size("codes"))).first()
    queries = queries.select("vec_id", "codes").distinct()
    rows_per_block = max(block_values // (max_dim or 1), 1)
    n_row_blocks = max(math.ceil(n_rows / rows_per_block), 1)
    n_query_blocks = max(
        math.ceil(queries.count() / min(block_queries, rows_per_block)),
        math.ceil(rows.sparkSession.sparkContext.defaultParallelism / n_row_blocks),
    )
    block_keys = ["row_block", "query_block"]
    rows = rows.select(
        _assign_block_id(n_row_blocks),
        _explode_block_ids(n_query_blocks),
        "vec_id",
        "codes",
    )
    rows = rows.toDF(*block_keys, "vec_id", "codes")
    queries = queries.select(
        _explode_block_ids(n_row_blocks),
        _assign_block_id(n_query_blocks),
        "vec_id",
        "codes",
        F.xxhash64("codes"),
    ).toDF(*block_keys, "vec_id", "codes", "query_hash")
    block_pairs = rows.groupBy(*block_keys).cogroup(queries.groupBy(*block_keys))
    hits = block_pairs.applyInArrow(
        lambda row_block, query_block: _search_block(row_block, query_block, k),
        _HITS_SCHEMA,
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = hits.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
