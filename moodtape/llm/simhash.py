"""Near-duplicate document detection using SimHash and pigeonhole blocking.

Based on Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling", 2007. If two
fingerprints differ in at most d bits and are split into d + 2 blocks, at least two blocks match.
Distinct fingerprints are therefore bucketed on every pair of blocks, and the Hamming distance is
verified within each bucket.

Oversized buckets are subdivided rather than skipped. Their remaining bits are split into d + 1
blocks, at least one of which matches for near-duplicates, until all buckets are small enough. This
handles both very large near-duplicate clusters and corpora too large for the initial blocking keys.
Each bucket emits a spanning forest of its matching pairs instead of every pair.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, count, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtape.functions.arrays import bind, nested_literal
from moodtape.llm import batches
from moodtape.llm.corpus import text_digest, anti_join_docs
from moodtape.operators.components import find_connected_components
from moodtape.operators.joins import salted_join
from moodtape.sources import scratch

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
# Larger buckets are subdivided. This only affects which bucket finds a pair, not the result.
MAX_BUCKET = 1024

_BITS = 64
_HASH_SEED = 42
_BYTE_TO_BITS = np.arange(256)[:, None] >> np.arange(8) & 1
_FINGERPRINT_BATCH_SIZE = 1 << 17


def _shingle_hashes(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle hashes and per-text offsets. A text under `length` words is one shingle."""
    codes, vocabulary, offsets = batches.split_words(pc.ascii_lower(texts))
    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - length + 1, n_words > 0)
    starts = batches.concat_ranges(offsets[:-1], offsets[:-1] + n_shingles)
    sizes = np.repeat(np.minimum(n_words, length), n_shingles)
    words = vocabulary.take(codes[batches.concat_ranges(starts, starts + sizes)])
    separator = pa.scalar(b" ", vocabulary.type)
    shingles = pc.binary_join(
        batches.to_list_array(words, batches.lengths_to_offsets(sizes)), separator
    )
    hashes = map(xxhash.xxh64_intdigest, shingles.to_numpy(False), repeat(_HASH_SEED))
    return np.fromiter(hashes, "<u8", len(shingles)), batches.lengths_to_offsets(
        n_shingles
    )


def _majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the bits set in over half of each row's hashes, counted using byte histograms."""
    n_rows = len(offsets) - 1
    bin_offsets = batches.owners(offsets) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * n_rows).reshape(n_rows, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    is_majority = 2 * np.hstack(bit_counts) > np.diff(offsets)[:, None]
    return np.packbits(is_majority, axis=1, bitorder="little").view("<i8").ravel()


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a text's SimHash as a long: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a
    shingle counts. A text under `shingle_words` words is one shingle. Null, empty and blank texts
    hash to zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in batches.iter_slices(texts):
            yield pa.array(_majority_bits(*_shingle_hashes(chunk, shingle_words)))

    return simhash(text)


def _initial_masks(distance: int) -> Column:
    """Split the bits into `distance` + 2 blocks and return a bitmask for each pair of blocks."""
    n_blocks = distance + 2
    blocks = [
        sum(1 << bit for bit in range(start, _BITS, n_blocks))
        for start in range(n_blocks)
    ]
    masks = np.array(
        [left | right for left, right in combinations(blocks, 2)], np.uint64
    )
    return nested_literal(masks.view(np.int64).tolist(), "array<long>")


def _refine_mask(mask: Column, distance: int) -> Column:
    """Split a mask's unset bits into `distance` + 1 blocks and return one extended mask per block."""
    bits = nested_literal((1 << np.arange(_BITS)).tolist(), "array<long>")

    def add_block(unset: Column, block: int) -> Column:
        block_bits = F.filter(unset, lambda _, i: i % (distance + 1) == block)
        return F.aggregate(block_bits, mask, lambda acc, bit: acc.bitwiseOR(bit))

    unset_bits = F.filter(bits, lambda bit: bit.bitwiseAND(mask) == 0)
    return bind(
        unset_bits,
        lambda unset: F.array([add_block(unset, n) for n in range(distance + 1)]),
    )


def _union_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge the components of each edge's endpoints in place, keeping the smallest root."""
    while (is_unmerged := roots[src] != roots[dst]).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        low, high = np.sort([roots[src], roots[dst]], axis=0)
        np.minimum.at(roots, high, low)
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _find_spanning_edges(buckets: pa.ListArray, distance: int) -> pa.RecordBatch:
    """Link each fingerprint to the first member of its connected component within its bucket."""
    values = buckets.flatten().to_numpy()
    remaining = batches.remaining(
        batches.lengths_to_offsets(buckets.value_lengths().to_numpy())
    )
    indices = np.arange(len(values))
    roots = np.arange(len(values))
    for step in count(1):
        if not len(indices := indices[remaining[indices] > step]):
            break
        distances = np.bitwise_count(
            (values[indices] ^ values[indices + step]).view(np.uint64)
        )
        matches = indices[distances <= distance]
        _union_roots(roots, matches, matches + step)
    is_child = values != values[roots]
    return pa.record_batch(
        [values[is_child], values[roots[is_child]]], ["one", "other"]
    )


def _verify_candidates(entries: DataFrame, distance: int) -> DataFrame:
    def verify_partition(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buckets in (batch["members"] for batch in rows):
            chunk_ids = buckets.offsets.to_numpy()[:-1] // _FINGERPRINT_BATCH_SIZE
            for start, end in pairwise(
                [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(buckets)]
            ):
                yield _find_spanning_edges(buckets[start:end], distance)

    members = F.sort_array(F.collect_list("fingerprint")).alias("members")
    candidates = entries.groupBy("bucket").agg(members).filter(F.size("members") > 1)
    return candidates.select("members").mapInArrow(
        verify_partition, "one long, other long"
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, distance: int, materialize: scratch.Materializer
) -> DataFrame:
    """Return edges (`one`, `other`) with the same connectivity as all pairs within `distance` bits.

    The input must be materialized and unique on `fingerprint`. The bucket key is a hash of the mask
    and the masked bits, so a hash collision only adds candidates.
    """
    if not 0 <= distance < MAX_BUCKET.bit_length():
        raise ValueError(
            f"The distance is from 0 to {MAX_BUCKET.bit_length() - 1} bits."
        )
    mask, edges = F.col("mask"), []
    bucket = F.xxhash64(mask, mask.bitwiseAND(F.col("fingerprint")))
    pending = fingerprints.withColumn("masks", _initial_masks(distance))
    while True:
        entries = pending.select("fingerprint", F.explode("masks").alias("mask"))
        entries = entries.withColumn("bucket", bucket)
        oversized = materialize(
            entries.groupBy("bucket").count().filter(F.col("count") > MAX_BUCKET)
        )
        if oversized.isEmpty():
            return reduce(
                DataFrame.union, edges, _verify_candidates(entries, distance)
            ).distinct()
        joined = salted_join(
            entries, oversized, "bucket", None, "left", oversized, "fingerprint"
        )
        edges.append(_verify_candidates(joined.filter(F.isnull("count")), distance))
        to_refine = materialize(
            joined.dropna(subset="count").select("fingerprint", "mask").distinct()
        )
        pending = to_refine.withColumn("masks", _refine_mask(mask, distance))


def _with_connected_components(rows: DataFrame, distance: int) -> DataFrame:
    """Add `head`, the component's minimum `order`, to materialized (`fingerprint`, `order`) rows."""
    with scratch.temporary_tables(rows.sparkSession) as materialize:
        aggs = [F.min("order").alias("first"), F.count("*").alias("size")]
        vertices = materialize(rows.groupBy("fingerprint").agg(*aggs))
        edges = materialize(build_fingerprint_edges(vertices, distance, materialize))
        components = find_connected_components(edges, "one", "other").toDF(
            "fingerprint", "root"
        )
        members = vertices.join(components, "fingerprint", "left")
        members = materialize(
            members.withColumn("root", F.coalesce("root", "fingerprint"))
        )
        aggs = [F.count("*").alias("n"), F.min("first").alias("head")]
        heads = materialize(members.groupBy("root").agg(*aggs))
        lookup = salted_join(
            members, heads, "root", sizes=heads.drop("head"), salt_by="fingerprint"
        )
        lookup = scratch.store(lookup.select("fingerprint", "size", "head"))
    return salted_join(
        rows, lookup, "fingerprint", sizes=lookup.drop("head"), salt_by="order"
    )


def _with_sort_order(rows: DataFrame, is_new: bool) -> DataFrame:
    """Select `fingerprint` and `order`, the sort key that picks each component's representative."""
    priority_cols = F.lit(is_new).alias("is_new"), F.isnull("doc_id").alias("no_id")
    return rows.select(
        "fingerprint", F.struct(*priority_cols, "doc_id", "digest").alias("order")
    )


def find_components(
    docs: DataFrame,
    distance: int = MAX_HAMMING_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Find connected components of documents, linking fingerprints within `distance` bits.

    Returns one row per input row: `doc_id`; `fingerprint`; `component_id`, the component's smallest
    id; `is_first`, true for the member with that id; the text's `digest`; and `shingle_words`.

    For incremental runs, pass a previous result as `earlier` to avoid rereading its texts. Its rows
    are clustered and returned with the new ones. They sort first, so a new document never replaces
    a retained one, and a component keeps its id unless it is merged with another existing component.

    Null, empty and blank texts have fingerprint zero, which is matched like any other. Null ids
    sort last, so `component_id` is null only if no member, or no `earlier` member, has an id. Ties
    on id are broken by the smallest digest, and exact duplicates of that row are also `is_first`.
    An empty corpus returns no rows. Each text is processed in full and can use up to 50 times its
    size in memory.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")
    hashed = docs.select("doc_id", fingerprint("text", shingle_words), text_digest())
    rows = _with_sort_order(hashed.toDF("doc_id", "fingerprint", "digest"), is_new=True)
    if earlier is not None:
        if mismatch := earlier.filter(F.col("shingle_words") != shingle_words).first():
            raise ValueError(
                f"The earlier shingles had {mismatch.shingle_words} words."
            )
        rows = rows.union(_with_sort_order(earlier, is_new=False))
    return _with_connected_components(scratch.store(rows), distance).select(
        "order.doc_id",
        "fingerprint",
        F.col("head.doc_id").alias("component_id"),
        (F.col("order") == F.col("head")).alias("is_first"),
        "order.digest",
        F.lit(shingle_words).alias("shingle_words"),
    )


def drop_similar(
    docs: DataFrame,
    distance: int = MAX_HAMMING_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Drop near-duplicates, keeping the rows that `find_components` marks `is_first` unchanged."""
    return anti_join_docs(
        docs, find_components(docs, distance, shingle_words).filter("NOT is_first")
    )
