"""Substring deduplication across a corpus, using fixed-size blocks as anchors.

Each text is split into non-overlapping blocks of half a window, so every window contains one whole
block. Duplicates are found in two rounds of fingerprint shuffles:

1. The blocks form an index that is probed with the block-sized window at every word. A block that
   matches a probe from another position is an anchor. Short fingerprints are sufficient, because a
   false positive only costs time.
2. Every occurrence of an anchor is extended left and right to each full window that contains it.
   Windows with equal 128-bit fingerprints are duplicates, and overlapping duplicates are merged
   into maximal spans.

Occurrences are counted rather than joined pairwise, so a passage in a third of all documents costs
no more than any other text. The texts are shuffled once, into evenly sized chunks. Each chunk sends
its fingerprints to the index buckets in packed arrays (packets), with at most two copies of each,
and the buckets respond with the fingerprints that matched.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtape.cluster import get_target_parallelism
from moodtape.llm import batches

CHUNK_BYTES = 4 << 20

_PACKET_SCHEMA = "bucket long, chunk long, is_block boolean, prints binary"
_RESPONSE_SCHEMA = "bucket long, chunk long, prints binary"
_PROBE_DTYPE = np.dtype("<u4")
_EXTENSION_DTYPE = np.dtype("V16")
_REPEAT_DTYPE = np.dtype("<u8")
_HALF_HASH_BITS = np.uint64(32)


def _as_arrow(fingerprints: np.ndarray) -> pa.Array:
    data = pa.py_buffer(fingerprints.view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(fingerprints.itemsize), len(fingerprints), [None, data]
    )


def _is_in(fingerprints: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(_as_arrow(fingerprints), _as_arrow(value_set)).to_numpy(
        zero_copy_only=False
    )


def _is_duplicated(fingerprints: np.ndarray) -> np.ndarray:
    codes = _as_arrow(fingerprints).dictionary_encode().indices.to_numpy()
    return np.bincount(codes)[codes] > 1


def _pack(fingerprints: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = batches.lengths_to_offsets(counts) * fingerprints.itemsize
    return batches.from_bytes(fingerprints.view(np.uint8), offsets).cast(pa.binary())


def _unpack(packets: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return the unpacked fingerprints and the packet index of each."""
    data, offsets = batches.to_bytes(packets["prints"].combine_chunks())
    return data.view(dtype), batches.owners(offsets // dtype.itemsize)


def _build_packets(
    chunk: pa.Table, buckets: np.ndarray, fingerprints: np.ndarray, is_block: bool
) -> pa.Table:
    """Build one packet per bucket from sorted fingerprints.

    At most two copies of a fingerprint are kept, which is enough to detect a duplicate.
    """
    keep_mask = np.ones(len(fingerprints), bool)
    keep_mask[2:] = (fingerprints[2:] != fingerprints[:-2]) | (
        buckets[2:] != buckets[:-2]
    )
    buckets, counts = np.unique(buckets[keep_mask], return_counts=True)
    return pa.table(
        {
            "bucket": buckets.astype(np.int64),
            "chunk": np.full(len(buckets), chunk["chunk"][0].as_py()),
            "is_block": np.full(len(buckets), is_block),
            "prints": _pack(fingerprints[keep_mask], counts),
        }
    )


def _build_responses(
    packets: pa.Table, fingerprints: np.ndarray, packet_indices: np.ndarray
) -> pa.Table:
    """Pack fingerprints into responses keyed by the bucket and chunk of their source packet."""
    packet_indices, counts = np.unique(packet_indices, return_counts=True)
    routing_keys = packets.select(["bucket", "chunk"]).take(packet_indices)
    return routing_keys.append_column("prints", _pack(fingerprints, counts))


def _unpack_responses(
    responses: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack responses into parallel arrays of bucket ids and fingerprints."""
    fingerprints, packet_indices = _unpack(responses, dtype)
    return (
        responses["bucket"].to_numpy().astype(np.uint64)[packet_indices],
        fingerprints,
    )


def _find_anchors(packets: pa.Table) -> pa.Table:
    index, _ = _unpack(packets.filter(packets["is_block"]), _PROBE_DTYPE)
    probes = packets.filter(pc.invert(packets["is_block"]))
    fingerprints, packet_indices = _unpack(probes, _PROBE_DTYPE)
    hits = np.flatnonzero(_is_in(fingerprints, index))
    # Every block matches its own probe, so an anchor requires at least two hits.
    anchors = hits[_is_duplicated(fingerprints[hits])]
    return _build_responses(probes, fingerprints[anchors], packet_indices[anchors])


def _find_repeats(packets: pa.Table) -> pa.Table:
    """Find duplicate windows and respond with the second half of each one's fingerprint.

    Half is enough for a chunk to distinguish a duplicate from its other windows.
    """
    fingerprints, packet_indices = _unpack(packets, _EXTENSION_DTYPE)
    is_duplicate = _is_duplicated(fingerprints)
    return _build_responses(
        packets,
        fingerprints.view(_REPEAT_DTYPE)[1::2][is_duplicate],
        packet_indices[is_duplicate],
    )


class _Chunk:
    """A tokenized chunk of documents, with the per-chunk steps of deduplication."""

    def __init__(self, rows: pa.Table, window: int, n_buckets: int) -> None:
        self.rows = rows
        self.window = window
        self.n_buckets = np.uint64(n_buckets)
        self.block = (window + 1) // 2
        self.words = batches.split_words(rows["text"].combine_chunks())
        self.hashes = batches.hash_blobs(self.words.vocabulary)
        self.remaining = batches.remaining(self.words.bounds)

    def _probes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and key of each block-sized window.

        A key holds the bucket id in its high 32 bits and the fingerprint in its low 32 bits.
        """
        starts = np.flatnonzero(self.remaining >= self.block)
        hashes = batches.window_hashes(self.hashes[0][self.words.codes], self.block)[
            starts
        ]
        return starts, (
            (hashes >> _HALF_HASH_BITS) % self.n_buckets << _HALF_HASH_BITS
        ) | hashes.astype(_PROBE_DTYPE)

    def _full_windows(self, starts: np.ndarray) -> np.ndarray:
        """Return two hashes of the full window at each start position."""
        codes = self.words.codes
        hashes = [
            batches.window_hashes(word_hashes[codes], self.window)[starts]
            for word_hashes in self.hashes
        ]
        return np.stack(hashes, axis=1)

    def index_and_probe(self) -> pa.Table:
        """Build index packets for the blocks and probe packets for all block-sized windows."""
        starts, keys = self._probes()
        offsets = self.words.bounds
        is_aligned = (
            starts - offsets[batches.owners(offsets)[starts]]
        ) % self.block == 0
        return pa.concat_tables(
            _build_packets(
                self.rows,
                sorted_keys >> _HALF_HASH_BITS,
                sorted_keys.astype(_PROBE_DTYPE),
                is_block,
            )
            for sorted_keys, is_block in (
                (np.sort(keys[is_aligned]), True),
                (np.sort(keys), False),
            )
        )

    def extend(self, anchors: pa.Table) -> pa.Table:
        """Build packets for all full windows that contain an occurrence of an anchor."""
        buckets, fingerprints = _unpack_responses(anchors, _PROBE_DTYPE)
        starts, keys = self._probes()
        hits = starts[_is_in(keys, (buckets << _HALF_HASH_BITS) | fingerprints)]
        min_starts = np.maximum(hits + self.block - self.window, 0)
        is_candidate = batches.ranges_to_mask(min_starts, hits + 1, len(self.remaining))
        windows = self._full_windows(
            np.flatnonzero(is_candidate & (self.remaining >= self.window))
        )
        buckets = windows[:, 0] % self.n_buckets
        order = np.lexsort((windows[:, 0], buckets))
        return _build_packets(
            self.rows,
            buckets[order],
            windows[order].view(_EXTENSION_DTYPE).ravel(),
            False,
        )

    def cut(self, duplicates: pa.Table) -> pa.Table:
        """Remove all words covered by a duplicate window from the documents."""
        codes, vocabulary, offsets = self.words
        starts = np.flatnonzero(self.remaining >= self.window)
        first_hashes, second_hashes = self._full_windows(starts).T
        keys = batches.combine_hashes(first_hashes % self.n_buckets, second_hashes)
        starts = starts[
            _is_in(
                keys,
                batches.combine_hashes(*_unpack_responses(duplicates, _REPEAT_DTYPE)),
            )
        ]
        is_removed = batches.ranges_to_mask(starts, starts + self.window, len(codes))
        kept_offsets = batches.lengths_to_offsets(~is_removed)[offsets]
        kept_words = (
            vocabulary.cast(pa.binary()).view(pa.string()).take(codes[~is_removed])
        )
        return pa.table(
            {
                "doc_id": self.rows["doc_id"],
                "n_words": np.diff(offsets),
                "n_removed": np.diff(offsets - kept_offsets),
                "spans": batches.find_runs(is_removed, offsets),
                "kept_text": pc.binary_join(
                    batches.to_list_array(kept_words, kept_offsets), " "
                ),
            }
        )


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 35, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Remove every sequence of `window` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences of a
    duplicate are removed, including overlapping ones within a text, and duplicate rows count as
    separate occurrences. Null and empty texts have no words, and no words are removed from a text
    shorter than the window.

    Returns one row per input row: `doc_id`, `n_words`, `n_removed`, the maximal removed `spans`
    (word positions, end exclusive) and `kept_text` (the remaining words, joined by single spaces).

    A task needs about 30 times `chunk_bytes` of memory, or 30 times the size of its longest text
    if that is larger. Larger chunks fit more fingerprints in each packet, which reduces shuffle
    cost on a large corpus. Chunk size does not affect the result.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    total_bytes = (
        docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0]
        or 0
    )
    n_chunks = max(
        get_target_parallelism(docs.sparkSession), math.ceil(total_bytes / chunk_bytes)
    )
    chunk_id = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_chunks)).alias("chunk")
    chunks = docs.select(chunk_id, "doc_id", "text").groupBy("chunk")
    load_chunk = partial(_Chunk, window=window, n_buckets=n_chunks)

    probes = chunks.applyInArrow(
        lambda rows: load_chunk(rows).index_and_probe(), _PACKET_SCHEMA
    )
    anchors = probes.groupBy("bucket").applyInArrow(_find_anchors, _RESPONSE_SCHEMA)
    extensions = chunks.cogroup(anchors.groupBy("chunk")).applyInArrow(
        lambda rows, responses: load_chunk(rows).extend(responses), _PACKET_SCHEMA
    )
    duplicates = extensions.groupBy("bucket").applyInArrow(
        _find_repeats, _RESPONSE_SCHEMA
    )
    return chunks.cogroup(duplicates.groupBy("chunk")).applyInArrow(
        lambda rows, responses: load_chunk(rows).cut(responses),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, "
        "spans array<struct<start: long, end: long>>, kept_text string",
    )
