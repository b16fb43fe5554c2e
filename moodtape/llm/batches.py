"""Vectorized helpers for processing an Arrow batch of texts within a task.

Ragged data is stored as a flat array plus offsets: row i is values[offsets[i] : offsets[i + 1]].
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A task's working memory is 20 to 50 times the size of the text it processes at once.
SLICE_BYTES = 2 << 20

_HASH_MULTIPLIER_1 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER_2 = np.uint64(0xBF58476D1CE4E5B9)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Expand half-open integer ranges and concatenate them into one array."""
    offsets = lengths_to_offsets(ends - starts)
    return np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1])


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` that is true inside any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return the `start` and exclusive `end` of each maximal run of true values, per row."""
    positions = np.flatnonzero(mask)
    rows = np.searchsorted(offsets, positions, side="right") - 1
    # Adding the row index creates a gap at each row boundary, so runs never span rows.
    is_run_start = np.diff(positions + rows, prepend=-2) > 1
    positions_in_row = positions - offsets[rows]
    endpoints = [
        positions_in_row[is_run_start],
        positions_in_row[np.roll(is_run_start, -1)] + 1,
    ]
    spans = pa.StructArray.from_arrays(endpoints, ["start", "end"])
    return to_list_array(spans, np.searchsorted(positions[is_run_start], offsets))


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array, treating nulls as empty."""
    blobs = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = blobs.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(blobs) + 1, 8 * blobs.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from flat bytes and offsets; the inverse of `to_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_slices(
    batches: Iterable[pa.Array], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split text batches at row boundaries into slices of at most `slice_bytes` plus one text.

    Unused Arrow memory is released to the OS afterwards, because Spark keeps idle workers alive.
    """
    for texts in batches:
        starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
            :-1
        ]
        split_points = np.flatnonzero(np.diff(starts // slice_bytes, prepend=-1))
        for start, end in pairwise([*split_points, len(texts)]):
            yield texts[start:end]
    pa.default_memory_pool().release_unused()


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: `codes` index into `vocabulary`, and `bounds` are row offsets."""

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on runs of ASCII whitespace (space, and tab through carriage return)."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    encoded = parts.values.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[parts.offsets.to_numpy()]
    return TokenizedTexts(
        encoded.indices.to_numpy(), encoded.dictionary.cast(pa.large_binary()), offsets
    )


def hash_blobs(blobs: pa.Array) -> np.ndarray:
    """Return two independent 64-bit hashes per blob, as an array of shape (2, n)."""
    digests = b"".join(
        map(xxhash.xxh3_128_digest, blobs.to_numpy(zero_copy_only=False))
    )
    return np.frombuffer(digests, "<u8").reshape(-1, 2).T.copy()


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of 64-bit values element-wise into order-sensitive hashes."""
    mixed = first.view(np.uint64) * _HASH_MULTIPLIER_1 + second.view(np.uint64)
    mixed ^= mixed >> np.uint64(32)
    mixed *= _HASH_MULTIPLIER_2
    mixed ^= mixed >> np.uint64(29)
    return mixed


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every full sliding window of `window_size` elements."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_size += step
    return hashes


def remaining(offsets: np.ndarray) -> np.ndarray:
    """Count the elements from each position (inclusive) to the end of its row."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def count_prior_occurrences(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Count the earlier occurrences of each hash within its row."""
    positions = np.arange(len(hashes))
    bits = len(hashes).bit_length()
    # Sorting with positions packed into the low bits is several times faster than a stable argsort.
    order = np.sort(hashes.view(np.int64) >> bits << bits | positions) & (
        (1 << bits) - 1
    )
    hashes, rows = hashes[order], rows[order]
    is_group_start = (hashes != np.roll(hashes, 1)) | (rows != np.roll(rows, 1))
    counts = np.empty_like(positions)
    counts[order] = positions - np.maximum.accumulate(positions * is_group_start)
    return counts
