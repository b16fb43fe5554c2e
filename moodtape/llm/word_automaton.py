"""Hash word n-grams with an Aho-Corasick scan, without materialising the n-grams.

The automaton's dictionary holds the distinct words of a batch, each wrapped in delimiters, with
their CRC-32 and length as the payload. One scan of the texts emits the payloads in order. A CRC is
linear over GF(2), so the CRC of 'first second' can be derived from the two adjacent payloads.

The corpus vocabulary is unbounded but a batch's is not, so each batch builds its own dictionary
and nothing is shuffled or broadcast.
"""

import re
import zlib
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa

from moodtape.llm import batches

# Deallocating the automaton recurses over its depth, so longer words are matched by regex instead.
MAX_WORD_BYTES = 1000

_SPACE = ord(" ")
# Lowercase ASCII letters and map non-alphanumeric ASCII characters to a space.
_CASE_FOLD_TABLE = np.array(
    [ord(chr(n).lower()) if chr(n).isalnum() else _SPACE for n in range(128)]
    + [*range(128, 256)],
    np.uint8,
)


def _pack_length_and_crc(word: bytes) -> int:
    return len(word) << 32 | zlib.crc32(word)


def _scan_words(normalised_text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the end offset and payload of each space-delimited word."""
    automaton = ahocorasick.Automaton()
    words = set(normalised_text.split())
    for word in words:
        if len(word) <= MAX_WORD_BYTES:
            automaton.add_word(
                f" {word.decode('latin-1')} ", _pack_length_and_crc(word)
            )
    automaton.make_automaton()
    matches = (
        automaton.iter(normalised_text.decode("latin-1")) if len(automaton) else ()
    )
    if len(automaton) < len(words):
        long_words = re.finditer(
            rb"(?<= )[^ ]{%d,}" % (MAX_WORD_BYTES + 1), normalised_text
        )
        matches = sorted(
            [
                *matches,
                *((word.end(), _pack_length_and_crc(word[0])) for word in long_words),
            ]
        )
    return np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T


def _shift_crcs(crcs: np.ndarray, n_bytes: int) -> np.ndarray:
    """Return each CRC's contribution to the combined CRC after appending any `n_bytes` bytes."""
    zeros = bytes(n_bytes)
    basis_crcs = np.array(
        [zlib.crc32(zeros, 1 << bit) for bit in range(32)]
    ) ^ zlib.crc32(zeros)
    has_bit = np.arange(256)[:, None] >> np.arange(8) & 1
    tables = np.bitwise_xor.reduce(basis_crcs.reshape(4, 1, 8) * has_bit, axis=2)
    return np.bitwise_xor.reduce(
        [table[crcs >> 8 * n & 255] for n, table in enumerate(tables)]
    )


def _extend_crcs(crcs: np.ndarray, payloads: np.ndarray) -> np.ndarray:
    """Return the CRCs after appending a space and the corresponding payload's word to each text."""
    prefix_crcs = _shift_crcs(crcs, 1) ^ zlib.crc32(b" ")
    lengths = payloads >> 32
    combined_crcs = payloads & 0xFFFFFFFF
    length_order = np.argsort(lengths)
    unique_lengths, starts = np.unique(lengths[length_order], return_index=True)
    for length, indices in zip(
        unique_lengths.tolist(), np.split(length_order, starts[1:])
    ):
        combined_crcs[indices] ^= _shift_crcs(prefix_crcs[indices], length)
    return combined_crcs


def compute_ngram_crcs(
    texts: pa.Array, max_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return CRC-32s of all n-grams up to `max_words` words, with per-text offsets and word counts.

    A word is a sequence of digits, letters and non-ASCII characters, with A to Z lowercased. The
    words of an n-gram are joined by a single space.
    """
    data, byte_offsets = batches.to_bytes(texts)
    word_ends, payloads = _scan_words(
        np.insert(_CASE_FOLD_TABLE[data], byte_offsets, _SPACE).tobytes()
    )
    word_offsets = np.searchsorted(
        word_ends, byte_offsets + np.arange(len(byte_offsets)), side="right"
    )
    crcs = [payloads & 0xFFFFFFFF]
    for shift in range(1, max_words):
        crcs.append(_extend_crcs(crcs[-1], np.roll(payloads, -shift)))
    in_bounds = batches.remaining(word_offsets)[:, None] > np.arange(max_words)
    crc_offsets = batches.lengths_to_offsets(in_bounds.sum(axis=1))[word_offsets]
    return np.stack(crcs, axis=1)[in_bounds], crc_offsets, np.diff(word_offsets)
