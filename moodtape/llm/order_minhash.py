"""Order MinHash text sketches and alignment-based verification of candidate pairs.

Based on Marçais et al., "Locality-Sensitive Hashing for the Edit Distance", 2019. Each word k-mer
is labelled with its occurrence number. A sketch holds the k-mers with the smallest hashes in text
order, so two sketches match only if the texts share those k-mers in the same order.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from moodtape.cluster import register_module_by_value
from moodtape.functions.arrays import bind
from moodtape.llm import batches
from moodtape.llm.alignment import edit_distance

# `OrderMinHash` is serialized to the executors along with everything its methods reference.
register_module_by_value(bind.__module__)

_PARITY_BITS_PER_WORD = 8
# Limits the number of hash values held in memory at once for a single text.
_MATRIX_CELLS = 1 << 20
_SLICE_BYTES = 1 << 20
_MAX_HASH = np.iinfo(np.uint32).max


def _tokenize(texts: pa.Array) -> batches.TokenizedTexts:
    return batches.split_words(pc.utf8_lower(texts))


def _label_occurrences(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Combine each hash with its occurrence number so that repeats within a text are distinct."""
    return batches.combine_hashes(
        hashes, batches.count_prior_occurrences(hashes, batches.owners(offsets)) + 1
    )


def _build_parity_bitmaps(hashes: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build one bitmap per text, in which each occurrence-labelled word flips one bit.

    The bitmap size is a power of two that scales with text length, so few flips cancel out.
    """
    sizes = 1 << np.frexp(np.diff(offsets) * _PARITY_BITS_PER_WORD // 64)[1].astype(
        np.int64
    )
    bitmap_offsets = batches.lengths_to_offsets(sizes)
    row_indices = batches.owners(offsets)
    bits = (
        _label_occurrences(hashes, offsets).view(np.int64)
        & (64 * sizes - 1)[row_indices]
    )
    bitmaps = np.zeros(bitmap_offsets[-1], np.int64)
    np.bitwise_xor.at(
        bitmaps, bitmap_offsets[row_indices] + (bits >> 6), 1 << (bits & 63)
    )
    return batches.to_list_array(bitmaps, bitmap_offsets)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = _tokenize(texts)
    return batches.hash_blobs(words.vocabulary)[0][words.codes], words.bounds


def _extract_kmers(
    hashes: np.ndarray, offsets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return labelled k-mers and their offsets. Pad both ends so short texts have enough k-mers."""
    padding = k - 1
    kmer_offsets = offsets + padding * np.arange(len(offsets))
    padded = np.zeros(kmer_offsets[-1] + padding, np.uint64)
    padded[np.arange(len(hashes)) + padding * (batches.owners(offsets) + 1)] = hashes
    return (
        _label_occurrences(batches.window_hashes(padded, k), kmer_offsets),
        kmer_offsets,
    )


@dataclass(frozen=True)
class OrderMinHash:
    """Locality-sensitive hashing for word-level edit distance.

    Two texts are similar if their edit distance is at most (1 - `threshold`) times the longer
    text's word count. Words are lowercased and split on ASCII whitespace. Each text gets `sketches`
    sketches, each holding `sampled` k-mers of `shingle_words` words. For texts with k-mer Jaccard
    similarity J, a given sketch matches with a probability of about J ** `sampled`.

    Editing every fifth word changes every five-word k-mer, so another `short_sketches` sketches use
    k-mers of `short_words` words. Wherever the edits occur, texts that are similar at 0.8 have a J
    of at least 0.25 on three-word k-mers, which 48 sketches detect with 95% probability.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    sampled: int = 2
    sketches: int = 32
    short_words: int = 3
    short_sketches: int = 48

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The similarity threshold is above 0 and at most 1.")

    @property
    def _tolerance(self) -> float:
        """Edits allowed per word, plus an epsilon because 1 - 0.8 < 0.2 in floating point."""
        return 1 - self.threshold + 1e-12

    def _sketch(self, kmers: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
        """Return the k-mers with the smallest hashes under each hash function, in text order."""
        sample_indices = np.zeros((self.sampled, len(multipliers)), np.int64)
        if not len(kmers):
            return sample_indices.view(np.uint64)
        chunk_size = max(_MATRIX_CELLS // len(kmers), 1)
        for start in range(0, len(multipliers), chunk_size):
            hashes = multipliers[start : start + chunk_size, None] * kmers.astype(
                np.uint32
            )
            for min_indices in sample_indices[:, start : start + chunk_size]:
                min_indices[:] = hashes.argmin(axis=1)
                hashes[np.arange(len(hashes)), min_indices] = _MAX_HASH
        return kmers[np.sort(sample_indices, axis=0)]

    def _buckets(
        self, kmers: np.ndarray, offsets: np.ndarray, n_sketches: int
    ) -> np.ndarray:
        """Return LSH bucket hashes, with one row per text and one column per sketch."""
        buckets = np.arange(1, n_sketches + 1)
        multipliers = batches.combine_hashes(buckets, buckets).astype(np.uint32) | 1
        samples = [
            self._sketch(row, multipliers) for row in np.split(kmers, offsets[1:-1])
        ]
        for sampled_kmers in np.stack(samples, axis=1):
            buckets = batches.combine_hashes(buckets, sampled_kmers)
        return buckets.view(np.int64)

    def profile_texts(self, texts: pa.Array) -> pa.StructArray:
        """Compute the `profile` struct for each text in an Arrow batch."""
        hashes, offsets = _hash_words(texts)
        families = (self.shingle_words, self.sketches), (
            self.short_words,
            self.short_sketches,
        )
        matrix = np.hstack(
            [self._buckets(*_extract_kmers(hashes, offsets, k), n) for k, n in families]
        )
        buckets = batches.to_list_array(
            matrix.ravel(), np.arange(len(texts) + 1) * matrix.shape[1]
        )
        columns = [np.diff(offsets), _build_parity_bitmaps(hashes, offsets), buckets]
        return pa.StructArray.from_arrays(columns, ["n_words", "parity", "buckets"])

    def profile(self, text: Column | str) -> Column:
        """Return a struct of `n_words`, the word `parity` bitmap and sketch hashes (`buckets`)."""

        @F.arrow_udf("n_words long, parity array<long>, buckets array<long>")
        def sketch(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(self.profile_texts, batches.iter_slices(texts, _SLICE_BYTES))

        return sketch(text)

    @property
    def sure_lengths(self) -> list[int]:
        """The values of k, out of 3 and 2, for which similar texts always share a k-mer."""
        return [k for k in (3, 2) if k * self._tolerance < 1]

    def kmers(self, text: Column | str, k: int) -> Column:
        """Return the hashes of all occurrence-labelled k-mers of `k` words."""

        @F.arrow_udf("array<long>")
        def hash_kmers(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for chunk in batches.iter_slices(texts, _SLICE_BYTES):
                kmers, offsets = _extract_kmers(*_hash_words(chunk), k)
                yield batches.to_list_array(kmers.view(np.int64), offsets)

        return hash_kmers(text)

    def least_overlap(self, n_words: Column, k: int) -> Column:
        """Return the minimum k-mer overlap with a similar text. One edit alters up to k k-mers."""
        return F.ceil(n_words * (1 - k * self._tolerance)).cast("int") + k - 1

    def _gap_and_allowance(self, left: Column, right: Column) -> tuple[Column, Column]:
        max_edits = F.floor(
            F.greatest(left["n_words"], right["n_words"]) * self._tolerance
        )
        return F.abs(left["n_words"] - right["n_words"]), max_edits

    def are_close_in_length(self, left: Column, right: Column) -> Column:
        """Prefilter a pair of structs on `n_words` alone, with no false negatives."""
        length_diff, max_edits = self._gap_and_allowance(left, right)
        return length_diff <= max_edits

    def may_be_similar(self, left: Column, right: Column) -> Column:
        """Cheaply prefilter a pair of profiles on length and parity, with no false negatives.

        A substitution flips at most two parity bits, and an insertion or deletion flips one. If one
        bitmap is twice the size of the other, its halves are XORed, which can only undercount flips.
        """
        length_diff, max_edits = self._gap_and_allowance(left, right)
        size = F.least(F.size(left["parity"]), F.size(right["parity"]))

        def count_differing_bits(bitmaps: Column) -> Column:
            first, second, third = (
                F.slice(bitmaps, i * size + 1, size) for i in range(3)
            )
            diff = F.zip_with(first, second, lambda a, b: a.bitwiseXOR(b))
            diff = F.when(F.size(bitmaps) == 2 * size, diff).when(
                F.size(bitmaps) == 3 * size,
                F.zip_with(diff, third, lambda a, b: a.bitwiseXOR(b)),
            )
            return F.aggregate(
                diff, F.lit(0), lambda acc, bits: acc + F.bit_count(bits)
            )

        n_flips = F.coalesce(
            bind(F.concat(left["parity"], right["parity"]), count_differing_bits),
            F.lit(0),
        )
        return (length_diff <= max_edits) & (n_flips + length_diff <= 2 * max_edits)

    def _align(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        words = _tokenize(pa.concat_arrays([left_texts, right_texts]))
        texts = np.split(words.codes, words.bounds[1:-1])
        hashes = batches.combine_hashes(
            words.codes.astype(np.int64), np.ones(1, np.int64)
        )
        bags = np.split(_label_occurrences(hashes, words.bounds), words.bounds[1:-1])
        is_similar = []
        for left, right in enumerate(range(len(left_texts), len(texts))):
            max_len = max(len(texts[left]), len(texts[right]))
            max_edits = int(max_len * self._tolerance)
            # Lower bound: each word missing from the other text costs an edit, in any position.
            min_edits = max_len - len(
                np.intersect1d(bags[left], bags[right], assume_unique=True)
            )
            is_similar.append(
                min_edits <= max_edits
                and edit_distance(
                    texts[left].tolist(), texts[right].tolist(), max_edits
                )
                is not None
            )
        return pa.array(is_similar, pa.bool_())

    def are_similar(self, left: Column | str, right: Column | str) -> Column:
        """Run the exact similarity check on two texts using banded alignment."""

        @F.arrow_udf("boolean")
        def align(pairs: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            for left_texts, right_texts in pairs:
                for chunk in batches.iter_slices([left_texts], _SLICE_BYTES):
                    yield self._align(chunk, right_texts[: len(chunk)])
                    right_texts = right_texts[len(chunk) :]

        # Mark the UDF nondeterministic so the optimizer doesn't push it into a join condition.
        return align.asNondeterministic()(left, right)
