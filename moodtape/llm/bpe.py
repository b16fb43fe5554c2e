"""Byte-level byte-pair encoding (BPE) and decoding using a rank file.

A regex pre-tokenizes each text into pieces. Within a piece, the lowest-ranked adjacent token pair
is merged, leftmost first on ties, until no ranked pair remains. A segment tree over the piece's
byte positions holds that pair at its root, and a merge updates three leaves, so a piece of n bytes
takes O(n log n) steps.

Encoding runs map-side, with no shuffle. A task encodes each distinct piece in a batch once, and
vectorizes the tree updates across those pieces.
"""

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from moodtape.errors import StudyError
from moodtape.llm import batches

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
MAX_RANK_FILE_BYTES = 64 << 20

# The published pre-tokenization pattern for this family of byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Code point ranges of the letters and numbers added after Unicode 16.0.
_POST_UNICODE_16_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

# Tree nodes are packed as rank << 32 | position, so the minimum is the leftmost lowest-ranked pair.
_NO_RANK = (1 << 31) - 1
_NO_PAIR = _NO_RANK << 32


def read_ranks(path: str, max_bytes: int = MAX_RANK_FILE_BYTES) -> dict[bytes, int]:
    """Read a rank file: each line holds a base64 token and its rank, which is also its id."""
    if os.path.getsize(path) > max_bytes:
        raise StudyError(f"{path} exceeds max_rank_file_bytes, which is {max_bytes}.")
    with open(path, "rb") as lines:
        entries = [line.split() for line in lines if line.strip()]
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise StudyError(f"{path} is not byte-level: some bytes have no token.")
    return ranks


def _tables(
    ranks: dict[bytes, int],
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Build lookup tables: tokens by id, ids by byte, sorted merge pairs and their merged ids."""
    tokens = [None] * (max(ranks.values()) + 1)
    merges = {np.iinfo(np.int64).max: _NO_RANK}
    for token, rank in ranks.items():
        tokens[rank] = token
        for split_at in range(1, len(token)):
            if token[:split_at] in ranks and token[split_at:] in ranks:
                merges[ranks[token[:split_at]] << 32 | ranks[token[split_at:]]] = rank
    pairs, merged_ids = np.array(sorted(merges.items())).T.copy()
    byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
    return pa.array(tokens, pa.large_binary()), byte_ids, pairs, merged_ids


def _build_pretokenizer() -> Callable[[str], list[str]]:
    """Build a regex pre-tokenizer that uses Unicode 16.0 letters and numbers, matching tiktoken."""
    spans = [span.split("-") for span in _POST_UNICODE_16_RANGES.split()]
    excluded = "".join("-".join(chr(int(code, 16)) for code in span) for span in spans)
    pattern = SPLIT_PATTERN
    for category in (r"\p{L}", r"\p{N}"):
        # Rule out ASCII first so that most characters skip the range lookup.
        pattern = pattern.replace(
            category, rf"[{category}--[[^\x00-\x7f]&&[{excluded}]]]"
        )
    return regex.compile(pattern, regex.VERSION1).findall


def _concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return batches.to_list_array(lists.values, lists.offsets.to_numpy()[offsets])


def _split_fragments(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each space adjacent to a visible ASCII character.

    The pre-tokenizer always splits there, so it only needs to run on distinct fragments.
    """
    data, offsets = batches.to_bytes(texts)
    is_visible = (data > 32) & (data < 127)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[offsets] = True
    is_split[:-2] |= (data[:-1] == 32) & is_visible[1:] & ~is_split[1:-1]
    is_split[1:-1] |= (data[1:] == 32) & is_visible[:-1]
    splits = np.flatnonzero(is_split)
    return batches.from_bytes(data, splits).dictionary_encode(), np.searchsorted(
        splits, offsets
    )


class _SegmentTrees:
    """One min segment tree per row of `ranks` (power-of-two width). Node i has children 2i, 2i+1."""

    def __init__(self, ranks: np.ndarray) -> None:
        self._width = width = ranks.shape[1]
        self._levels = np.arange(width.bit_length())[:, None]
        nodes = np.empty((len(ranks), 2 * width), np.int64)
        nodes[:, width:] = ranks << 32 | np.arange(width)
        while width > 1:
            children = nodes[:, width : 2 * width]
            nodes[:, width // 2 : width] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
            width //= 2
        self._nodes = nodes.ravel()

    def best(self, tree_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the tree id, position and rank of the next merge for each tree that has one."""
        roots = self._nodes[tree_ids * (2 * self._width) + 1]
        has_pair = roots < _NO_PAIR
        return tree_ids[has_pair], roots[has_pair] & 0xFFFFFFFF, roots[has_pair] >> 32

    def update(
        self, tree_ids: np.ndarray, positions: np.ndarray, ranks: np.ndarray | int
    ) -> None:
        """Set one leaf per tree. Ancestors are the running minimum of it and the path's siblings."""
        path = tree_ids * (2 * self._width) + (
            (positions + self._width) >> self._levels
        )
        values = np.empty_like(path)
        values[0], values[1:] = ranks << 32 | positions, self._nodes[path[:-1] ^ 1]
        self._nodes[path] = np.minimum.accumulate(values)


class _Codec:
    """Encodes and decodes Arrow arrays inside a task."""

    def __init__(self, tables: tuple) -> None:
        self._tokens, self._byte_ids, self._pairs, self._merged = tables
        self._byte_pairs = self._rank(self._byte_ids[:, None], self._byte_ids)
        self._split = _build_pretokenizer()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._merged[indices], _NO_RANK)

    def _merge(self, pieces: pa.Array, width: int) -> pa.ListArray:
        """Apply BPE merges to pieces shorter than `width`.

        Each piece is a circular doubly linked list of token positions. Padding has id -1, which
        never merges, so it acts as a sentinel at both ends.
        """
        data, offsets = batches.to_bytes(pieces)
        is_data = np.arange(width) < np.diff(offsets)[:, None]
        matrix = np.zeros(is_data.shape, np.uint8)
        matrix[is_data] = data
        ranks = self._byte_pairs[matrix, np.roll(matrix, -1, axis=1)]
        trees = _SegmentTrees(
            np.where(is_data & np.roll(is_data, -1, axis=1), ranks, _NO_RANK)
        )
        ids = np.where(is_data, self._byte_ids[matrix], -1).ravel()
        next_pos = np.tile(np.roll(np.arange(width), -1), len(pieces))
        prev_pos = np.tile(np.roll(np.arange(width), 1), len(pieces))

        active, left, merged_ids = trees.best(np.arange(len(pieces)))
        while len(active):
            row_start = active * width
            before = prev_pos[row_start + left]
            right = next_pos[row_start + left]
            after = next_pos[row_start + right]
            ids[row_start + left], ids[row_start + right] = merged_ids, -1
            next_pos[row_start + left], prev_pos[row_start + after] = after, left
            trees.update(active, right, _NO_RANK)
            trees.update(active, left, self._rank(merged_ids, ids[row_start + after]))
            trees.update(
                active, before, self._rank(ids[row_start + before], merged_ids)
            )
            active, left, merged_ids = trees.best(active)
        is_token = ids >= 0
        return batches.to_list_array(
            ids[is_token].astype(np.int32),
            batches.lengths_to_offsets(is_token)[::width],
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Look up pieces that are already tokens, and merge the rest in buckets of similar length."""
        token_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        depths = np.where(
            token_ids >= 0, 0, np.frexp(pc.binary_length(pieces).to_numpy())[1]
        )
        parts = [
            batches.to_list_array(
                token_ids[depths == 0], np.arange(np.sum(depths == 0) + 1)
            )
        ]
        for depth in np.unique(depths[depths > 0]).tolist():
            parts.append(self._merge(pieces.filter(depths == depth), 1 << depth))
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(depths, kind="stable"))
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        fragments, offsets = _split_fragments(texts)
        pieces, ends = [], [0]
        for fragment in fragments.dictionary.to_numpy(zero_copy_only=False):
            pieces += self._split(fragment.decode(errors="replace"))
            ends.append(len(pieces))
        dict_encoded = pa.array(pieces, pa.large_binary()).dictionary_encode()
        ids_per_piece = self._encode_pieces(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return _concat_lists(
            _concat_lists(ids_per_piece, np.array(ends)).take(fragments.indices),
            offsets,
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes."""
        data, byte_offsets = batches.to_bytes(self._tokens.take(ids.flatten()))
        row_offsets = batches.lengths_to_offsets(
            ids.value_lengths().fill_null(0).to_numpy()
        )
        return batches.from_bytes(data, byte_offsets[row_offsets]).cast(pa.binary())


class Tokenizer:
    """BPE column functions for one vocabulary, which is broadcast once.

    Special tokens are not supported and are encoded as ordinary text. A null or empty text encodes
    to an empty array, and a null or empty array decodes to empty bytes. Rows are processed
    independently. Letter and number classes follow Unicode 16.0.

    Each text is processed whole and can need up to 50 times its size in memory. Each merge in a
    piece takes one vectorized step, so a single 100 kB piece takes a few seconds.
    """

    def __init__(
        self,
        spark: SparkSession,
        rank_file: str | None = None,
        max_rank_file_bytes: int = MAX_RANK_FILE_BYTES,
    ) -> None:
        """Load and broadcast `rank_file`, or the default rank file in TOKENIZER_DIR.

        To limit the broadcast size, a file larger than `max_rank_file_bytes` raises `StudyError`.
        """
        if not rank_file and "TOKENIZER_DIR" not in os.environ:
            raise StudyError("Name a rank file, or set TOKENIZER_DIR.")
        path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        self._tables = spark.sparkContext.broadcast(
            _tables(read_ranks(path, max_rank_file_bytes))
        )

    def encode(self, text: Column | str) -> Column:
        """Encode a text column as arrays of token ids."""
        tables = self._tables

        @F.arrow_udf("array<int>")
        def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(_Codec(tables.value).encode, batches.iter_slices(texts))

        return encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token id arrays to bytes. Null ids are skipped; out-of-range ids raise an error."""
        tables = self._tables

        @F.arrow_udf("binary")
        def decode(id_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(_Codec(tables.value).decode, id_batches)

        return decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, into a struct of `n_tokens`, `packed_ids` and `decoded`.

        The ids are packed as little-endian uint32, the format that training code reads.
        """
        tables = self._tables

        @F.arrow_udf("n_tokens long, packed_ids binary, decoded binary")
        def round_trip(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _Codec(tables.value)
            for ids in map(codec.encode, batches.iter_slices(texts)):
                offsets = ids.offsets.to_numpy().astype(np.int64)
                packed = batches.from_bytes(
                    ids.values.to_numpy().astype("<u4"), 4 * offsets
                )
                columns = [
                    np.diff(offsets),
                    packed.cast(pa.binary()),
                    codec.decode(ids),
                ]
                yield pa.StructArray.from_arrays(
                    columns, ["n_tokens", "packed_ids", "decoded"]
                )

        return round_trip(text)
