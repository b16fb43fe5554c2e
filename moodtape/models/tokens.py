"""Tokenize text batches into dictionary-encoded arrays, so each distinct word is looked up once.

Each input text is a struct of `said`, its space-separated words and clause-end markers, and
`entries`, its own dictionary entries. An entry has a `word`, `lemma`, `form` and `stop` flag.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moodtape.cluster import register_module_by_value

register_module_by_value(__name__)

# Suffix patterns that identify a word's form. The first three are regular inflections.
SUFFIX_PATTERNS = {
    "ing": "[aeiouy][a-z]{0,12}ing",
    "ed": "[a-z][^e]ed",
    "s": "[a-z][^sui]s",
    "ly": "[a-z]{3}ly",
    "er": "[a-z]{3}(?:er|est)",
    "adjective": "[a-z]{3}(?:able|al|ful|ible|ic|ish|ive|less|ous)",
    "noun": "[a-z]{3}(?:ance|ence|ion|ism|ity|ment|ness)",
}
# End-of-clause sentinel. Words are lowercase, so an uppercase marker cannot collide with them.
CLAUSE_END = "X"

_BYTES_PER_CHUNK = 2 << 20


def iter_chunk_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return the (start, end) bounds of chunks whose total size is at most `limit` plus one item."""
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1))
    return pairwise([*starts, len(sizes)])


def resolve_word_forms(words: pa.Array, entries: pa.StructArray) -> pa.Array:
    """Return each word's form from its dictionary entry, falling back to suffix matching."""
    has_suffix = [
        pc.match_substring_regex(words, f"{suffix}$")
        for suffix in SUFFIX_PATTERNS.values()
    ]
    suffix_forms = pc.case_when(pc.make_struct(*has_suffix), *SUFFIX_PATTERNS, "plain")
    return pc.coalesce(pc.struct_field(entries, "form"), suffix_forms)


def offsets_after_filter(offsets: np.ndarray, keep_mask: np.ndarray) -> np.ndarray:
    """Recompute list offsets after filtering the flattened values by `keep_mask`."""
    return np.append(0, np.cumsum(keep_mask))[offsets].astype(np.int32)


class Tokens(NamedTuple):
    """A batch's distinct `words` and their `entries`, which are null if not in the dictionary.

    `codes` holds each token's index into `words`. `offsets` splits the tokens into texts, and
    `clause_lengths` splits them into clauses.
    """

    words: pa.Array
    entries: pa.StructArray
    codes: np.ndarray
    offsets: np.ndarray
    clause_lengths: np.ndarray


def _tokens(texts: pa.StructArray, dictionary: pa.StructArray) -> Tokens:
    raw_tokens = pc.split_pattern(texts.field("said"), " ")
    is_word = ~pc.is_in(raw_tokens.values, pa.array(["", CLAUSE_END])).to_numpy(False)
    encoded = raw_tokens.values.filter(is_word).dictionary_encode()
    offsets = offsets_after_filter(raw_tokens.offsets.to_numpy(), is_word)
    clause_offsets = np.union1d(
        offsets, offsets_after_filter(np.flatnonzero(~is_word), is_word)
    )
    all_entries = pa.concat_arrays(
        [dictionary, texts.field("entries").flatten().cast(dictionary.type)]
    )
    entries = all_entries.take(
        pc.index_in(encoded.dictionary, all_entries.field("word"))
    )
    return Tokens(
        encoded.dictionary,
        entries,
        encoded.indices.to_numpy(),
        offsets,
        np.diff(clause_offsets),
    )


def tokenize_batches(
    batches: Iterable[pa.StructArray], dictionary: pa.StructArray
) -> Iterator[Tokens]:
    """Tokenize texts in chunks of bounded size. `dictionary` holds entries shared by all texts."""
    for texts in batches:
        for start, end in iter_chunk_bounds(
            pc.binary_length(texts.field("said")).to_numpy(), _BYTES_PER_CHUNK
        ):
            yield _tokens(texts[start:end], dictionary)
