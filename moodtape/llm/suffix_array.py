"""A word-level suffix array for one shard of documents."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from moodtape.llm import batches


class Matches(NamedTuple):
    """Query suffixes whose first `length` words match, and their ranges in the suffix array."""

    length: int
    suffixes: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling (Manber and Myers, 1993), re-sorting only tied suffixes."""
    size = len(symbols)
    order = np.arange(size)
    rank = np.empty(size, np.int64)
    indices = np.arange(size)
    keys = symbols * size + np.roll(symbols, -1)
    depth = 2
    while len(indices):
        key_order = np.argsort(keys)
        suffixes = order[indices] = order[indices][key_order]
        is_run_start = np.diff(keys[key_order], prepend=-1) > 0
        rank[suffixes] = np.maximum.accumulate(indices * is_run_start)
        is_tied = ~(is_run_start & np.roll(is_run_start, -1))
        indices = indices[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * size + rank[suffixes + depth]
        depth *= 2
    return order


class SuffixArray:
    """The sorted suffixes of a batch of texts. Each text ends with a unique sentinel symbol."""

    def __init__(self, words: batches.TokenizedTexts) -> None:
        n_texts = len(words.bounds) - 1
        sentinels = len(words.vocabulary) + np.arange(n_texts)
        self._symbols = np.insert(
            words.codes.astype(np.int64), words.bounds[1:], sentinels
        )
        self._bounds = words.bounds + np.arange(n_texts + 1)
        self._order = _sort_suffixes(self._symbols)

    def locate(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map suffix array indices to text indices and word positions within the shard."""
        positions = self._order[indices]
        text_indices = np.searchsorted(self._bounds, positions, side="right") - 1
        return text_indices, positions - text_indices

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Find the first suffix in each range whose word at `depth` is at least the target."""
        while (is_active := low < high).any():
            middle = (low + high) // 2
            symbols = self._symbols.take(
                self._order.take(middle, mode="clip") + depth, mode="clip"
            )
            is_below = is_active & (symbols < targets)
            low = np.where(is_below, middle + 1, low)
            high = np.where(is_below, high, middle)
        return low

    def search(
        self, codes: np.ndarray, offsets: np.ndarray, prune_at: int
    ) -> Iterator[Matches]:
        """Binary-search every suffix of the query texts, extending matches one word at a time.

        `codes` are the query words encoded with this shard's vocabulary, or -1 for unknown words.
        Beyond `prune_at` words, a suffix is pruned once all its occurrences are contained in those
        of the preceding suffix, so a long match is traversed once rather than from every word.
        """
        remaining = batches.remaining(offsets)
        suffixes = np.arange(len(codes))
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(self._order))
        depth = 0
        while len(suffixes):
            targets = codes[suffixes + depth]
            prev_counts = high - low
            _, unique_indices, inverse = np.unique(
                low * (len(self._order) + 1) + targets, True, True
            )
            starts = self._bisect(
                low[unique_indices],
                high[unique_indices],
                depth,
                targets[unique_indices],
            )
            ends = self._bisect(
                starts, high[unique_indices], depth, targets[unique_indices] + 1
            )
            low, high = starts[inverse], ends[inverse]
            depth += 1
            is_active = low < high
            yield Matches(depth, suffixes[is_active], low[is_active], high[is_active])
            is_active &= remaining[suffixes] > depth
            if depth > prune_at:
                is_active[1:] &= (np.diff(suffixes) > 1) | (
                    prev_counts[1:] != (high - low)[:-1]
                )
            suffixes = suffixes[is_active]
            low = low[is_active]
            high = high[is_active]
