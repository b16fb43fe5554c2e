"""Best-fit-decreasing bin packing over a histogram of item sizes.

The best-fit bin for an item remains the best fit for items of that size as long as they fit, so
equal-sized items are placed in bulk. The result is identical to packing one item at a time.
"""

import random
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

Histogram = Sequence[tuple[int, int]]


class Placement(NamedTuple):
    """Assignment of `count` items of one `size` to `bin`, starting at item index `first`."""

    size: int
    first: int
    count: int
    bin: int


@dataclass(slots=True)
class _Node:
    key: tuple[int, int]
    priority: float
    left: "_Node | None" = None
    right: "_Node | None" = None


def _split(
    node: _Node | None, key: tuple[int, int]
) -> tuple[_Node | None, _Node | None]:
    """Split a treap into one with keys < `key` and one with keys >= `key`."""
    if node is None:
        return None, None
    if node.key < key:
        node.right, right = _split(node.right, key)
        return node, right
    left, node.left = _split(node.left, key)
    return left, node


def _join(left: _Node | None, right: _Node | None) -> _Node | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.right = _join(left.right, right)
        return left
    right.left = _join(left, right.left)
    return right


def _pop_min(node: _Node) -> tuple[tuple[int, int], _Node | None]:
    if node.left is None:
        return node.key, node.right
    key, node.left = _pop_min(node.left)
    return key, node


class OpenBins:
    """Bins ordered by remaining capacity in a treap (a randomized binary search tree)."""

    def __init__(self, capacities: Iterable[int] = ()) -> None:
        self._root, self._random = None, random.Random(0)
        for bin_id, capacity in enumerate(capacities):
            self.add(capacity, bin_id)

    def add(self, remaining: int, bin_id: int) -> None:
        """Insert a bin with the given remaining capacity."""
        left, right = _split(self._root, (remaining, bin_id))
        self._root = _join(
            _join(left, _Node((remaining, bin_id), self._random.random())), right
        )

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit bin, if any, as (remaining capacity, id). Ties go to the lowest id."""
        too_full, candidates = _split(self._root, (size, -1))
        best_bin, candidates = _pop_min(candidates) if candidates else (None, None)
        self._root = _join(too_full, candidates)
        return best_bin


def _best_fit(
    histogram: Histogram, initial_capacities: Sequence[int], capacity: int | None
) -> list[Placement] | None:
    """Fill the initial bins, then new ones if `capacity` is set. Return None if items don't fit."""
    bins = OpenBins(initial_capacities)
    n_bins = len(initial_capacities)
    plan = []
    for size, count in histogram:
        n_placed = 0
        while n_placed < count:
            best_bin = bins.take_tightest(size)
            if best_bin is None:
                if capacity is None:
                    return None
                best_bin = (max(capacity, size), n_bins)
                n_bins = n_bins + 1
            remaining, bin_id = best_bin
            n_to_place = min(count - n_placed, remaining // size)
            plan.append(Placement(size, n_placed, n_to_place, bin_id))
            bins.add(remaining - n_to_place * size, bin_id)
            n_placed += n_to_place
    return plan


def pack_by_capacity(histogram: Histogram, capacity: int) -> list[Placement]:
    """Pack (size, count) pairs into bins of `capacity`. Each oversized item gets its own bin."""
    return _best_fit(sorted(histogram, reverse=True), [], capacity)


def pack_evenly(histogram: Histogram, n_bins: int) -> list[Placement]:
    """Pack (size, count) pairs into `n_bins` bins of nearly equal total size.

    An item larger than an even share gets its own bin. For the remaining bins, binary-search for
    the capacity at which best fit just succeeds (Coffman, Garey and Johnson, 1978).
    """
    remaining, oversized, n_used = sorted(histogram, reverse=True), [], 0
    total = sum(size * count for size, count in remaining)
    while remaining and remaining[0][0] * (n_bins - n_used) > total:
        size, count = remaining.pop(0)
        oversized += [Placement(size, item, 1, n_used + item) for item in range(count)]
        n_used, total = n_used + count, total - size * count

    def try_pack(slack: int) -> list[Placement] | None:
        n_free = n_bins - n_used
        return _best_fit(
            remaining, [(total + slack + i) // n_free for i in range(n_free)], None
        )

    failed_slack, slack = -1, 0
    while (plan := try_pack(slack)) is None:
        failed_slack, slack = slack, max(4 * slack, n_bins)
    while slack - failed_slack > 1:
        middle = (failed_slack + slack) // 2
        if (candidate_plan := try_pack(middle)) is None:
            failed_slack = middle
        else:
            plan, slack = candidate_plan, middle
    return oversized + [
        placement._replace(bin=placement.bin + n_used) for placement in plan
    ]
