"""Bin packing by bin completion (Korf, 2002), for a bounded group of lengths within one task.

Best-fit decreasing provides the initial solution. A branch-and-bound search then fills one bin at
a time, starting with the largest remaining length. It branches only on undominated completions and
prunes a branch as soon as its wasted capacity rules out a solution with fewer bins.

Exhaustive search over thousands of bins is rarely tractable, so only the first branch is explored
on the full input. Partially filled bins are then repacked a few dozen at a time, keeping every
improvement.

Sets of lengths are stored as integer bitsets, with one bit per length.
"""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import islice

Bins = list[list[int]]

_FILLINGS_PER_BATCH = 32
_BINS_PER_SET = 64
_STEPS_PER_BIN = 20
_FILLINGS_PER_BIN = 500


def pack_lengths(lengths: Sequence[int], capacity: int, patience: int | None) -> Bins:
    """Pack lengths from 1 to `capacity`, using no more bins than best-fit decreasing.

    The search stops at the lower bound or after `patience` consecutive rounds without improvement.
    If `patience` is None, it finishes with an exhaustive search over all bins, which gives an
    optimal packing but can take exponential time.
    """
    best = _repack(best_fit_decreasing(lengths, capacity), capacity, max_steps=0)
    min_bins = lower_bound(lengths, capacity)
    rng = random.Random(0)
    stalled_rounds = 0
    while len(best) > min_bins and stalled_rounds < (
        1 if patience is None else patience
    ):
        repacked = _repack_in_subsets(best, capacity, rng)
        stalled_rounds = 0 if len(repacked) < len(best) else stalled_rounds + 1
        best = repacked
    return _repack(best, capacity, math.inf) if patience is None else best


def _repack_in_subsets(bins: Bins, capacity: int, rng: random.Random) -> Bins:
    """Keep full bins and repack the rest in random subsets that waste over one bin of capacity."""
    packed_bins = [items for items in bins if sum(items) == capacity]
    partial_bins = [items for items in bins if sum(items) < capacity]
    rng.shuffle(partial_bins)
    subset, waste = [], 0
    for items in partial_bins:
        subset.append(items)
        waste += capacity - sum(items)
        if len(subset) >= _BINS_PER_SET and waste >= 2 * capacity:
            packed_bins += _repack(subset, capacity, _STEPS_PER_BIN * len(subset))
            subset, waste = [], 0
    return packed_bins + _repack(subset, capacity, _STEPS_PER_BIN * len(subset))


def _repack(bins: Bins, capacity: int, max_steps: float) -> Bins:
    """Repack into the fewest bins found by a greedy pass plus up to `max_steps` search steps."""
    lengths = [length for items in bins for length in items]
    min_bins = lower_bound(lengths, capacity)
    search = _BinCompletionSearch(lengths, capacity, max_steps)
    if len(bins) > min_bins:
        bins = min(search.first_branch(), bins, key=len)
    while len(bins) > min_bins and (improved_bins := search.solve(len(bins) - 1)):
        bins = improved_bins
    return bins


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> Bins:
    bins: Bins = []
    bins_by_residual: dict[int, Bins] = defaultdict(list)
    residual_mask = 0
    for length in sorted(lengths, reverse=True):
        if feasible_mask := residual_mask >> length:
            residual = length + (feasible_mask & -feasible_mask).bit_length() - 1
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(length)
        bins_by_residual[residual - length].append(target_bin)
        residual_mask |= 1 << (residual - length)
    return bins


def lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a bin count lower bound from the total length plus waste forced by large items."""
    residuals = sorted(capacity - length for length in lengths if 2 * length > capacity)
    small_lengths = sorted(
        (length for length in lengths if 2 * length <= capacity), reverse=True
    )
    waste = carry = 0
    for residual in residuals:
        while small_lengths and small_lengths[-1] <= residual:
            carry += small_lengths.pop()
        waste += max(residual - carry, 0)
        carry = max(carry - residual, 0)
    return -(-(sum(lengths) + waste) // capacity)


class _BinCompletionSearch:
    def __init__(self, lengths: Sequence[int], capacity: int, max_steps: float):
        self._lengths = lengths
        self._capacity = capacity
        self._steps_left = max_steps
        self._stock: Counter[int] = Counter()
        self._in_stock = 0

    def first_branch(self) -> Bins:
        """Greedily fill each bin with the fullest completion found, without backtracking."""
        self._restock()
        bins: Bins = []
        while self._in_stock:
            best_items, min_residual = [], self._capacity
            for items, residual, _ in islice(self._fillings(), _FILLINGS_PER_BIN):
                if residual < min_residual:
                    best_items, min_residual = items.copy(), residual
                if residual == 0:
                    break
            bins.append(best_items)
            self._adjust(best_items, -1)
        return bins

    def solve(self, max_bins: int) -> Bins | None:
        """Find a packing into at most `max_bins` by depth-first search with an explicit stack."""
        self._restock()
        waste_budget = max_bins * self._capacity - sum(self._lengths)
        bins: Bins = []
        stack = [self._completions(waste_budget)]
        while stack and self._steps_left > 0:
            if items := next(stack[-1], None):
                bins.append(items)
                waste_budget -= self._capacity - sum(items)
                self._adjust(items, -1)
                if not self._in_stock:
                    return bins
                stack.append(self._completions(waste_budget))
            else:
                stack.pop()
                if bins:
                    waste_budget += self._capacity - sum(bins[-1])
                    self._adjust(bins.pop(), 1)
        return None

    def _restock(self) -> None:
        self._stock = Counter(self._lengths)
        self._in_stock = sum(1 << length for length in self._stock)

    def _adjust(self, lengths: list[int], delta: int) -> None:
        for length in lengths:
            self._stock[length] += delta
            if self._stock[length] == max(delta, 0):
                self._in_stock ^= 1 << length

    def _completions(self, waste_budget: int) -> Iterator[list[int]]:
        """Yield undominated completions for the largest remaining length, within `waste_budget`.

        Full bins are yielded immediately; the rest are yielded in batches, fullest first.
        """
        batch: Bins = []
        for items, residual, remaining_mask in self._fillings():
            if self._steps_left <= 0:
                return
            self._steps_left -= 1
            if residual <= waste_budget and not _is_dominated(
                items[1:], residual, remaining_mask
            ):
                if residual == 0:
                    yield items.copy()
                else:
                    batch.append(items.copy())
            if len(batch) == _FILLINGS_PER_BATCH:
                yield from sorted(batch, key=sum, reverse=True)
                batch = []
        yield from sorted(batch, key=sum, reverse=True)

    def _fillings(self) -> Iterator[tuple[list[int], int, int]]:
        """Yield (items, residual capacity, bitset of remaining lengths) for each candidate bin.

        Items are in descending order, and no smaller remaining length fits in the bin.
        """
        remaining_mask = self._in_stock
        residual = self._capacity
        max_length = self._capacity
        items: list[int] = []
        used_counts: Counter[int] = Counter()
        while True:
            while feasible_mask := remaining_mask & (
                (2 << min(residual, max_length)) - 1
            ):
                max_length = feasible_mask.bit_length() - 1
                count = min(
                    self._stock[max_length] - used_counts[max_length],
                    residual // max_length,
                )
                items += [max_length] * count
                used_counts[max_length] += count
                residual -= max_length * count
                if used_counts[max_length] == self._stock[max_length]:
                    remaining_mask ^= 1 << max_length
            yield items, residual, remaining_mask
            if len(items) == 1:
                return
            last = items.pop()
            used_counts[last] -= 1
            remaining_mask = remaining_mask | 1 << last
            residual = residual + last
            max_length = last - 1


def _is_dominated(items: list[int], residual: int, remaining_mask: int) -> bool:
    """Return whether a remaining length can be added, or swapped for one or more smaller items."""
    subset_sums, multi_item_sums = 0, 0
    for length in items:
        multi_item_sums |= subset_sums << length
        subset_sums |= (subset_sums | 1) << length
    if multi_item_sums & remaining_mask:
        return True
    dominating_mask, width = (subset_sums | 1) << 1, 1
    while width < residual:
        step = min(width, residual - width)
        dominating_mask = dominating_mask | dominating_mask << step
        width = width + step
    return residual > 0 and bool(dominating_mask & remaining_mask)
