"""Bin packing for one pool of lengths: best-fit decreasing, then swaps between underfull bins."""

import heapq
from bisect import bisect_left, insort
from itertools import combinations_with_replacement

import numpy as np

Bin = list[int]

MAX_SWEEPS = 40


def pack_lengths(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return the zero-based bin index assigned to each length."""
    bins = refine_bins(pack_best_fit_decreasing(lengths.tolist(), capacity), capacity)
    bin_indices = np.repeat(np.arange(len(bins)), [len(items) for items in bins])
    packed_lengths = np.array([length for items in bins for length in items])
    # Equal lengths are interchangeable, so input and packed lengths can be matched by sort order.
    assignments = np.empty(len(lengths), np.int64)
    assignments[np.argsort(lengths, kind="stable")] = bin_indices[
        np.argsort(packed_lengths, kind="stable")
    ]
    return assignments


def pack_best_fit_decreasing(lengths: list[int], capacity: int) -> list[Bin]:
    """Place each length, in descending order, into the fullest bin with enough free space."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        best_fit = bisect_left(open_bins, (length, 0))
        if best_fit < len(open_bins):
            free_space, bin_index = open_bins.pop(best_fit)
        else:
            free_space, bin_index = capacity, len(bins)
            bins.append([])
        bins[bin_index].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))
    return bins


def refine_bins(bins: list[Bin], capacity: int) -> list[Bin]:
    """Move and swap lengths between underfull bins while the sum of squared loads increases.

    The sum increases when load moves from an emptier bin to a fuller one, which concentrates free
    space in a few bins until they are empty. The search also stops once the bin count reaches its
    lower bound.
    """
    min_bins = -(-sum(map(sum, bins)) // capacity)
    bins = [list(items) for items in bins]
    for _ in range(MAX_SWEEPS):
        underfull = sorted((items for items in bins if sum(items) < capacity), key=sum)
        if len(bins) <= min_bins or not _SwapIndex(underfull[::-1], capacity).sweep():
            break
        bins = [items for items in bins if items]
    return bins


class _SwapIndex:
    """Swap candidates (one or two lengths from an underfull bin), indexed by total length."""

    def __init__(self, bins: list[Bin], capacity: int):
        self._bins, self._capacity = bins, capacity
        self._versions = [0] * len(bins)
        # Per total: a min-heap of (load, bin, version, lengths) and a lower bound on those loads.
        self._offers: list[list] = [[] for _ in range(capacity + 1)]
        self._least_fill = np.full(capacity + 1, np.inf)
        for bin_index in range(len(bins)):
            self._advertise(bin_index)

    def sweep(self) -> bool:
        """Apply the best improving swap for each bin and return whether any swap was made."""
        return sum(self._fill_up(bin_index) for bin_index in range(len(self._bins))) > 0

    def _fill_up(self, target_bin: int) -> bool:
        load = sum(self._bins[target_bin])
        if load in (0, self._capacity):
            return False
        self._versions[target_bin] += 1
        outgoing_by_total = {0: (), **_get_swap_candidates(self._bins[target_bin])}
        load_deltas = np.arange(1, self._capacity - load + 1)
        incoming_totals = np.array(list(outgoing_by_total))[:, None] + load_deltas
        while True:
            improvement = load_deltas * (
                load_deltas + load - self._least_fill[incoming_totals]
            )
            row, column = divmod(int(improvement.argmax()), len(load_deltas))
            if improvement[row, column] <= 0:
                self._advertise(target_bin)
                return False
            total = int(incoming_totals[row, column])
            if self._confirm(total):
                _, source_bin, _, incoming = self._offers[total][0]
                self._trade(
                    target_bin,
                    source_bin,
                    incoming,
                    outgoing_by_total[total - column - 1],
                )
                return True

    def _confirm(self, total: int) -> bool:
        """Evict stale candidates for ``total`` and return whether its lower bound is unchanged."""
        heap = self._offers[total]
        previous_bound = self._least_fill[total]
        while heap and heap[0][2] != self._versions[heap[0][1]]:
            heapq.heappop(heap)
        self._least_fill[total] = heap[0][0] if heap else np.inf
        return self._least_fill[total] == previous_bound

    def _trade(
        self, target_bin: int, source_bin: int, incoming: tuple, outgoing: tuple
    ) -> None:
        for bin_index, to_remove, to_add in (
            (target_bin, outgoing, incoming),
            (source_bin, incoming, outgoing),
        ):
            for length in to_remove:
                self._bins[bin_index].remove(length)
            self._bins[bin_index].extend(to_add)
            self._versions[bin_index] += 1
            self._advertise(bin_index)

    def _advertise(self, bin_index: int) -> None:
        load = sum(self._bins[bin_index])
        if load < self._capacity:
            for total, lengths in _get_swap_candidates(self._bins[bin_index]).items():
                heapq.heappush(
                    self._offers[total],
                    (load, bin_index, self._versions[bin_index], lengths),
                )
                self._least_fill[total] = min(self._least_fill[total], load)


def _get_swap_candidates(items: Bin) -> dict[int, tuple[int, ...]]:
    """Map each possible sum of one or two lengths in a bin to lengths that produce it."""
    distinct_lengths = sorted(set(items))
    pairs = combinations_with_replacement(distinct_lengths, 2)
    pairs_by_total = {a + b: (a, b) for a, b in pairs if a != b or items.count(a) > 1}
    return pairs_by_total | {length: (length,) for length in distinct_lengths}
