"""Bin packing over a length histogram: greedy pairing of large items, then best-fit decreasing.

Items of equal length are interchangeable, as are bins with the same contents. The plan therefore
assigns ranges of items to ranges of bins, and its size depends only on the capacity.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter, deque
from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Assignment of items ``[first_item, end_item)`` of one length to bins from ``first_bin`` on.

    Each bin holds ``per_bin`` of these items, stored contiguously from ``first_offset``.
    """

    length: int
    first_item: int
    end_item: int
    first_bin: int
    per_bin: int
    first_offset: int


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Place ``counts[length]`` items of each length in bins of the given capacity."""
    if not all(0 < length <= capacity for length in counts):
        raise ValueError(f"Every length must be from 1 to {capacity}")
    packer = _BinPacker(counts, capacity)
    packer.match_large([length for length in sorted(counts) if 3 * length > capacity])
    for length in sorted(counts, reverse=True):
        packer.best_fit(length)
    return packer.placements


class _BinPacker:
    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.counts = counts
        self.left = Counter(counts)
        self.placements: list[Placement] = []
        self.n_bins = 0
        self.gaps: list[int] = []
        self.bins_by_gap: dict[int, deque[range]] = {}

    def match_large(self, lengths: list[int]) -> None:
        """Pair the largest remaining item with the largest that still fits. At most two fit per bin."""
        while lengths:
            length = lengths[-1]
            free_space = self.capacity - length
            if length <= free_space and self.left[length] > 1:
                bins = self._new_bins(self.left[length] // 2)
                self._offer(bins, self._place(length, bins, 2, self.capacity))
            elif self.left[length]:
                match_index = bisect_right(lengths, min(free_space, length - 1)) - 1
                pair = [length, lengths[match_index]] if match_index >= 0 else [length]
                bins = self._new_bins(min(self.left[size] for size in pair))
                gap = self.capacity
                for size in pair:
                    gap = self._place(size, bins, 1, gap)
                self._offer(bins, gap)
                if match_index >= 0 and not self.left[lengths[match_index]]:
                    del lengths[match_index]
            else:
                lengths.pop()

    def best_fit(self, length: int) -> None:
        """Place each item in the smallest gap that fits. That bin remains the best fit until full."""
        while remaining := self.left[length]:
            if (gap_index := bisect_left(self.gaps, length)) == len(self.gaps):
                self._offer(
                    self._new_bins(-(-remaining // (self.capacity // length))),
                    self.capacity,
                )
            gap = self.gaps[gap_index]
            bins = self._take(gap_index)
            per_bin = min(gap // length, remaining)
            used = bins[: remaining // per_bin]
            unused = bins[remaining // per_bin :]
            self._offer(unused, gap)
            self._offer(used, self._place(length, used, per_bin, gap))

    def _place(self, length: int, bins: range, per_bin: int, gap: int) -> int:
        """Place items in bins with ``gap`` free space, and return the free space left per bin."""
        first_item = self.counts[length] - self.left[length]
        n_items = len(bins) * per_bin
        self.left[length] -= n_items
        self.placements.append(
            Placement(
                length,
                first_item,
                first_item + n_items,
                bins.start,
                per_bin,
                self.capacity - gap,
            )
        )
        return gap - per_bin * length

    def _new_bins(self, n_bins: int) -> range:
        self.n_bins += n_bins
        return range(self.n_bins - n_bins, self.n_bins)

    def _offer(self, bins: range, gap: int) -> None:
        if bins and gap:
            if gap not in self.bins_by_gap:
                insort(self.gaps, gap)
            self.bins_by_gap.setdefault(gap, deque()).append(bins)

    def _take(self, gap_index: int) -> range:
        queue = self.bins_by_gap[self.gaps[gap_index]]
        bins = queue.popleft()
        if not queue:
            del self.bins_by_gap[self.gaps.pop(gap_index)]
        return bins
