"""Blockwise suffix sorting with a difference cover (Burkhardt and Kärkkäinen, 2003 and 2007).

Ranks are precomputed only for suffixes that start at a residue in the cover. For any two suffixes,
some common shift of less than one period moves both into the cover. If their first periods match,
comparing two ranks therefore orders them, regardless of the length of their common prefix. This
lets the suffix array be built one bucket at a time, without ever materializing it in full.
"""

from collections.abc import Iterator

import numpy as np

from tillcast.llm.hashing import sliding_byte_view

# Every residue modulo PERIOD is the difference of two residues in the cover.
PERIOD = 32
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)

MIN_DEPTH = 2 * PERIOD
BUCKET_SUFFIXES = 1 << 15


class SuffixSorter:
    """Sorts suffixes by their first ``depth`` bytes. Each suffix must be at least that long."""

    def __init__(self, text: np.ndarray, depth: int):
        self.depth = depth
        self.periods = sliding_byte_view(text, f"S{PERIOD}")
        self.heads = sliding_byte_view(text, ">u8")
        self.ranks = _sample_ranks(text, depth - PERIOD)
        residues = np.arange(PERIOD)
        in_cover = np.isin((residues[:, None] + residues) % PERIOD, DIFFERENCE_COVER)
        self.steps_to_cover = (in_cover[:, None] & in_cover).argmax(axis=2)
        self.place_in_cover = np.searchsorted(DIFFERENCE_COVER, residues)

    def buckets(
        self, starts: np.ndarray, bucket_suffixes: int = BUCKET_SUFFIXES
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield suffix array buckets in order, with masks of entries that differ from the previous."""
        prefix_keys = self.heads[starts].astype(np.uint64)
        stride = max(1, bucket_suffixes // 64)
        splitters = np.unique(
            np.sort(prefix_keys[::stride])[:: bucket_suffixes // stride]
        )[1:]
        bucket_ids = np.searchsorted(splitters, prefix_keys, "right")
        for bucket in range(len(splitters) + 1):
            yield self._sort(starts[bucket_ids == bucket])

    def repeated(self, starts: np.ndarray) -> np.ndarray:
        """Return the sorted start offsets of suffixes whose first ``depth`` bytes match another's."""
        duplicates = [
            order[~_singleton_mask(is_group_start)]
            for order, is_group_start in self.buckets(starts)
        ]
        return np.sort(np.concatenate(duplicates))

    def _sort(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort by the first period, then break ties with a vectorized three-way quicksort."""
        periods = self.periods[starts]
        period_order = np.argsort(periods)
        order = starts[period_order]
        is_group_start = _change_mask(periods[period_order])
        tied = np.flatnonzero(~_singleton_mask(is_group_start))
        rng = np.random.default_rng(0)
        while len(tied):
            suffixes = order[tied]
            group_ids = np.cumsum(is_group_start[tied]) - 1
            group_starts = np.flatnonzero(is_group_start[tied])
            pivots = suffixes[
                rng.integers(group_starts, np.append(group_starts[1:], len(tied)))
            ]
            comparisons = self._compare(suffixes, pivots[group_ids])
            partition_ids = 3 * group_ids + comparisons
            partition_order = np.argsort(partition_ids, kind="stable")
            order[tied], is_group_start[tied] = suffixes[partition_order], _change_mask(
                partition_ids[partition_order]
            )
            tied = tied[
                (comparisons[partition_order] != 0)
                & ~_singleton_mask(is_group_start[tied])
            ]
        return order, is_group_start

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes with equal first periods, returning -1, 0 or 1 for each.

        Ranks cover only part of the last period, so it is compared directly when ranks tie.
        """
        steps = self.steps_to_cover[left % PERIOD, right % PERIOD]
        comparisons = np.sign(self._rank(left + steps) - self._rank(right + steps))
        tied = np.flatnonzero((comparisons == 0) & (left != right))
        left_tail, right_tail = (
            self.periods[s[tied] + self.depth - PERIOD] for s in (left, right)
        )
        comparisons[tied] = (left_tail > right_tail).astype(np.int8) - (
            left_tail < right_tail
        )
        return comparisons

    def _rank(self, starts: np.ndarray) -> np.ndarray:
        return self.ranks[
            starts // PERIOD * len(DIFFERENCE_COVER)
            + self.place_in_cover[starts % PERIOD]
        ]


def _sample_ranks(text: np.ndarray, depth: int) -> np.ndarray:
    """Rank the cover's suffixes by their first ``depth`` bytes, using prefix doubling in whole periods."""
    starts = (np.arange(0, len(text), PERIOD)[:, None] + DIFFERENCE_COVER).ravel()
    prefix_length = PERIOD + depth % PERIOD
    prefixes = sliding_byte_view(text, f"S{prefix_length}")[starts[starts < len(text)]]
    ranks = np.unique(prefixes, return_inverse=True)[1]
    while prefix_length < depth:
        n_periods = min(prefix_length, depth - prefix_length) // PERIOD
        rank_pairs = ranks << 32
        next_ranks = ranks[n_periods * len(DIFFERENCE_COVER) :]
        rank_pairs[: len(next_ranks)] += next_ranks
        ranks = np.unique(rank_pairs, return_inverse=True)[1]
        prefix_length += n_periods * PERIOD
    return ranks.astype(np.int32)


def _change_mask(values: np.ndarray) -> np.ndarray:
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def _singleton_mask(is_group_start: np.ndarray) -> np.ndarray:
    return is_group_start & np.append(is_group_start[1:], True)
