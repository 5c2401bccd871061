"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in small space", 2007), within a task.

For any two suffixes, there is a common shift smaller than ``PERIOD`` that moves both to sampled positions. Once the
sampled suffixes are ranked, breaking a tie of any length therefore takes at most ``PERIOD`` bytes and one rank
comparison. Only the text, the sample ranks and one bucket of the suffix array are held in memory at a time.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from snapsift.llm.arrays import run_start_mask, run_starts_and_lengths, stable_argsort

# Difference cover: every residue modulo PERIOD is the difference of two elements of COVER.
PERIOD = 64
COVER = (1, 2, 3, 6, 15, 17, 35, 43, 60)

BUCKET_SUFFIXES = 1 << 15

_WORD = 8
_IS_SAMPLED = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, COVER
)
_COMMON_SHIFT = (_IS_SAMPLED[:, None] & _IS_SAMPLED[None, :]).argmax(axis=2)
_PLACE_IN_COVER = np.searchsorted(COVER, np.arange(PERIOD))


class _PartialOrder:
    """Partially sorted items: groups are in order, but the items within each group are still tied."""

    def __init__(self, items: np.ndarray):
        self.items = items.copy()
        self.heads = np.arange(len(items)) == 0
        self.tied = np.arange(len(items))

    def refine(self, keys: np.ndarray) -> None:
        """Split tied groups using one sort key per index in ``tied``. Groups with all-equal keys are unchanged."""
        is_group_start = self.heads[self.tied]
        group_ids = np.cumsum(is_group_start)
        needs_split = np.zeros(len(group_ids) + 1, bool)
        needs_split[group_ids[run_start_mask(keys) & ~is_group_start]] = True
        to_sort = np.flatnonzero(needs_split[group_ids])
        by_key = to_sort[np.argsort(keys[to_sort])]
        order = by_key[stable_argsort(group_ids[by_key])]
        self.items[self.tied[to_sort]] = self.items[self.tied[order]]
        is_group_start[to_sort] |= run_start_mask(keys[order])
        self.heads[self.tied[to_sort]] = is_group_start[to_sort]
        self.tied = self.tied[~(is_group_start & np.roll(is_group_start, -1))]

    def tied_items(self) -> np.ndarray:
        return self.items[self.tied]


class SuffixSorter:
    """Sorts the suffixes of zero-padded ``data`` by at least their first ``depth`` bytes."""

    def __init__(self, data: np.ndarray, depth: int):
        sample = np.add.outer(
            np.arange(len(data) // PERIOD + 2) * PERIOD, COVER
        ).ravel()
        padded = np.pad(data, (0, 3 * PERIOD + _WORD))
        self._words = np.ndarray(len(padded) - _WORD, ">u8", padded, strides=1)
        self._sample_ranks = self._rank_sample(sample, depth)

    def _by_first_period(self, starts: np.ndarray) -> _PartialOrder:
        order = _PartialOrder(starts)
        for offset in range(0, PERIOD, _WORD):
            order.refine(self._words[order.tied_items() + offset].astype(np.uint64))
        return order

    @staticmethod
    def _sample_number(starts: np.ndarray) -> np.ndarray:
        return starts // PERIOD * len(COVER) + _PLACE_IN_COVER[starts & (PERIOD - 1)]

    def _rank_sample(self, sample: np.ndarray, depth: int) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling. Stepping by whole periods keeps lookups within the sample."""
        order = self._by_first_period(sample)
        ranks = np.empty(len(sample), np.int32)
        n_periods = 1
        order.items = self._sample_number(order.items)
        while True:
            ranks[order.items] = np.cumsum(order.heads)
            if n_periods * PERIOD >= depth:
                return ranks
            order.refine(
                ranks.take(order.tied_items() + n_periods * len(COVER), mode="clip")
            )
            n_periods *= 2

    def _sort_bucket(self, starts: np.ndarray) -> np.ndarray:
        """Sort by the first ``PERIOD`` bytes, then break remaining ties with a vectorized quicksort on sample ranks."""
        order = self._by_first_period(starts)
        while len(order.tied):
            tied = order.tied_items()
            group_starts, group_sizes = run_starts_and_lengths(order.heads[order.tied])
            pivots = np.repeat(tied[group_starts + group_sizes // 2], group_sizes)
            shifts = _COMMON_SHIFT[tied & (PERIOD - 1), pivots & (PERIOD - 1)]
            ranks, pivot_ranks = (
                self._sample_ranks[self._sample_number(pos + shifts)]
                for pos in (tied, pivots)
            )
            # Suffixes that match the pivot to the full depth are already sorted; unique keys remove them from the ties.
            order.refine(
                np.where(
                    ranks == pivot_ranks,
                    np.arange(len(tied)),
                    np.sign(ranks - pivot_ranks) * len(tied),
                )
            )
        return order.items

    def buckets(
        self, starts: np.ndarray, size: int = BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``starts`` in order, range-partitioned into buckets of about ``size`` suffixes."""
        first_words = self._words[starts].astype(np.uint64)
        splitters = np.unique(np.sort(first_words)[size::size])
        bucket_ids = np.searchsorted(splitters, first_words)
        for bucket_id in range(len(splitters) + 1):
            yield self._sort_bucket(starts[bucket_ids == bucket_id])


def find_repeated_windows(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Flag each start whose ``length``-byte window also occurs at another start, by comparing adjacent suffixes."""
    windows = sliding_window_view(data, length)
    is_repeated = np.zeros(len(data), bool)
    previous_suffix = starts[:0]
    for bucket in SuffixSorter(data, length).buckets(starts):
        suffixes = np.concatenate([previous_suffix, bucket])
        pairs = np.flatnonzero(np.diff(windows[suffixes, -1]) == 0)
        pairs = pairs[
            (windows[suffixes[pairs]] == windows[suffixes[pairs + 1]]).all(axis=1)
        ]
        is_repeated[suffixes[pairs]] = is_repeated[suffixes[pairs + 1]] = True
        previous_suffix = suffixes[-1:]
    return is_repeated[starts]
