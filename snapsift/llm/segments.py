"""Content-defined chunking that always assigns identical byte windows to segments with the same key.

A window's core is its minimizer: the smallest hash among its ``span`` overlapping substrings. The core depends only
on the window's bytes and stays constant for about ``span / 2`` consecutive windows, which form one segment.
"""

from typing import NamedTuple

import numpy as np

from snapsift.llm.arrays import Ragged, RollingHash, ranges, run_start_mask

_BLOCK_WINDOWS = 1 << 15


class Segments(NamedTuple):
    """Parallel arrays of each segment's text row, start offset in the concatenated texts, window count and core."""

    rows: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    cores: np.ndarray


def _sliding_minima(values: np.ndarray, span: int) -> np.ndarray:
    window_size = 1
    while window_size < span:
        step = min(window_size, span - window_size)
        values = np.minimum(values[:-step], values[step:])
        window_size += step
    return values


def _core_changes(
    data: np.ndarray, length: int, span: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions where the core changes, and the new core at each position."""
    positions = [np.empty(0, np.int64)]
    cores = [np.empty(0, np.uint64)]
    for start in range(0, len(data) - length + 1, _BLOCK_WINDOWS):
        hashes = RollingHash(data[start : start + _BLOCK_WINDOWS + length - 1]).windows(
            length - span + 1
        )
        minima = _sliding_minima(hashes, span)
        change_indices = np.flatnonzero(run_start_mask(minima))
        positions.append(start + change_indices)
        cores.append(minima[change_indices])
    positions = np.concatenate(positions)
    cores = np.concatenate(cores).view(np.int64)
    is_change = run_start_mask(cores)
    return positions[is_change], cores[is_change]


def split_into_segments(texts: Ragged, length: int, span: int) -> Segments:
    """Split each text into segments of at most ``span`` windows, covering every ``length``-byte window exactly once."""
    change_positions, cores = _core_changes(texts.values, length, span)
    window_ends = np.maximum(texts.offsets[1:] - length + 1, texts.offsets[:-1])
    bounds = np.unique(np.concatenate([change_positions, texts.offsets, window_ends]))
    rows = np.searchsorted(texts.offsets, bounds[:-1], side="right") - 1
    # A core stays constant for more than ``span`` windows only in periodic text.
    segment_counts = np.where(
        bounds[:-1] < window_ends[rows], -(-np.diff(bounds) // span), 0
    )
    starts = np.repeat(bounds[:-1], segment_counts) + span * ranges(0, segment_counts)
    windows = np.minimum(np.repeat(bounds[1:], segment_counts) - starts, span)
    return Segments(
        np.repeat(rows, segment_counts),
        starts,
        windows,
        cores[np.searchsorted(change_positions, starts, side="right") - 1],
    )


def may_have_internal_repeats(segment: bytes, length: int) -> bool:
    """Check whether a segment may contain duplicate windows, which requires the overlap of all its windows to recur."""
    num_windows = len(segment) - length + 1
    return segment.find(segment[num_windows - 1 : length], num_windows) >= 0
