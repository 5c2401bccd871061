"""Compare the shingle sets of one tile within a task, using the bitmap filter (Sandes, Teodoro and Melo, 2020).

Each shingle flips one bit of its set's bitmap, so the Hamming distance between two bitmaps is a lower bound on the
size of the sets' symmetric difference. This gives an upper bound on their overlap, and exact intersections are
computed only for pairs that can still meet the similarity threshold.
"""

import numpy as np
import pyarrow as pa

from snapsift.llm.arrays import Ragged, find_sorted, lengths_to_offsets

LINKS_SCHEMA = "set_id bigint, linked_id bigint, n_links bigint"


def build_bitmaps(sets: Ragged) -> np.ndarray:
    """Build one bitmap of 64-bit words per set, with at least two bits per shingle of the largest set."""
    n_sets = len(sets.offsets) - 1
    n_bits = max(64, 2 << int(sets.lengths().max()).bit_length())
    bit_indices = sets.owners() * n_bits + (sets.values & (n_bits - 1))
    words = np.zeros(n_sets * n_bits // 64, np.uint64)
    np.bitwise_xor.at(
        words, bit_indices >> 6, np.uint64(1) << (bit_indices & 63).astype(np.uint64)
    )
    return words.reshape(n_sets, -1)


def overlap_bounds(
    bitmaps: np.ndarray, sizes: np.ndarray, row: int, candidates: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the number of shingles one set shares with each candidate."""
    hamming_distances = np.bitwise_count(bitmaps[candidates] ^ bitmaps[row]).sum(
        axis=1, dtype=np.int64
    )
    return (sizes[row] + sizes[candidates] - hamming_distances) // 2


def count_overlaps(sets: Ragged, row: int, candidates: np.ndarray) -> np.ndarray:
    """Return the exact intersection size of one sorted row with each candidate."""
    candidate_sets = sets.take(candidates)
    return candidate_sets.sums(
        find_sorted(sets.row(row), candidate_sets.values)[1], np.int64
    )


def diff_from_majority(sets: Ragged) -> Ragged:
    """Return each set's sorted symmetric difference with the shingles that occur in a majority of the sets.

    Two sets have the same symmetric difference as their diffs, and for near-duplicates the diffs are much smaller.
    """
    n_sets = len(sets.offsets) - 1
    shingles, counts = np.unique(sets.values, return_counts=True)
    majority_shingles = shingles[2 * counts > n_sets]
    diffs = [
        np.setxor1d(sets.row(row), majority_shingles, assume_unique=True)
        for row in range(n_sets)
    ]
    return Ragged(
        np.concatenate(diffs), lengths_to_offsets([len(diff) for diff in diffs])
    )


def link_tile(tile: pa.Table, threshold_pct: int) -> pa.Table:
    """For each matched set in the tile, return its connected component's smallest set id and its linked document count.

    A pair may appear in several tiles but is counted only in the tile for its two blocks, its lower band and its
    lowest shared anchor. The result has one row per matched set, regardless of how many pairs it is in.
    """
    ids, copies, blocks, is_native = (
        tile[name].to_numpy() for name in ("set_id", "copies", "block", "native")
    )
    sets = Ragged.from_arrow(tile["shingles"])
    lower_anchors = Ragged.from_arrow(tile["lower_anchors"])
    sizes = sets.lengths()
    bitmaps = build_bitmaps(sets)
    paired_blocks = tile["facing"].to_numpy()
    diffs = diff_from_majority(sets)
    net_sizes = sizes - diffs.lengths()

    def filter_by_jaccard(
        row: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        return candidates[
            100 * overlaps
            >= threshold_pct * (sizes[row] + sizes[candidates] - overlaps)
        ]

    component_ids = ids.copy()
    n_links = np.zeros(len(ids), np.int64)
    for row in range(1, len(ids)):
        candidates = np.flatnonzero(
            (blocks[:row] == paired_blocks[row]) & (is_native[:row] | is_native[row])
        )
        candidates = filter_by_jaccard(
            row, candidates, overlap_bounds(bitmaps, sizes, row, candidates)
        )
        if not len(candidates):
            continue
        candidates = candidates[count_overlaps(lower_anchors, row, candidates) == 0]
        candidates = filter_by_jaccard(
            row,
            candidates,
            (net_sizes[row] + net_sizes[candidates]) // 2
            + count_overlaps(diffs, row, candidates),
        )
        n_links[candidates] += copies[row]
        n_links[row] += copies[candidates].sum()
        merged_ids = np.unique(component_ids[np.append(candidates, row)])
        component_ids[find_sorted(merged_ids, component_ids)[1]] = merged_ids[0]
    return pa.table(
        {"set_id": ids, "linked_id": component_ids, "n_links": n_links}
    ).filter(n_links > 0)
