"""Detect benchmark items in documents, allowing for word substitutions, insertions and deletions.

An item that allows ``k`` errors is split into ``k + 1`` pieces, at least one of which must match exactly. Only the
regions around these exact matches are verified, using the bit-parallel edit distance of Myers (JACM, 1999).
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsift.llm.arrays import Ragged, RollingHash, ranges, run_start_mask
from snapsift.llm.text import hash_normalized_words, slice_batches

ERROR_PERCENT = 20
# The benchmark is indexed and broadcast in blocks of about this much text. Each block takes one scan of the corpus.
BLOCK_BYTES = 16 << 20

_PREFILTER_BITS = 22


def substring_edit_distance(pattern: Sequence, text: Sequence) -> int:
    """Return the minimum Levenshtein distance between ``pattern`` and any substring of ``text``.

    Each column of the distance matrix is encoded as two bit vectors: its positive and negative vertical deltas.
    """
    match_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        match_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row_bit = full_mask ^ (full_mask >> 1)
    vertical_pos, vertical_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = match_masks.get(symbol, 0)
        diagonal_zero = (
            (((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos)
            | match_mask
            | vertical_neg
        )
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += bool(horizontal_pos & last_row_bit) - bool(
            horizontal_neg & last_row_bit
        )
        vertical_pos = (
            (horizontal_neg << 1) | ~(diagonal_zero | (horizontal_pos << 1))
        ) & full_mask
        vertical_neg = (horizontal_pos << 1) & diagonal_zero & full_mask
        min_distance = min(min_distance, distance)
    return min_distance


class PieceIndex(NamedTuple):
    """Index of benchmark items: their hashed words, their error budgets, and their pieces sorted by hash."""

    words: np.ndarray
    offsets: np.ndarray
    budgets: np.ndarray
    hashes: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    distinct_lengths: np.ndarray
    sieve: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, error_percent: int) -> "PieceIndex":
        words = hash_normalized_words(texts)
        sizes = words.lengths()
        budgets = sizes * error_percent // 100
        piece_counts = np.minimum(budgets + 1, sizes)
        items = np.repeat(np.arange(len(sizes)), piece_counts)
        piece_indices = ranges(0, piece_counts)
        starts = piece_indices * sizes[items] // piece_counts[items]
        lengths = (piece_indices + 1) * sizes[items] // piece_counts[items] - starts
        hashes = RollingHash(words.values).of(words.offsets[items] + starts, lengths)
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[hashes >> (64 - _PREFILTER_BITS)] = True
        order = np.argsort(hashes)
        return cls(
            *words,
            budgets,
            hashes[order],
            items[order],
            starts[order],
            np.unique(lengths),
            prefilter,
        )

    def _hits(self, words: np.ndarray) -> np.ndarray:
        """Return all exact piece matches as a two-row array: positions in ``words``, and piece indices."""
        rolling_hash = RollingHash(words)
        hits = [np.empty((2, 0), np.int64)]
        for length in self.distinct_lengths:
            hashes = rolling_hash.windows(length)
            positions = np.flatnonzero(self.sieve[hashes >> (64 - _PREFILTER_BITS)])
            lower_bounds = np.searchsorted(self.hashes, hashes[positions])
            counts = (
                np.searchsorted(self.hashes, hashes[positions], side="right")
                - lower_bounds
            )
            hits.append(
                np.stack([np.repeat(positions, counts), ranges(lower_bounds, counts)])
            )
        return np.concatenate(hits, axis=1)

    def _regions(self, texts: Ragged) -> Iterator[tuple[int, int, int, int]]:
        """Return candidate regions as ``(row, item, start, end)``, merging overlaps for the same row and item."""
        positions, pieces = self._hits(texts.values)
        rows = np.searchsorted(texts.offsets, positions, side="right") - 1
        hits = np.stack([positions - self.starts[pieces], self.items[pieces], rows])
        aligned_starts, items, rows = hits[:, np.lexsort(hits)]
        max_lengths = (
            self.offsets[items + 1] - self.offsets[items] + self.budgets[items]
        )
        starts = np.maximum(aligned_starts - self.budgets[items], texts.offsets[rows])
        ends = np.minimum(aligned_starts + max_lengths, texts.offsets[rows + 1])
        is_start = run_start_mask(rows, items) | (starts > np.roll(ends, 1))
        return zip(
            rows[is_start],
            items[is_start],
            starts[is_start],
            ends[np.roll(is_start, -1)],
            strict=True,
        )

    def distances(self, texts: pa.Array) -> dict[tuple[int, int], int]:
        """Return the minimum edit distance for each ``(row, item)`` pair within the item's error budget."""
        words = hash_normalized_words(texts)
        patterns = Ragged(self.words, self.offsets)
        min_distances: dict[tuple[int, int], int] = {}
        for row, item, start, end in self._regions(words):
            distance = substring_edit_distance(
                patterns.row(item).tolist(), words.values[start:end].tolist()
            )
            if distance <= min_distances.get((row, item), self.budgets[item]):
                min_distances[row, item] = distance
        return min_distances


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").distinct()
    n_blocks = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / block_bytes
    )
    for block in range(n_blocks):
        yield items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        ).toArrow()


def _find_block_leaks(
    documents: DataFrame, block: pa.Table, error_percent: int
) -> DataFrame:
    index = PieceIndex.of(block["text"].combine_chunks(), error_percent)
    broadcast_index = documents.sparkSession.sparkContext.broadcast(
        (block["item_id"].combine_chunks(), *index)
    )

    def match_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, *fields = broadcast_index.value
        for batch in slice_batches(batches):
            if distances := PieceIndex(*fields).distances(batch["text"]):
                rows, items = np.array(list(distances)).T
                columns = [
                    batch["doc_id"].take(rows),
                    item_ids.take(items),
                    pa.array(distances.values(), pa.int32()),
                ]
                yield pa.record_batch(columns, ["doc_id", "item_id", "distance"])

    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(match_items, "doc_id bigint, item_id bigint, distance int")


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    error_percent: int = ERROR_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``distance`` for each benchmark match, without shuffling the corpus.

    The word-level edit distance may be at most ``error_percent`` of the item's word count, rounded down. Case,
    punctuation, whitespace and Unicode normalization form are ignored. Texts and items that are null or have no words
    never match. Benchmark items are deduplicated, duplicate document rows are matched separately, and null ids are
    passed through. Other columns are ignored. The result is empty if either input is empty.
    """
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be from 0 to 99")
    blocks = _blocks(benchmark, block_bytes)
    return reduce(
        DataFrame.union,
        (_find_block_leaks(documents, block, error_percent) for block in blocks),
    )


def contamination_report(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return a contamination flag, distinct item count and minimum distance for each document row, by ``doc_id``."""
    leak_stats = leaks.groupBy(F.col("doc_id").alias("leaking_id")).agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.min("distance").alias("min_distance"),
    )
    joined = documents.select("doc_id").join(
        leak_stats, F.col("doc_id").eqNullSafe(F.col("leaking_id")), "left"
    )
    n_items = F.coalesce("n_items", F.lit(0))
    return joined.select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        "min_distance",
    )


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` appears in ``leaks`` using a null-safe anti join, preserving all columns."""
    leaking_ids = leaks.select(F.col("doc_id").alias("leaking_id")).distinct()
    return documents.join(
        leaking_ids,
        documents["doc_id"].eqNullSafe(leaking_ids["leaking_id"]),
        "left_anti",
    )
