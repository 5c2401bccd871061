"""NumPy helpers for vectorized operations on variable-length rows within a task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first entry and each entry that differs from the previous one in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def run_starts_and_lengths(start_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run marked by ``run_start_mask``."""
    starts = np.flatnonzero(start_mask)
    return starts, np.diff(starts, append=len(start_mask))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of keys that fit in int32. Sorting packed key-index pairs is several times faster."""
    return np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys))) & 0xFFFFFFFF


def hash_to_buckets(ids: np.ndarray, n_buckets: int) -> np.ndarray:
    """Hash each 64-bit id to a bucket in ``[0, n_buckets)``, distributing even patterned ids uniformly."""
    return (
        (ids.view(np.uint64) * np.uint64(_HASH_BASE) >> 32) * np.uint64(n_buckets) >> 32
    ).view(np.int64)


def find_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary search a sorted array, returning each value's insertion index and whether it was found."""
    indices = np.searchsorted(sorted_keys, values)
    found = (
        sorted_keys.take(indices, mode="clip") == values
        if len(sorted_keys)
        else np.zeros(len(values), bool)
    )
    return indices, found


def slice_by_size(sizes: np.ndarray, target: int) -> Iterator[slice]:
    """Split rows into contiguous slices, each exceeding the target size by at most its last row."""
    for start, length in zip(
        *run_starts_and_lengths(
            run_start_mask(lengths_to_offsets(sizes)[:-1] // target)
        ),
        strict=True
    ):
        yield slice(int(start), int(start + length))


class Ragged(NamedTuple):
    """A ragged array in which row ``n`` is ``values[offsets[n]:offsets[n + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build from an Arrow list column, which must not contain nulls."""
        lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().to_numpy()),
        )

    @classmethod
    def from_binary(cls, strings: pa.Array) -> "Ragged":
        """Build one row of bytes per string. Nulls become empty rows."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            strings.offset : strings.offset + len(strings) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array with the raw bytes of each row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths())

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, indices: np.ndarray) -> "Ragged":
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return Ragged(self.values[ranges(starts, lengths)], lengths_to_offsets(lengths))

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self, terms: np.ndarray, dtype: type = np.float64) -> np.ndarray:
        """Sum ``terms`` (one scalar or vector per value) within each row. Empty rows sum to zero."""
        non_empty_rows = np.flatnonzero(self.lengths())
        totals = np.zeros((len(self.offsets) - 1, *terms.shape[1:]), dtype)
        totals[non_empty_rows] = np.add.reduceat(
            terms, self.offsets[non_empty_rows], dtype=dtype
        )
        return totals

    def as_sets(self) -> "Ragged":
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for index in range(len(self.offsets) - 1):
            sorted_rows.row(index).sort()
        return sorted_rows.where(run_start_mask(sorted_rows.values, self.owners()))


class RollingHash:
    """Computes the 64-bit polynomial hash of any contiguous slice of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            np.cumprod(np.full(len(values), _HASH_BASE, np.uint64)) * values,
            out=self._sums[1:],
        )
        self._unshift = np.cumprod(
            np.full(len(values) + 1, _HASH_BASE_INVERSE, np.uint64)
        ) * np.uint64(_HASH_BASE)

    def of(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return (self._sums[starts + lengths] - self._sums[starts]) * self._unshift[
            starts
        ]

    def windows(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of the given length, indexed by start position."""
        return (self._sums[length:] - self._sums[:-length]) * self._unshift[:-length]
