"""Pack document pieces into training sequences using bounded-space best-fit bin packing (Csirik and Johnson, 2001)."""

import math
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapsift.llm.tokenizing import SEQUENCE_LENGTH
from snapsift.runtime.scratch import materialize

MAX_OPEN_BINS = 4096
LANE_PIECES = 8192

_LANE_SHIFT = 32


class BestFitPacker:
    """Online best-fit bin packer that keeps at most ``open_bins`` bins open and never moves a placed piece.

    Bit ``n`` of a bitmask is set when an open bin has room for exactly ``n`` tokens, so finding the best fit takes a
    shift and a lowest-set-bit lookup. If opening a new bin would exceed the limit, the fullest bin is closed.
    """

    def __init__(self, capacity: int, open_bins: int):
        self._capacity = capacity
        self._vacancies = open_bins
        self._spaces = 0
        self._bins_by_space: dict[int, list[int]] = defaultdict(list)
        self._bins_made = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign the next piece to a bin and return the bin ID and the piece's offset within it."""
        if not length or not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece must have 1 to {self._capacity} tokens, not {length}"
            )
        if self._spaces >> length:
            bin_id, free_space = self._take_fullest(length)
        else:
            if length < self._capacity and not self._vacancies:
                self._take_fullest(0)
            bin_id = self._bins_made
            free_space = self._capacity
            self._bins_made += 1
        if free_space > length:
            self._keep_open(bin_id, free_space - length)
        return bin_id, self._capacity - free_space

    def _take_fullest(self, min_space: int) -> tuple[int, int]:
        fit_mask = self._spaces >> min_space
        free_space = min_space + (fit_mask & -fit_mask).bit_length() - 1
        bin_id = self._bins_by_space[free_space].pop()
        if not self._bins_by_space[free_space]:
            self._spaces ^= 1 << free_space
        self._vacancies += 1
        return bin_id, free_space

    def _keep_open(self, bin_id: int, free_space: int) -> None:
        self._bins_by_space[free_space].append(bin_id)
        self._spaces |= 1 << free_space
        self._vacancies -= 1


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    open_bins: int = MAX_OPEN_BINS,
    lane_pieces: int = LANE_PIECES,
) -> DataFrame:
    """Assign each row from ``tokenize_into_pieces`` a ``sequence_id`` and an ``offset``, packed contiguously from 0.

    Pieces are hash-partitioned into lanes of about ``lane_pieces`` rows, so a large source or a very long document
    cannot cause skew. Each lane is packed independently, ordered by descending length, then ``doc_id`` and ``piece``,
    so the result is deterministic across partitionings and retries. Duplicate rows are all packed. Existing
    ``sequence_id`` and ``offset`` columns are replaced and other columns are preserved. A ``length`` outside 1 to
    ``capacity`` fails the job.
    """
    if min(capacity, open_bins, lane_pieces) < 1:
        raise ValueError("capacity, open_bins and lane_pieces must be positive")
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    num_lanes = max(1, math.ceil(pieces.count() / lane_pieces))

    def pack_lanes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_lane_id = packer = None
        for batch in batches:
            sequence_ids, offsets = [], []
            for lane_id, length in zip(
                batch["sequence_id"].to_pylist(),
                batch["length"].to_pylist(),
                strict=True,
            ):
                if lane_id != current_lane_id:
                    current_lane_id = lane_id
                    packer = BestFitPacker(capacity, open_bins)
                bin_id, offset = packer.place(length)
                sequence_ids.append(lane_id + bin_id)
                offsets.append(offset)
            packed = batch.drop_columns("sequence_id").append_column(
                "sequence_id", pa.array(sequence_ids, pa.int64())
            )
            yield packed.append_column("offset", pa.array(offsets, pa.int64()))

    # Each lane is identified by its first sequence ID.
    lane = F.shiftleft(
        F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(num_lanes)), _LANE_SHIFT
    )
    partitioned = pieces.withColumn("sequence_id", lane).repartition("sequence_id")
    sorted_pieces = partitioned.sortWithinPartitions(
        "sequence_id", F.desc("length"), "doc_id", "piece"
    )
    return sorted_pieces.mapInArrow(
        pack_lanes, StructType([*partitioned.schema]).add("offset", "long")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's token ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for the attention mask."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
