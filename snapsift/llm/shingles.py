"""Convert documents to sets of hashed word shingles and count the shingles unique to each document."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsift.llm.arrays import (
    Ragged,
    RollingHash,
    lengths_to_offsets,
    ranges,
    run_start_mask,
    run_starts_and_lengths,
    hash_to_buckets,
    stable_argsort,
)
from snapsift.llm.text import hash_strings, slice_batches, split_on_whitespace
from snapsift.runtime.session import get_shuffle_partitions

# Each task counts one bucket at a time: about this much text's worth of shingles, drawn evenly from the corpus.
BUCKET_TEXT_BYTES = 16 << 20

_COMBINED_BYTES = 4 << 20
_POSTINGS_SCHEMA = "bucket bigint, doc_ids array<bigint>, counts array<int>, keys array<int>, shared_keys array<int>"


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    Text is lowercased (A-Z only) and split on ASCII whitespace. A text with fewer than ``width`` words produces one
    shingle, or none if it has no words.
    """
    words, offsets = split_on_whitespace(pc.ascii_lower(texts))
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = ranges(offsets[:-1], shingle_counts)
    lengths = np.repeat(np.minimum(word_counts, width), shingle_counts)
    return Ragged(
        RollingHash(hash_strings(words)).of(starts, lengths).view(np.int64),
        lengths_to_offsets(shingle_counts),
    ).as_sets()


def _lists_by_group(
    values: np.ndarray, group_ids: np.ndarray, output_groups: np.ndarray
) -> pa.Array:
    """Collect ``values`` into one list per group in ``output_groups``. Values must be sorted by ``group_ids``."""
    return Ragged(
        values, np.append(np.searchsorted(group_ids, output_groups), len(values))
    ).to_lists()


def _build_postings(
    doc_ids: np.ndarray, shingles: Ragged, num_buckets: int
) -> pa.RecordBatch:
    """Build one postings row per bucket for a batch of documents, using four bytes per shingle.

    ``keys`` holds the shingles that occur once in the batch, grouped by document. The rest are deduplicated into
    ``shared_keys``, so very common shingles do not skew bucket sizes.
    """

    def assign_buckets(hashes: np.ndarray) -> np.ndarray:
        return (((hashes >> 32) + (1 << 31)) * num_buckets) >> 32

    order = np.argsort(shingles.values)
    starts, lengths = run_starts_and_lengths(run_start_mask(shingles.values[order]))
    shared_hashes = shingles.values[order[starts[lengths > 1]]]
    unshared_indices = np.sort(order[starts[lengths == 1]])
    unshared_indices = unshared_indices[
        stable_argsort(assign_buckets(shingles.values[unshared_indices]))
    ]
    unshared_hashes = shingles.values[unshared_indices]
    doc_indices = shingles.owners()[unshared_indices]
    unshared_buckets = assign_buckets(unshared_hashes)
    shared_buckets = assign_buckets(shared_hashes)
    group_starts, counts = run_starts_and_lengths(
        run_start_mask(unshared_buckets, doc_indices)
    )
    bucket_ids = np.union1d(unshared_buckets[group_starts], shared_buckets)
    return pa.record_batch(
        {
            "bucket": bucket_ids,
            "doc_ids": _lists_by_group(
                doc_ids[doc_indices[group_starts]],
                unshared_buckets[group_starts],
                bucket_ids,
            ),
            "counts": _lists_by_group(
                counts.astype(np.int32), unshared_buckets[group_starts], bucket_ids
            ),
            "keys": _lists_by_group(
                unshared_hashes.astype(np.int32), unshared_buckets, bucket_ids
            ),
            "shared_keys": _lists_by_group(
                shared_hashes.astype(np.int32), shared_buckets, bucket_ids
            ),
        }
    )


def _count_unshared_keys(bucket: pa.Table, num_partitions: int) -> pa.Table:
    """Count each document's unshared keys in one bucket, returning one row per document partition (``home``)."""
    doc_ids, counts, keys, shared_keys = (
        Ragged.from_arrow(column).values for column in bucket.columns[1:]
    )
    all_keys = np.concatenate([keys, shared_keys])
    order = stable_argsort(all_keys)
    is_run_start = run_start_mask(all_keys[order])
    is_unshared = np.empty(len(order), bool)
    is_unshared[order] = is_run_start & np.roll(is_run_start, -1)
    unshared_counts = Ragged(keys, lengths_to_offsets(counts)).sums(
        is_unshared[: len(keys)], np.int32
    )
    doc_ids, unshared_counts = (
        doc_ids[unshared_counts > 0],
        unshared_counts[unshared_counts > 0],
    )
    partition_ids = hash_to_buckets(doc_ids, num_partitions)
    order, output_partitions = stable_argsort(partition_ids), np.unique(partition_ids)
    list_columns = [
        _lists_by_group(values[order], partition_ids[order], output_partitions)
        for values in (doc_ids, unshared_counts)
    ]
    return pa.table([output_partitions, *list_columns], ["home", "doc_ids", "counts"])


def _add_up(home: pa.Table) -> pa.Table:
    doc_ids, inverse_indices = np.unique(
        Ragged.from_arrow(home["doc_ids"]).values, return_inverse=True
    )
    totals = np.bincount(inverse_indices, Ragged.from_arrow(home["counts"]).values)
    return pa.table({"doc_id": doc_ids, "n_private": totals.astype(np.int64)})


def count_unshared_shingles(documents: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id`` and ``n_private``, a lower bound on the document's shingles that occur in no other row.

    Shingles are compared by truncated hash, so a rare collision can make an unshared shingle look shared, but never
    the reverse.
    """
    text_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = max(
        get_shuffle_partitions(documents.sparkSession),
        math.ceil(text_bytes / BUCKET_TEXT_BYTES),
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _COMBINED_BYTES):
            yield _build_postings(
                batch["doc_id"].to_numpy(),
                shingle_sets(batch["text"], width),
                num_buckets,
            )

    def count_bucket(bucket: pa.Table) -> pa.Table:
        return _count_unshared_keys(bucket, num_buckets)

    postings = documents.select("doc_id", "text").mapInArrow(
        emit_postings, _POSTINGS_SCHEMA
    )
    partial_counts = postings.groupBy("bucket").applyInArrow(
        count_bucket, "home bigint, doc_ids array<bigint>, counts array<int>"
    )
    return partial_counts.groupBy("home").applyInArrow(
        _add_up, "doc_id bigint, n_private bigint"
    )
