"""Match new lines to the removed lines they likely replace, for tables without a known key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapsift.functions.fingerprints import digest
from snapsift.functions.lines import field_count, fields
from snapsift.operators.compare import compare, is_new, is_removed
from snapsift.operators.skew import join_lookup
from snapsift.runtime.scratch import materialize

MIN_FIELDS = 3

_HASH_COLUMNS = ("others_a", "others_b")
_MASK_KEYS = (*_HASH_COLUMNS, "field_no")


def pair_changed_lines(prev: DataFrame, curr: DataFrame) -> DataFrame:
    """Match each new line to the removed lines that differ from it in exactly one field.

    Such lines are equal once that field is masked, so leave-one-out hashes serve as blocking keys and avoid
    pairwise comparison. The removed lines in each block are aggregated to a count and a minimum line before
    joining to the new lines, so no block produces a Cartesian product.

    Returns ``new_line``, the smallest candidate ``old_line``, the ``field_no`` in which the two differ,
    and ``n_candidates``.
    """
    changed_lines = materialize(
        compare(prev, curr)
        .where((is_new() | is_removed()) & (field_count("line") >= MIN_FIELDS))
        .select(digest("line").alias("line_id"), "line", is_new().alias("is_new")),
        "changed-lines",
    )
    new = changed_lines.where("is_new")
    removed = changed_lines.where("NOT is_new")

    # Join the line text back only after matching on hashes, to avoid shuffling each line once per field.
    new_hashes = _compute_leave_one_out_hashes(new)
    removed_hashes = _compute_leave_one_out_hashes(removed)
    matched_hashes = join_lookup(
        removed_hashes,
        new_hashes.select(*_MASK_KEYS).distinct(),
        _MASK_KEYS,
        "left_semi",
    )
    candidate_blocks = (
        matched_hashes.join(removed, "line_id")
        .groupBy(*_MASK_KEYS)
        .agg(F.min("line").alias("old_line"), F.count("*").alias("n_removed"))
    )
    best_matches = (
        join_lookup(new_hashes, candidate_blocks, _MASK_KEYS)
        .groupBy("line_id")
        .agg(
            F.min(F.struct("old_line", "field_no")).alias("best"),
            F.sum("n_removed").alias("n_candidates"),
        )
    )
    return best_matches.join(new, "line_id").select(
        F.col("line").alias("new_line"), "best.*", "n_candidates"
    )


def _compute_leave_one_out_hashes(lines: DataFrame) -> DataFrame:
    """Compute, for each line and ``field_no``, a 128-bit hash of all other fields and their positions.

    Field hashes are combined with XOR, so excluding one is O(1) regardless of the number of fields.
    """

    def hash_fields(name: str) -> Column:
        return F.transform(
            "values", lambda value, index: F.xxhash64(F.lit(name), index, value)
        )

    def xor_hashes(name: str) -> Column:
        return F.aggregate(
            name, F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
        )

    return (
        lines.select("line_id", fields("line").alias("values"))
        .select("line_id", *(hash_fields(name).alias(name) for name in _HASH_COLUMNS))
        .select(
            "line_id",
            *(xor_hashes(name).alias(name) for name in _HASH_COLUMNS),
            F.arrays_zip(*_HASH_COLUMNS).alias("each"),
        )
        .select("line_id", *_HASH_COLUMNS, F.posexplode("each").alias("index", "own"))
        .select(
            "line_id",
            *(
                F.col(name).bitwiseXOR(F.col("own")[name]).alias(name)
                for name in _HASH_COLUMNS
            ),
            (F.col("index") + 1).alias("field_no"),
        )
    )
