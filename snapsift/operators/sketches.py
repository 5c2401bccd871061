"""Compact probabilistic summaries of backups, for estimates and previews."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapsift.keys import SNAPSHOT
from snapsift.operators.compare import count_copies

# A theta sketch of 2**16 entries takes 512 KB and has a standard error of 0.4%.
SKETCH_LOG_ENTRIES = 16
MERGE_GROUPS = 64

# About 1 in CODES_PER_LINE new lines is missed because its hash code collides with an existing line's.
CODES_PER_LINE = 4096


def build_snapshot_sketches(lines: DataFrame) -> DataFrame:
    """Build a theta ``sketch`` of each snapshot's distinct lines.

    Lines are hashed first because the sketch ignores empty strings. Each input task produces a partial sketch,
    so a two-stage aggregation avoids merging all of a very large snapshot's sketches in a single task.
    """
    return (
        lines.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy(*SNAPSHOT, "merge_group")
        .agg(F.theta_sketch_agg(F.xxhash64("line"), SKETCH_LOG_ENTRIES).alias("sketch"))
        .groupBy(*SNAPSHOT)
        .agg(F.theta_union_agg("sketch", SKETCH_LOG_ENTRIES).alias("sketch"))
    )


def estimate_changes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct line counts and day-over-day additions and removals using only the sketches."""
    prev_sketches = sketches.withColumn(
        "snap_date", F.date_add("snap_date", 1)
    ).withColumnRenamed("sketch", "earlier")
    return sketches.join(prev_sketches, list(SNAPSHOT)).select(
        *SNAPSHOT,
        F.theta_sketch_estimate("sketch").alias("est_distinct"),
        F.theta_sketch_estimate(F.theta_difference("sketch", "earlier")).alias(
            "est_new"
        ),
        F.theta_sketch_estimate(F.theta_difference("earlier", "sketch")).alias(
            "est_removed"
        ),
    )


def compute_code_space(lines: DataFrame) -> int:
    """Return the size of the hash code space needed for a membership filter over ``lines``."""
    (n_distinct,) = lines.agg(F.approx_count_distinct("line")).first()
    return max(n_distinct, 1) * CODES_PER_LINE


def _hash_code(code_space: int) -> Column:
    return F.pmod(F.xxhash64("line"), F.lit(code_space)).alias("code")


def compute_line_codes(lines: DataFrame, code_space: int) -> DataFrame:
    """Build a Bloom-style membership filter, stored as a table of the lines' distinct hash ``code`` values."""
    return lines.select(_hash_code(code_space)).distinct()


def find_definitely_new_lines(
    lines: DataFrame, codes: DataFrame, code_space: int
) -> DataFrame:
    """Return lines whose hash code is not in ``codes``, with their ``copies``. Existing lines are never returned."""
    return (
        count_copies(lines)
        .select("*", _hash_code(code_space))
        .join(codes, "code", "left_anti")
        .drop("code")
    )
