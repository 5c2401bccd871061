"""Compute deltas: current rows that are absent from the previous snapshot, with duplicates preserved.

Membership uses set semantics and the output is a multiset, so extra copies of an existing row are not new.
Rows are compared exactly on all columns. These operators accept both text lines and typed rows.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsift.functions.fingerprints import digest, digest_to_hex
from snapsift.keys import ONE_DAY, TABLE
from snapsift.operators.compare import (
    compare,
    compare_days,
    is_new,
    side_counts,
    union_sides,
)
from snapsift.operators.skew import expand_copies


def get_delta_counts(comparison: DataFrame) -> DataFrame:
    """Return each distinct new row in a comparison with its number of ``copies``."""
    return (
        comparison.where(is_new())
        .drop("prev_copies")
        .withColumnRenamed("curr_copies", "copies")
    )


def get_new_rows(prev: DataFrame, curr: DataFrame) -> DataFrame:
    """Return the delta between two snapshots."""
    return expand_copies(get_delta_counts(compare(prev, curr)))


def get_daily_new_rows(history: DataFrame) -> DataFrame:
    """Return the delta of each ``snap_date`` against the previous calendar day, or all rows if that day is empty."""
    return expand_copies(get_delta_counts(compare_days(history))).select(
        history.columns
    )


def compute_delta_sizes(delta_counts: DataFrame, *keys: str) -> DataFrame:
    """Count the total (``n_new_rows``) and distinct (``n_new_keys``) new rows in each group."""
    return delta_counts.groupBy(*keys).agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("n_new_rows"),
        F.count("*").alias("n_new_keys"),
    )


def build_nightly_manifest(
    lines: DataFrame, calendar: DataFrame, run_date: date
) -> DataFrame:
    """Return the ``status`` on ``run_date`` of each table in the calendar and, if 'ready', its delta size.

    The batch rejects tables with either of the other statuses, 'missing_curr' and 'missing_prev'.
    """
    is_prev, is_curr = (
        F.col("snap_date") == snap_date for snap_date in (run_date - ONE_DAY, run_date)
    )
    status = (
        F.when(~F.bool_or(is_curr), "missing_curr")
        .when(~F.bool_or(is_prev), "missing_prev")
        .otherwise("ready")
    )
    prev, curr = (
        lines.where(predicate).select(*TABLE, "line")
        for predicate in (is_prev, is_curr)
    )
    sizes = compute_delta_sizes(get_delta_counts(compare(prev, curr)), *TABLE)
    counts = {
        name: F.when(F.col("status") == "ready", F.zeroifnull(name))
        for name in ("n_new_rows", "n_new_keys")
    }
    return (
        calendar.groupBy(*TABLE)
        .agg(status.alias("status"))
        .join(sizes, list(TABLE), "left")
        .withColumns(counts)
    )


def new_fingerprints(prev: DataFrame, curr: DataFrame) -> DataFrame:
    """Return the distinct fingerprints (``fp``) of new lines. Only digests are shuffled, not the lines."""
    prev_digests, curr_digests = (
        side.select(digest("line").alias("digest")) for side in (prev, curr)
    )
    return (
        compare(prev_digests, curr_digests)
        .where(is_new())
        .select(digest_to_hex("digest").alias("fp"))
    )


def counted_delta_by_digest(prev: DataFrame, curr: DataFrame) -> DataFrame:
    """Return each distinct new line with its copy count, comparing lines by ``digest``.

    Only ``curr`` needs a ``line`` column, so ``prev`` costs 32 bytes per row regardless of table width.
    Any other columns act as grouping keys that separate independent comparisons.
    """
    keys = [
        "digest",
        *(name for name in curr.columns if name not in ("digest", "line")),
    ]
    sides = union_sides(prev.withColumn("line", F.lit(None)), curr)
    return get_delta_counts(
        sides.groupBy(keys).agg(F.max("line").alias("line"), *side_counts())
    ).drop("digest")
