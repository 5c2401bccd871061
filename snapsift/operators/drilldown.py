"""Find the fingerprint ranges that differ between two copies of a table, so only those ranges are resent."""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapsift.functions.fingerprints import digest, digest_to_hex
from snapsift.keys import TABLE
from snapsift.operators.compare import compare
from snapsift.operators.skew import join_lookup
from snapsift.runtime.scratch import materialize

MAX_RANGE_LINES = 16
DIGITS_PER_PASS = 4

_RANGE_KEYS = ("fp_prefix", *TABLE)


def find_differing_ranges(
    mirror: DataFrame,
    backup: DataFrame,
    max_lines: int = MAX_RANGE_LINES,
    digits_per_pass: int = DIGITS_PER_PASS,
) -> DataFrame:
    """Find each table's shortest prefixes (``fp_prefix``) whose ranges differ and have at most ``max_lines`` lines.

    A range contains the distinct lines whose fingerprint starts with its prefix; ``n_mirror`` and ``n_backup``
    count them on each side. Each pass extends the prefix by several digits, and only lines in ranges that
    still differ and exceed the limit are carried into the next pass.
    """
    if max_lines < 1:
        raise ValueError("a range must be allowed at least one line")
    sides = (
        side.select(digest("line").alias("digest"), *TABLE) for side in (mirror, backup)
    )
    lines = compare(*sides).select(
        *TABLE,
        "digest",
        F.least("prev_copies", F.lit(1)).alias("n_mirror"),
        F.least("curr_copies", F.lit(1)).alias("n_backup"),
    )
    results = []
    for min_depth in count(0, digits_per_pass):
        lines = materialize(lines, "range-lines")
        max_depth = min_depth + digits_per_pass
        leaves = lines.withColumn(
            "fp_prefix", F.substring(digest_to_hex("digest"), 1, max_depth)
        )
        ranges = materialize(
            _find_reachable_ranges(leaves, min_depth, max_depth, max_lines), "ranges"
        )
        is_oversized = _exceeds_max_lines(
            F.col("n_mirror"), F.col("n_backup"), max_lines
        )
        results.append(ranges.where(~is_oversized))
        ranges_to_split = ranges.where(
            is_oversized & (F.length("fp_prefix") == max_depth)
        ).select(*_RANGE_KEYS)
        if ranges_to_split.isEmpty():
            return reduce(DataFrame.unionByName, results)
        lines = join_lookup(leaves, ranges_to_split, _RANGE_KEYS, "left_semi").drop(
            "fp_prefix"
        )


def _exceeds_max_lines(n_mirror: Column, n_backup: Column, max_lines: int) -> Column:
    return F.greatest(n_mirror, n_backup) > max_lines


def _find_reachable_ranges(
    leaves: DataFrame, min_depth: int, max_depth: int, max_lines: int
) -> DataFrame:
    """Return the differing ranges of ``min_depth`` to ``max_depth`` digits that top-down splitting would reach.

    A range is at least as large as any of its subranges and differs if any of them does. So a differing range
    is reached if and only if its parent is oversized. The parent's size is the sum over the 16 siblings.
    """
    totals = [
        F.sum(name).alias(name) for name in ("n_mirror", "n_backup", "n_one_sided")
    ]
    prefix = F.col("fp_prefix")
    prefix_length = F.length("fp_prefix")
    siblings = Window.partitionBy(
        F.left(prefix, prefix_length - 1), prefix_length, *TABLE
    )
    parent_oversized = _exceeds_max_lines(
        F.sum("n_mirror").over(siblings), F.sum("n_backup").over(siblings), max_lines
    )
    return (
        leaves.withColumn("n_one_sided", F.abs(F.col("n_mirror") - F.col("n_backup")))
        .groupBy(*_RANGE_KEYS)
        .agg(*totals)
        .withColumn("level", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth))))
        .groupBy(F.left(prefix, F.col("level")).alias("fp_prefix"), *TABLE)
        .agg(*totals)
        .withColumn("reached", (prefix_length == min_depth) | parent_oversized)
        .where(F.col("reached") & (F.col("n_one_sided") > 0))
        .select(*TABLE, "fp_prefix", "n_mirror", "n_backup")
    )
