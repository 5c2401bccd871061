"""Per-snapshot data quality reports: churn, checksums, validation, and duplicate lines and files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapsift.functions.fingerprints import (
    content_checksum,
    fingerprint,
    line_shuffle_key,
)
from snapsift.functions.lines import field_count, has_key, record_key, stored_size
from snapsift.keys import SNAPSHOT
from snapsift.operators.compare import compare_days, count_copies, is_new, is_removed
from snapsift.operators.skew import join_lookup
from snapsift.operators.timeline import get_consecutive_snapshots, previous_day_value

MAX_MALFORMED_PERCENT = 5
MIN_SIZE_RATIO = 0.5
MAX_SIZE_RATIO = 1.5


def compute_churn(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute added and removed row counts and the delta's share of bytes between snapshots on consecutive days."""
    line, size = F.col("line"), F.col("size")
    prev = F.col("prev_copies")
    curr = F.col("curr_copies")
    metrics = {
        "n_rows": curr,
        "n_prev_rows": prev,
        "n_new_rows": F.when(is_new(), curr),
        "n_removed_rows": F.when(is_removed(), prev),
        "n_bytes": curr * size,
        "n_new_bytes": F.when(is_new(), curr * size),
    }
    line_sizes = lines.select(
        line_shuffle_key(line).alias("identity"),
        stored_size(line).alias("size"),
        *SNAPSHOT
    )
    totals = (
        compare_days(line_sizes)
        .groupBy(*SNAPSHOT)
        .agg(*(F.sum(expr).alias(name) for name, expr in metrics.items()))
    )
    return (
        get_consecutive_snapshots(calendar)
        .join(totals, list(SNAPSHOT), "left")
        .fillna(0, list(metrics))
        .withColumn("delta_share", F.try_divide("n_new_bytes", "n_bytes"))
    )


def compute_checksums(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Compute each snapshot's content ``checksum`` and flag whether row count and content match the previous day."""
    fingerprints = lines.select(*SNAPSHOT, fingerprint("line").alias("fp"))
    return (
        fingerprints.unionByName(headers.select(*SNAPSHOT), allowMissingColumns=True)
        .groupBy(*SNAPSHOT)
        .agg(
            F.count("fp").alias("n_rows"),
            content_checksum(F.col("fp")).alias("checksum"),
        )
        .withColumns(
            {
                "same_count": F.col("n_rows") == previous_day_value("n_rows"),
                "unchanged": F.col("checksum") == previous_day_value("checksum"),
            }
        )
    )


def validate_snapshots(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Count each snapshot's duplicates, lines whose field count differs from the header, and conflicting keys.

    ``verdict`` is the first matching status of 'no_header', 'empty', 'malformed', 'size_jump' and 'ok'.
    """
    header_widths = headers.select(*SNAPSHOT, field_count("header_line").alias("width"))
    copies = F.col("copies")
    key_stats = (
        join_lookup(
            count_copies(lines.select("line", *SNAPSHOT)),
            header_widths,
            SNAPSHOT,
            "left",
        )
        .groupBy(
            F.when(has_key("line"), record_key("line")).cast("binary").alias("key"),
            *SNAPSHOT
        )
        .agg(
            F.sum(copies).alias("n_rows"),
            F.count("*").alias("n_lines"),
            F.sum(F.when(field_count("line") != F.col("width"), copies)).alias(
                "n_malformed"
            ),
        )
    )
    snapshot_stats = key_stats.groupBy(*SNAPSHOT).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(F.col("n_rows") - F.col("n_lines")).alias("n_repeats"),
        F.sum("n_malformed").alias("n_malformed"),
        F.count_if(F.col("key").isNotNull() & (F.col("n_lines") > 1)).alias(
            "n_key_clashes"
        ),
    )
    count_columns = ["n_rows", "n_repeats", "n_malformed", "n_key_clashes"]
    has_header = F.col("width").isNotNull()
    n_rows = F.col("n_rows")
    verdict = (
        F.when(~has_header, "no_header")
        .when(n_rows == 0, "empty")
        .when(F.col("n_malformed") * 100 > n_rows * MAX_MALFORMED_PERCENT, "malformed")
        .when(
            ~F.try_divide(n_rows, previous_day_value("n_rows")).between(
                MIN_SIZE_RATIO, MAX_SIZE_RATIO
            ),
            "size_jump",
        )
        .otherwise("ok")
    )
    return (
        snapshot_stats.join(header_widths, list(SNAPSHOT), "full")
        .fillna(0, count_columns)
        .withColumn("n_malformed", F.when(has_header, F.col("n_malformed")))
        .select(*SNAPSHOT, *count_columns, verdict.alias("verdict"))
    )


def get_top_duplicate_lines(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` most duplicated lines per snapshot, breaking ties by ascending line.

    Spark applies the limit on ``place`` in each task before the window shuffle, so a large snapshot is
    not sorted in a single partition.
    """
    rank_window = Window.partitionBy(*SNAPSHOT).orderBy(F.desc("copies"), "line")
    top_duplicates = (
        count_copies(lines.select("line", *SNAPSHOT))
        .where(F.col("copies") > 1)
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
    )
    row_counts = lines.groupBy(*SNAPSHOT).agg(F.count("*").alias("n_rows"))
    return top_duplicates.join(row_counts, list(SNAPSHOT)).select(
        *SNAPSHOT,
        "place",
        "line",
        "copies",
        (F.col("copies") / F.col("n_rows")).alias("row_share")
    )


def find_resent_files(lines: DataFrame) -> DataFrame:
    """Find files that contain the same lines as an earlier ``original_file`` in the same snapshot.

    New lines are published without deduplication, so a file sent under two names doubles its rows in the delta.
    Files are compared by checksums that are pre-aggregated map-side, so no lines are shuffled.
    """
    checksum_window = Window.partitionBy("checksum", *SNAPSHOT).orderBy(
        "arrived_at", "file_name"
    )
    return (
        lines.withColumn("fp", fingerprint("line"))
        .groupBy(*SNAPSHOT, "file_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("arrived_at").alias("arrived_at"),
            content_checksum(F.col("fp")).alias("checksum"),
        )
        .select(
            *SNAPSHOT,
            "file_name",
            F.first("file_name").over(checksum_window).alias("original_file"),
            "n_rows"
        )
        .where(F.col("file_name") != F.col("original_file"))
    )
