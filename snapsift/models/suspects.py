"""Detect truncated, duplicated or reformatted backups before their deltas are published.

Each table's baseline is learned from its previously accepted backups, so neither later data nor a long run of bad
backups can change a verdict. Spark aggregates each backup into a profile; ``verdicts`` scores the profiles in order.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsift.functions.fingerprints import line_shuffle_key
from snapsift.functions.lines import field_count
from snapsift.keys import SNAPSHOT, SNAPSHOT_SCHEMA, TABLE, Snapshot
from snapsift.models.verdicts import VERDICT_SCHEMA, judge_table
from snapsift.operators.compare import compare_days, is_new
from snapsift.operators.timeline import table_date_window
from snapsift.runtime.manifests import create_manifest_df


def profile_snapshots(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Compute ``n_rows``, ``copies_per_line``, ``new_share`` and ``misfit_share`` for each snapshot.

    Shares are fractions of the distinct lines. A misfit is a line whose field count differs from the header's, using
    the table's latest header if the snapshot has none. ``new_layout`` flags a change from the previous header.
    ``undelimited`` flags snapshots where most lines lack the delimiter, unless the header has a single column.
    """
    line, n_lines = F.col("line"), F.col("n_lines")
    line_widths = lines.select(
        line_shuffle_key(line).alias("identity"),
        field_count(line).alias("width"),
        *SNAPSHOT,
    )
    counts = (
        compare_days(line_widths)
        .where(F.col("curr_copies") > 0)
        .groupBy(*SNAPSHOT, "width")
        .agg(
            F.sum("curr_copies").alias("n_rows"),
            F.count("*").alias("n_lines"),
            F.count_if(is_new()).alias("n_new"),
        )
        .groupBy(*SNAPSHOT)
        .agg(
            *(F.sum(name).alias(name) for name in ("n_rows", "n_lines", "n_new")),
            F.max(F.struct("n_lines", "width")).alias("commonest"),
        )
    )
    window = table_date_window()
    n_valid = F.when(F.col("commonest.width") != field_count("header"), 0).otherwise(
        F.col("commonest.n_lines")
    )
    has_one_column = F.coalesce(F.col("header").rlike(r"\A\w+\z"), F.lit(False))
    prev_day_has_lines = F.lag(F.when(n_lines > 0, F.col("snap_date"))).over(
        window
    ) == F.date_sub("snap_date", 1)
    return (
        counts.join(headers, list(SNAPSHOT), "full")
        .withColumn("header", F.last("header_line", ignorenulls=True).over(window))
        .select(
            *SNAPSHOT,
            F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
            (F.col("n_rows") / n_lines).alias("copies_per_line"),
            F.when(prev_day_has_lines, F.col("n_new") / n_lines).alias("new_share"),
            (1 - n_valid / n_lines).alias("misfit_share"),
            ((F.col("commonest.width") == 1) & ~has_one_column).alias("undelimited"),
            F.coalesce(
                F.col("header") != F.lag("header").over(window), F.lit(False)
            ).alias("new_layout"),
        )
    )


def classify_snapshots(
    lines: DataFrame, headers: DataFrame, approved: Collection[Snapshot] = ()
) -> DataFrame:
    """Return each snapshot's anomaly scores, its ``verdict``, and a ``hold`` flag for withholding its delta.

    'empty', 'cut_short', 'doubled' and 'reformatted' are held. 'new_layout', 'grown' and 'high_churn' are warnings
    only. Everything else, including a table's first backup, is 'ok'. ``base_date`` is the latest earlier backup that
    is not held. Use it as the comparison base, since a delta against a bad backup would republish its missing rows.

    A table that has legitimately shrunk stays held until a backup is manually ``approved``, which resets the baseline.
    """
    approval_rows = [(*snapshot, True) for snapshot in set(approved)]
    approvals = create_manifest_df(
        lines.sparkSession, approval_rows, f"{SNAPSHOT_SCHEMA}, vouched boolean"
    )
    profiles = profile_snapshots(lines, headers).join(approvals, list(SNAPSHOT), "left")
    return profiles.groupBy(*TABLE).applyInArrow(judge_table, VERDICT_SCHEMA)
