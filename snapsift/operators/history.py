"""Derive changes between successive snapshots from full backups and build validity intervals from them.

Days without a snapshot are skipped, while a header-only snapshot is treated as an empty table. After a single
large shuffle, all remaining steps process only the changes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapsift.keys import RECORD, SNAPSHOT, TABLE
from snapsift.operators.changes import changed_records
from snapsift.operators.compare import compare_daily_lines, with_record_key
from snapsift.operators.skew import join_lookup

LINE_KEYS = ("line", *TABLE)

VERSIONS_SCHEMA = (
    "schema_name string, table_name string, record_key string, version_no int, line string, "
    "valid_from date, valid_to date, ended_by string"
)
_VERSION_COLUMNS = (
    *TABLE,
    "record_key",
    "version_no",
    "line",
    "valid_from",
    "valid_to",
    "ended_by",
)


def _bridge_snapshot_gaps(
    daily_changes: DataFrame, calendar: DataFrame, keys: Sequence[str], suffix: str
) -> DataFrame:
    """Convert day-over-day changes into changes between successive snapshots. Null means absent.

    A gap shows up as a delete of every row on its first day and a reinsert after it. Moving the deletes to the
    next snapshot date lets the two cancel out. Each key has at most two such rows per snapshot, so no key is hot.
    """
    snapshot_dates = calendar.select(
        *SNAPSHOT, F.col("snap_date").alias("effective_date")
    )
    gap_starts = calendar.where(F.datediff("next_date", "snap_date") > 1).select(
        F.date_add("snap_date", 1).alias("snap_date"),
        *TABLE,
        F.col("next_date").alias("effective_date"),
    )
    prev_column = f"prev_{suffix}"
    curr_column = f"curr_{suffix}"
    return (
        join_lookup(daily_changes, snapshot_dates.unionByName(gap_starts), SNAPSHOT)
        .repartition(*keys)
        .groupBy(*keys, F.col("effective_date").alias("snap_date"))
        .agg(
            F.max(prev_column).alias(prev_column), F.max(curr_column).alias(curr_column)
        )
        .where(~F.col(prev_column).eqNullSafe(F.col(curr_column)))
    )


def compute_line_changes(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return, per snapshot, the lines whose count (``curr_copies``) differs from the previous one (``prev_copies``).

    A table's first snapshot has no baseline, so all of its lines are returned.
    """
    count_columns = ["prev_copies", "curr_copies"]
    changes = compare_daily_lines(lines).where(
        F.col("prev_copies") != F.col("curr_copies")
    )
    return _bridge_snapshot_gaps(
        changes.replace(0, None, count_columns), calendar, LINE_KEYS, "copies"
    ).fillna(0, count_columns)


def build_line_intervals(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build a validity interval for each maximal run of snapshots in which a line's ``copies`` is constant.

    ``valid_from`` is inclusive. ``valid_to`` is the first snapshot after the run, or null for an open interval.
    """
    next_change_date = F.lead("snap_date").over(
        Window.partitionBy(*LINE_KEYS).orderBy("snap_date")
    )
    return (
        compute_line_changes(lines, calendar)
        .select(
            *TABLE,
            "line",
            F.col("snap_date").alias("valid_from"),
            next_change_date.alias("valid_to"),
            F.col("curr_copies").alias("copies"),
        )
        .where(F.col("copies") > 0)
    )


def build_record_versions(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build SCD Type 2 history in ``VERSIONS_SCHEMA``, with one row per period in which a record is unchanged.

    ``ended_by`` is 'update' or 'delete'. Both ``ended_by`` and ``valid_to`` are null for current versions.
    """
    record_window = Window.partitionBy(*RECORD).orderBy("snap_date")
    valid_to = F.lead("snap_date").over(record_window)
    is_updated = F.lead("curr_line").over(record_window).isNotNull()
    return (
        _bridge_snapshot_gaps(changed_records(lines), calendar, RECORD, "line")
        .withColumns(
            {
                "version_no": F.count("curr_line").over(record_window).cast("int"),
                "line": F.col("curr_line"),
                "valid_from": F.col("snap_date"),
                "valid_to": valid_to,
                "ended_by": F.when(is_updated, "update").when(
                    valid_to.isNotNull(), "delete"
                ),
            }
        )
        .where(F.col("line").isNotNull())
        .select(*_VERSION_COLUMNS)
    )


def compute_version_updates(
    versions: DataFrame, lines: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return the versions closed or opened by one day's load. Tables with no snapshot that day are unaffected.

    ``snapshots`` lists the day's snapshots and ``lines`` contains their lines.
    """
    existing = versions.select(
        *RECORD, F.struct("version_no", "line", "valid_from", "valid_to").alias("last")
    )
    incoming = with_record_key(lines).select(*RECORD, F.col("line").alias("new_line"))
    records = (
        existing.unionByName(incoming, allowMissingColumns=True)
        .groupBy(*RECORD)
        .agg(F.max("last").alias("last"), F.max("new_line").alias("new_line"))
    )
    current_line = F.when(F.col("last.valid_to").isNull(), F.col("last.line"))
    new_line = F.col("new_line")
    closed_version = F.struct(
        F.col("last.version_no").alias("version_no"),
        current_line.alias("line"),
        F.col("last.valid_from").alias("valid_from"),
        F.col("snap_date").alias("valid_to"),
        F.when(new_line.isNull(), "delete").otherwise("update").alias("ended_by"),
    )
    new_version = F.struct(
        (F.coalesce("last.version_no", F.lit(0)) + 1).alias("version_no"),
        new_line.alias("line"),
        F.col("snap_date").alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.lit(None).cast("string").alias("ended_by"),
    )
    return (
        join_lookup(
            records.where(~current_line.eqNullSafe(new_line)),
            snapshots.select(*SNAPSHOT),
            TABLE,
        )
        .select(*RECORD, F.inline(F.array(closed_version, new_version)))
        .where(F.col("line").isNotNull())
        .select(*_VERSION_COLUMNS)
    )


def merge_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate to one row per record version, preferring a closed row over an open one."""
    return (
        versions.groupBy(*RECORD, "version_no")
        .agg(
            F.max(F.struct("valid_to", "ended_by", "line", "valid_from")).alias(
                "latest"
            )
        )
        .select(*RECORD, "version_no", "latest.*")
        .select(*_VERSION_COLUMNS)
    )
