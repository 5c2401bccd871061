"""History tables for point-in-time queries on tables and records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsift.keys import RECORD, SNAPSHOT_SCHEMA, TABLE
from snapsift.operators import history
from snapsift.operators.skew import expand_copies
from snapsift.operators.timeline import build_snapshot_calendar
from snapsift.runtime.manifests import collect_snapshots, create_manifest_df
from snapsift.sources.stored_table import StoredTable

_INTERVALS_SCHEMA = "schema_name string, table_name string, line string, valid_from date, valid_to date, copies bigint"


def archive_lines(lines_df: DataFrame, headers_df: DataFrame, path: str) -> StoredTable:
    """Archive all backups losslessly as a single table of lines and their validity intervals."""
    archive = StoredTable(lines_df.sparkSession, path, _INTERVALS_SCHEMA)
    archive.replace(
        history.build_line_intervals(
            lines_df, build_snapshot_calendar(lines_df, headers_df)
        )
    )
    return archive


def filter_valid_on(df: DataFrame, as_of: date) -> DataFrame:
    """Return the rows of a line archive or version history that were valid on ``as_of``."""
    return df.where(
        (F.col("valid_from") <= as_of)
        & (F.col("valid_to").isNull() | (F.col("valid_to") > as_of))
    )


def read_archived_lines(archive: StoredTable, as_of: date) -> DataFrame:
    """Read each table's lines, including duplicates, from its latest snapshot on or before ``as_of``."""
    return expand_copies(
        filter_valid_on(archive.read(), as_of).select(*TABLE, "line", "copies")
    )


def get_version_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the table that stores every record's version history."""
    return StoredTable(
        spark, path, history.VERSIONS_SCHEMA, history.merge_versions, keys=RECORD
    )


def build_versions(
    version_table: StoredTable,
    lines_df: DataFrame,
    headers_df: DataFrame,
    end_date: date,
) -> None:
    """Build the version table in one job from all backups on or before ``end_date``."""
    date_filter = F.col("snap_date") <= end_date
    calendar_df = build_snapshot_calendar(
        lines_df.where(date_filter), headers_df.where(date_filter)
    )
    latest_snapshots = collect_snapshots(calendar_df.where(F.col("next_date").isNull()))
    watermarks = {
        snapshot.table_path: snapshot.snap_id for snapshot in latest_snapshots
    }
    version_table.replace(
        history.build_record_versions(lines_df.where(date_filter), calendar_df),
        covered=watermarks,
    )


def extend_versions(
    version_table: StoredTable,
    lines_df: DataFrame,
    headers_df: DataFrame,
    snap_date: date,
) -> None:
    """Incrementally merge one day's backups, writing only the versions that they close or open.

    Each table's snapshots must be merged in date order, and those at or before its high watermark are skipped.
    To pick up a late-arriving backup, call this again for the same date.
    """
    date_filter = F.col("snap_date") == snap_date
    watermarks = version_table.note().get("covered", {})
    incoming = collect_snapshots(
        build_snapshot_calendar(
            lines_df.where(date_filter), headers_df.where(date_filter)
        )
    )
    if pending := [
        snapshot
        for snapshot in incoming
        if watermarks.get(snapshot.table_path, "") < snapshot.snap_id
    ]:
        snapshots_df = create_manifest_df(version_table.spark, pending, SNAPSHOT_SCHEMA)
        updates_df = history.compute_version_updates(
            version_table.read(), lines_df.where(date_filter), snapshots_df
        )
        version_table.add(
            updates_df,
            covered=watermarks
            | {snapshot.table_path: snapshot.snap_id for snapshot in pending},
        )
