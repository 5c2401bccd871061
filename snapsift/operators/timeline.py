"""Snapshot calendars, date windows and filters for selecting rows by snapshot."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from snapsift.functions.dates import is_snap_date_in
from snapsift.keys import SNAPSHOT, SNAPSHOT_SCHEMA, TABLE, Snapshot
from snapsift.operators.skew import join_lookup
from snapsift.runtime.manifests import create_manifest_df
from snapsift.runtime.scratch import materialize


def table_date_window() -> WindowSpec:
    """Return a window partitioned by table and ordered by snapshot date."""
    return Window.partitionBy(*TABLE).orderBy("snap_date")


def previous_day_value(column: str) -> Column:
    """Return the previous calendar day's value, or null if that day has no row. Assumes one row per snapshot."""
    is_consecutive = F.lag("snap_date").over(table_date_window()) == F.date_sub(
        "snap_date", 1
    )
    return F.when(is_consecutive, F.lag(column).over(table_date_window()))


def build_snapshot_calendar(
    lines_df: DataFrame, headers_df: DataFrame | None = None
) -> DataFrame:
    """Build a calendar with one row per snapshot. A header without lines counts as a snapshot of an empty table.

    ``prev_date`` and ``next_date`` are the dates of the table's adjacent snapshots, regardless of gaps, and
    ``consecutive`` is true if the previous snapshot is from the previous calendar day.

    The calendar is materialized because Spark cannot estimate how small this aggregate of a large table is,
    and would shuffle the other side of a join before learning its actual size.
    """
    snapshots_df = lines_df.select(*SNAPSHOT)
    if headers_df is not None:
        snapshots_df = snapshots_df.unionByName(headers_df.select(*SNAPSHOT))
    prev_date = F.lag("snap_date").over(table_date_window())
    calendar_df = snapshots_df.distinct().select(
        *SNAPSHOT,
        prev_date.alias("prev_date"),
        F.lead("snap_date").over(table_date_window()).alias("next_date"),
        prev_date.eqNullSafe(F.date_sub("snap_date", 1)).alias("consecutive"),
    )
    return materialize(calendar_df, "calendar")


def filter_by_snapshots(df: DataFrame, snapshots: Collection[Snapshot]) -> DataFrame:
    """Return the rows that belong to ``snapshots``. A separate date filter enables predicate pushdown."""
    filtered_df = df.where(
        is_snap_date_in(snapshot.snap_date for snapshot in snapshots)
    )
    return join_lookup(
        filtered_df,
        create_manifest_df(df.sparkSession, snapshots, SNAPSHOT_SCHEMA),
        SNAPSHOT,
        "left_semi",
    )


def get_consecutive_snapshots(calendar_df: DataFrame) -> DataFrame:
    """Return the snapshots whose table also has a snapshot on the previous calendar day."""
    return calendar_df.where("consecutive").select(*SNAPSHOT)


def filter_consecutive_days(df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Keep the rows of a comparison for which both days have a snapshot."""
    return join_lookup(
        df, get_consecutive_snapshots(calendar_df), SNAPSHOT, "left_semi"
    )
