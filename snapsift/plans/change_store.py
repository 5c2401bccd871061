"""Incremental storage with point-in-time restore: one full backup per table plus each later snapshot's changes."""

from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsift.errors import IncompleteStoreError
from snapsift.functions.dates import is_snap_date_in
from snapsift.keys import SNAPSHOT, SNAPSHOT_SCHEMA, TABLE, Snapshot
from snapsift.layout import Area
from snapsift.operators.history import compute_line_changes
from snapsift.operators.skew import expand_copies, join_lookup
from snapsift.operators.timeline import build_snapshot_calendar
from snapsift.runtime.manifests import (
    collect_manifest,
    collect_snapshots,
    count_by_snapshot,
    iter_date_batches,
    create_manifest_df,
    snapshots_per_day,
)
from snapsift.runtime.scratch import interim_table, materialize
from snapsift.sources import folders
from snapsift.sources.file_sizing import measure_volumes, spread_over_tasks
from snapsift.sources.formats import Parquet
from snapsift.sources.stored_table import StoredTable

CHANGE_SET_FOLDER = "{schema}/{table}/{date}"
CHANGE_SET_FORMAT = Parquet("line string, change bigint")


@dataclass(frozen=True)
class ChangeStore:
    """Stores one change set per snapshot, recording the signed change in each line's number of copies.

    A table's first change set is its full base backup. An index records the row count of every change set, so
    a restore detects missing or truncated sets instead of returning incorrect data.
    """

    spark: SparkSession
    root: str

    @property
    def sets(self) -> Area:
        return Area(f"{self.root}/sets", CHANGE_SET_FOLDER)

    @property
    def index(self) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.root}/index", f"{SNAPSHOT_SCHEMA}, n_changes bigint"
        )

    def build(self, lines_df: DataFrame, headers_df: DataFrame) -> None:
        """Build the store from a full backup history, writing its folders one date range at a time."""
        calendar_df = build_snapshot_calendar(lines_df, headers_df)
        change = F.col("curr_copies") - F.col("prev_copies")
        changes_df = compute_line_changes(lines_df, calendar_df).select(
            *SNAPSHOT, "line", change.alias("change")
        )
        index_dfs = [create_manifest_df(self.spark, [], self.index.schema)]
        with interim_table(changes_df, "changes") as staged_df:
            for dates in iter_date_batches(snapshots_per_day(calendar_df)):
                snapshots = collect_snapshots(calendar_df.where(is_snap_date_in(dates)))
                index_dfs.append(
                    self._write_sets(staged_df.where(is_snap_date_in(dates)), snapshots)
                )
        self.index.replace(reduce(DataFrame.union, index_dfs))

    def extend(
        self, lines_df: DataFrame, headers_df: DataFrame, snap_date: date
    ) -> None:
        """Append one day's backups, which then need not be retained. Dates a table already covers are skipped."""
        latest = {
            snapshot.table: snapshot
            for snapshot in collect_snapshots(self._latest_sets(date.max))
        }
        date_filter = F.col("snap_date") == snap_date
        incoming = collect_snapshots(
            build_snapshot_calendar(
                lines_df.where(date_filter), headers_df.where(date_filter)
            )
        )
        pending = [
            snap
            for snap in incoming
            if snap.table not in latest or latest[snap.table].snap_date < snap_date
        ]
        if not pending:
            return
        negated_prev_df = self._checked_sets(snap_date).withColumn(
            "change", -F.col("change")
        )
        curr_df = lines_df.where(date_filter).select(
            *TABLE, "line", F.lit(1).cast("bigint").alias("change")
        )
        joined_df = join_lookup(
            negated_prev_df.unionByName(curr_df),
            create_manifest_df(self.spark, pending, SNAPSHOT_SCHEMA),
            TABLE,
        )
        with interim_table(
            _compute_net_changes(joined_df, SNAPSHOT), "changes"
        ) as changes_df:
            self.index.add(self._write_sets(changes_df, pending))

    def restore(self, as_of: date) -> DataFrame:
        """Restore each table's lines, including duplicates, to its latest snapshot (``restored_date``) up to ``as_of``."""
        joined_df = join_lookup(
            _compute_net_changes(self._checked_sets(as_of), TABLE),
            self._latest_sets(as_of),
            TABLE,
        )
        renamed_df = joined_df.withColumnsRenamed(
            {"snap_date": "restored_date", "change": "copies"}
        )
        return expand_copies(
            renamed_df.select(*TABLE, "restored_date", "line", "copies")
        )

    def _latest_sets(self, as_of: date) -> DataFrame:
        index_df = self.index.read().where(F.col("snap_date") <= as_of)
        return index_df.groupBy(*TABLE).agg(F.max("snap_date").alias("snap_date"))

    def _write_sets(
        self, changes_df: DataFrame, snapshots: list[Snapshot]
    ) -> DataFrame:
        """Write the change sets and return their index entries."""
        volumes = measure_volumes(
            changes_df.withColumn("copies", F.lit(1)), Snapshot, snapshots
        )
        partitioned_df = spread_over_tasks(
            changes_df,
            {snapshot: volume.n_bytes for snapshot, volume in volumes.items()},
        )
        folders.write_folders(partitioned_df, self.sets, snapshots, CHANGE_SET_FORMAT)
        entries = [(*snapshot, volume.n_rows) for snapshot, volume in volumes.items()]
        return create_manifest_df(self.spark, entries, self.index.schema).coalesce(1)

    def _checked_sets(self, as_of: date) -> DataFrame:
        """Read and validate all changes up to ``as_of``, materializing the net changes between date ranges."""
        if not self.index.exists():
            raise IncompleteStoreError(f"no change store at {self.root}")
        index_df = self.index.read().where(F.col("snap_date") <= as_of)
        changes_df = folders.read_folders(
            self.spark, self.sets, [], CHANGE_SET_FORMAT
        ).drop("snap_date")
        for batch_index, dates in enumerate(
            iter_date_batches(snapshots_per_day(index_df))
        ):
            prev_df = (
                materialize(_compute_net_changes(changes_df, TABLE), "restored")
                if batch_index
                else changes_df
            )
            changes_df = prev_df.unionByName(
                self._checked_range(index_df.where(is_snap_date_in(dates))).drop(
                    "snap_date"
                )
            )
        return changes_df

    def _checked_range(self, index_df: DataFrame) -> DataFrame:
        expected_counts = {
            Snapshot(*row[:3]): row.n_changes for row in collect_manifest(index_df)
        }
        existing = folders.find_existing_folders(self.spark, self.sets, expected_counts)
        changes_df = folders.read_folders(
            self.spark, self.sets, existing, CHANGE_SET_FORMAT
        )
        actual_counts = dict.fromkeys(existing, 0) | count_by_snapshot(changes_df)
        if invalid := sorted(
            snap
            for snap, count in expected_counts.items()
            if actual_counts.get(snap) != count
        ):
            first_path = self.sets.folder(invalid[0])
            raise IncompleteStoreError(
                f"{len(invalid)} change sets are missing or cut short, first {first_path}"
            )
        return changes_df


def _compute_net_changes(
    changes_df: DataFrame, group_keys: tuple[str, ...]
) -> DataFrame:
    return (
        changes_df.groupBy("line", *group_keys)
        .agg(F.sum("change").alias("change"))
        .where("change != 0")
    )
