"""Erase the records of accounts deleted in the source system from all backups, dumps and published folders."""

from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsift.errors import IncompleteStoreError
from snapsift.functions.fingerprints import lane_sums
from snapsift.functions.lines import DELIMITER, stored_size
from snapsift.keys import SNAPSHOT, SNAPSHOT_SCHEMA, Snapshot
from snapsift.layout import HEADER_FILE, MARKER_FILE, Area, Kind, Layout
from snapsift.operators.compare import count_copies
from snapsift.operators.skew import join_lookup
from snapsift.runtime.manifests import (
    collect_manifest,
    count_by_snapshot,
    iter_date_batches,
    create_manifest_df,
)
from snapsift.runtime.scratch import interim_table
from snapsift.runtime.storage import Storage, map_concurrently
from snapsift.sources import folders
from snapsift.sources.backups import BackupFolders, replace_backups
from snapsift.sources.deltas import publish_deltas
from snapsift.sources.dumps import ensure_dumps
from snapsift.sources.file_sizing import (
    DataVolume,
    partition_lines_for_write,
    has_leading_bom,
    is_clustered_by_folder,
)
from snapsift.sources.formats import PLAIN_TEXT
from snapsift.sources.stored_table import StoredTable

_REPORT_SCHEMA = f"{SNAPSHOT_SCHEMA}, n_erased bigint, n_kept bigint, n_delta_erased bigint, marker bigint"


class _ErasureStats(NamedTuple):
    """Per-folder statistics: lines to erase, scan task count, retained volume and, if published, content signature."""

    header: bytes
    n_erased: int
    n_tasks: int
    kept: DataVolume
    signature: str

    @property
    def content(self) -> tuple:
        return self.header, self.n_erased, self.kept, self.signature


_StatsBySnapshot = dict[Snapshot, _ErasureStats]


def _group_identical_folders(
    affected: Mapping[Area, _StatsBySnapshot],
) -> dict[tuple[Area, ...], _StatsBySnapshot]:
    """Group folders by the areas in which they have identical headers and lines."""
    groups: dict[tuple[Area, ...], _StatsBySnapshot] = {}
    for area_stats in affected.values():
        for snapshot, stats in area_stats.items():
            candidate_areas = (area for area in affected if snapshot in affected[area])
            replica_areas = tuple(
                area
                for area in candidate_areas
                if affected[area][snapshot].content == stats.content
            )
            groups.setdefault(replica_areas, {})[snapshot] = stats
    return groups


@dataclass(frozen=True)
class AccountErasure:
    """Erases the lines of closed accounts. A line's account is the field named ``column`` in its folder's header.

    An account is closed if it once appeared in the ``register`` table but not in its latest backup with any accounts.
    """

    spark: SparkSession
    layout: Layout
    register: tuple[str, str]
    column: str

    @property
    def closed(self) -> StoredTable:
        """All closed accounts detected so far. Persisted before erasure, which removes the rows used to detect them."""
        return StoredTable(
            self.spark, self.layout.backups.path("_erasure/accounts"), "account string"
        )

    def run(self) -> DataFrame:
        """Rewrite only the folders that contain lines of closed accounts, and return one report row per backup.

        An interrupted run is safe to retry. Counts cover this run only; ``n_delta_erased`` and ``marker`` are null
        where no delta is published. The erasure is complete only once the ``superseded_copies`` have been deleted.
        """
        backup_area = self.layout.backups
        delta_area = self.layout.deltas
        areas = [
            backup_area,
            *(sink for kind in Kind for sink in self.layout.sinks_of(kind)),
        ]
        existing = {area: folders.list_folders(self.spark, area) for area in areas}
        self._note_closed(
            [
                snapshot
                for snapshot in existing[backup_area]
                if snapshot.table == self.register
            ]
        )
        entries = []
        for dates in iter_date_batches(
            Counter(snapshot.snap_date for snapshot in set().union(*existing.values()))
        ):
            batch = {
                area: [
                    snap
                    for snap in existing[area]
                    if dates[0] <= snap.snap_date <= dates[-1]
                ]
                for area in areas
            }
            stats_by_area = self._erase(batch)
            dumped = folders.find_existing_folders(
                self.spark, self.layout.dumps, batch[backup_area]
            )
            ensure_dumps(
                BackupFolders(self.spark, backup_area), self.layout.dumps, dumped
            )
            entries += self._report(
                batch[backup_area],
                stats_by_area[backup_area],
                stats_by_area[delta_area],
            )
        return create_manifest_df(self.spark, entries, _REPORT_SCHEMA)

    def superseded_copies(self) -> list[str]:
        """List obsolete folders that may still contain erased lines, for the store's owner to delete.

        These are previous versions of replaced folders, staging data from interrupted jobs and dumps of expired backups.
        This library only deletes data that it created in the same run.
        """
        paths = []
        for area in (self.layout.backups, *self.layout.sinks):
            names = Storage(self.spark, area.root).names(area.root)
            paths += [
                area.path(name)
                for name in names
                if name.startswith((folders.REPLACED_DIR, folders.STAGING_DIR))
            ]
        dumped, retained = (
            folders.list_folders(self.spark, area)
            for area in (self.layout.dumps, self.layout.backups)
        )
        return sorted(
            {*paths, *map(self.layout.dumps.folder, set(dumped).difference(retained))}
        )

    def _with_accounts(
        self, area: Area, headers: Mapping[Snapshot, bytes]
    ) -> DataFrame:
        """Read the folders whose header has the account column and extract each line's ``account``, if any."""
        column = self.column.encode()
        field_names = {
            snapshot: header.rstrip(b"\r\n").split(DELIMITER.encode())
            for snapshot, header in headers.items()
        }
        positions = {
            snapshot: names.index(column) + 1
            for snapshot, names in field_names.items()
            if column in names
        }
        entries = [(*snapshot, position) for snapshot, position in positions.items()]
        lines_df = folders.read_folders(self.spark, area, positions, PLAIN_TEXT)
        joined_df = join_lookup(
            lines_df,
            create_manifest_df(self.spark, entries, f"{SNAPSHOT_SCHEMA}, place int"),
            SNAPSHOT,
        )
        field = F.nullif(F.split_part("line", F.lit(DELIMITER), "place"), F.lit(""))
        return joined_df.select(
            *SNAPSHOT,
            "line",
            F.when(F.col("line").contains(DELIMITER), field).alias("account"),
        )

    def _note_closed(self, register_snapshots: Collection[Snapshot]) -> None:
        headers = folders.read_sidecars(
            self.spark, self.layout.backups, register_snapshots, HEADER_FILE
        )
        accounts_df = self._with_accounts(self.layout.backups, headers).dropna()
        with interim_table(
            accounts_df.groupBy("account").agg(F.max("snap_date").alias("seen")),
            "accounts",
        ) as last_seen_df:
            closed_df = last_seen_df.where(
                F.col("seen") < last_seen_df.agg(F.max("seen")).first()[0]
            )
            self.closed.replace(
                closed_df.select("account").union(self.closed.read()).distinct()
            )

    def _tally(
        self, area: Area, snapshots: Collection[Snapshot], closed_df: DataFrame
    ) -> _StatsBySnapshot:
        """Compute statistics for non-empty folders with the account column, in one scan without shuffling line text."""
        headers = folders.read_sidecars(self.spark, area, snapshots, HEADER_FILE)
        metric_cols = [
            stored_size("line").alias("n_bytes"),
            has_leading_bom().alias("marked"),
        ]
        hash_sums = []
        if area != self.layout.backups:
            metric_cols.append(F.xxhash64("line").alias("line_hash"))
            hash_sums = lane_sums(F.col("line_hash"))
        lines_df = self._with_accounts(area, headers).select(
            *SNAPSHOT, "account", *metric_cols
        )
        flagged_df = join_lookup(
            lines_df, closed_df.withColumn("erased", F.lit(True)), ["account"], "left"
        )
        is_retained = F.col("erased").isNull()
        totals_df = (
            flagged_df.withColumn("task", F.spark_partition_id())
            .groupBy(*SNAPSHOT)
            .agg(
                F.count("erased"),
                F.count_distinct("task"),
                F.count_if(is_retained),
                F.sum(F.when(is_retained, F.col("n_bytes")).otherwise(0)),
                F.bool_or(is_retained & F.col("marked")),
                F.concat_ws(":", *hash_sums),
            )
        )
        stats_by_snapshot = {}
        for (
            *key,
            n_erased,
            n_tasks,
            n_retained,
            n_bytes,
            has_bom,
            signature,
        ) in collect_manifest(totals_df):
            snapshot = Snapshot(*key)
            retained_volume = DataVolume(n_retained, n_retained, n_bytes, 1, has_bom)
            stats_by_snapshot[snapshot] = _ErasureStats(
                headers[snapshot], n_erased, n_tasks, retained_volume, signature
            )
        return stats_by_snapshot

    def _erase(
        self, snapshots_by_area: Mapping[Area, Collection[Snapshot]]
    ) -> dict[Area, _StatsBySnapshot]:
        """Rewrite and commit the affected folders, and return statistics for both affected and unaffected ones.

        A partially written or unreadable area does not block erasure in the other areas.
        """
        closed_df = self.closed.read()
        stats_by_area = {}
        affected = {}

        def scan_area(area: Area) -> None:
            stats_by_area[area] = self._tally(area, snapshots_by_area[area], closed_df)
            to_rewrite = {
                snapshot: stats
                for snapshot, stats in stats_by_area[area].items()
                if stats.n_erased
            }
            if area != self.layout.backups and (
                incomplete := folders.unsealed(self.spark, area, to_rewrite)
            ):
                raise IncompleteStoreError(
                    f"{area.folder(incomplete[0])} is half written; publish it first"
                )
            affected[area] = to_rewrite

        try:
            map_concurrently(scan_area, snapshots_by_area)
        finally:
            map_concurrently(
                lambda group: self._rewrite(*group, closed_df),
                _group_identical_folders(affected).items(),
            )
        return stats_by_area

    def _rewrite(
        self,
        areas: Sequence[Area],
        stats_by_snapshot: _StatsBySnapshot,
        closed_df: DataFrame,
    ) -> None:
        """Overwrite folders that are identical across ``areas`` with the retained lines from the first area.

        Only a published folder's commit marker needs a distinct line count. Backups are far larger and only filtered.
        """
        area, *replica_areas = areas
        headers = {
            snapshot: stats.header for snapshot, stats in stats_by_snapshot.items()
        }
        retained_df = join_lookup(
            self._with_accounts(area, headers), closed_df, ["account"], "left_anti"
        ).drop("account")
        if area == self.layout.backups:
            volumes = {
                snapshot: stats.kept for snapshot, stats in stats_by_snapshot.items()
            }
            is_clustered = is_clustered_by_folder(
                sum(stats.n_tasks for stats in stats_by_snapshot.values()), volumes
            )
            lines_df = partition_lines_for_write(
                retained_df.withColumn("copies", F.lit(1)),
                volumes,
                in_place=is_clustered,
            )
            replace_backups(lines_df, headers, area)
        else:
            publish_deltas(
                count_copies(retained_df), area, headers, headers, replica_areas
            )

    def _report(
        self,
        snapshots: Sequence[Snapshot],
        backup_stats: _StatsBySnapshot,
        delta_stats: _StatsBySnapshot,
    ) -> list[tuple]:
        """Build the report rows. Only backups without statistics are scanned for their line counts."""
        uncounted_df = BackupFolders(self.spark, self.layout.backups).lines(
            set(snapshots) - backup_stats.keys()
        )
        n_retained = count_by_snapshot(uncounted_df) | {
            snap: stats.kept.n_rows for snap, stats in backup_stats.items()
        }
        n_erased, n_delta_erased = (
            {snap: stats.n_erased for snap, stats in area_stats.items()}
            for area_stats in (backup_stats, delta_stats)
        )
        markers = folders.read_sidecars(
            self.spark, self.layout.deltas, snapshots, MARKER_FILE
        )
        delta_counts = {
            snap: (n_delta_erased.get(snap, 0), int(marker))
            for snap, marker in markers.items()
        }
        return [
            (
                *snap,
                n_erased.get(snap, 0),
                n_retained.get(snap, 0),
                *delta_counts.get(snap, (None, None)),
            )
            for snap in snapshots
        ]
