"""Consumer jobs that update a stored mirror from deltas or resync it from a full backup."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsift.errors import IncompleteStoreError
from snapsift.keys import RECORD, Run, Snapshot, required_snapshots
from snapsift.layout import Area
from snapsift.operators.compare import compare_daily_lines, is_new, with_record_key
from snapsift.operators.mirror import (
    RECORDS_SCHEMA,
    compute_merge_outcomes,
    get_latest_per_key,
    deduplicate_by_key,
)
from snapsift.operators.timeline import filter_by_snapshots, build_snapshot_calendar
from snapsift.runtime.scratch import materialize
from snapsift.sources.backups import BackupTable, iter_snapshot_batches
from snapsift.sources.deltas import read_deltas
from snapsift.sources.folders import list_folders, unsealed
from snapsift.sources.stored_table import StoredTable


def _merge_upserts(records: DataFrame) -> DataFrame:
    return get_latest_per_key(records, "applied_date", "n_applied")


def get_upsert_mirror(spark: SparkSession, path: str) -> StoredTable:
    """Return a mirror that tracks the number of deltas applied to each record and the date of the latest."""
    schema = f"{RECORDS_SCHEMA}, n_applied bigint, applied_date date"
    return StoredTable(spark, path, schema, _merge_upserts, keys=RECORD)


def init_upsert_mirror(mirror: StoredTable, lines: DataFrame, as_of: date) -> None:
    """Initialize a mirror from a full copy of the database as of a date. No-op if the mirror already exists."""
    if not mirror.exists():
        audit_defaults = {
            "n_applied": F.lit(0).cast("bigint"),
            "applied_date": F.lit(None).cast("date"),
        }
        mirror.replace(
            deduplicate_by_key(lines).withColumns(audit_defaults),
            as_of=as_of.isoformat(),
            applied={},
        )


def _get_day_bitmask(metadata: dict, snapshot: Snapshot) -> int:
    """Return the snapshot's bit in its table's applied-days bitmask. The lowest bit is the day after ``as_of``."""
    day_offset = (snapshot.snap_date - date.fromisoformat(metadata["as_of"])).days
    return 1 << day_offset - 1 if day_offset > 0 else 0


def _get_pending_snapshots(
    mirror: StoredTable, snapshots: Iterable[Snapshot]
) -> list[Snapshot]:
    metadata = mirror.note()
    return sorted(
        snap
        for snap in snapshots
        if _get_day_bitmask(metadata, snap)
        & ~metadata["applied"].get(snap.table_path, 0)
    )


def _upsert(mirror: StoredTable, deltas: DataFrame, snapshots: list[Snapshot]) -> None:
    """Upsert deltas, keeping the latest record per key, so days can be merged in one job and arrive out of order.

    Deltas contain no deletes. Each table's applied days are recorded in the same commit as the rows, so a
    restart neither skips nor reapplies a day.
    """
    metadata = mirror.note()
    applied = metadata["applied"]
    for snapshot in snapshots:
        applied[snapshot.table_path] = applied.get(
            snapshot.table_path, 0
        ) | _get_day_bitmask(metadata, snapshot)
    upserts = (
        with_record_key(deltas)
        .groupBy(*RECORD, F.col("snap_date").alias("applied_date"))
        .agg(F.max("line").alias("line"), F.lit(1).cast("bigint").alias("n_applied"))
    )
    mirror.add(_merge_upserts(upserts), applied=applied)


def apply_deltas(mirror: StoredTable, lines: DataFrame) -> list[date]:
    """Compute and upsert the delta for each backup snapshot not yet applied to the mirror. Return the days applied."""
    applied_days = set()
    for snapshots in iter_snapshot_batches(BackupTable.announcing(lines)):
        if pending := _get_pending_snapshots(mirror, snapshots):
            required_lines = filter_by_snapshots(
                lines, required_snapshots(map(Run.nightly, pending))
            )
            _upsert(
                mirror,
                filter_by_snapshots(
                    compare_daily_lines(required_lines).where(is_new()), pending
                ),
                pending,
            )
            applied_days |= {snapshot.snap_date for snapshot in pending}
    return sorted(applied_days)


def apply_published(mirror: StoredTable, deltas: Area, end_date: date) -> list[date]:
    """Like ``apply_deltas``, for a consumer that only has the published folders.

    ``end_date`` is the last day whose batch has finished. Fails before any write if a pending folder has no marker.
    """
    published = [
        folder
        for folder in list_folders(mirror.spark, deltas)
        if folder.snap_date <= end_date
    ]
    if pending := _get_pending_snapshots(mirror, published):
        if uncommitted := unsealed(mirror.spark, deltas, pending):
            raise IncompleteStoreError(f"no marker in {deltas.folder(uncommitted[0])}")
        _upsert(mirror, read_deltas(mirror.spark, deltas, pending), pending)
    return sorted({folder.snap_date for folder in pending})


def get_plain_mirror(spark: SparkSession, path: str) -> StoredTable:
    """Return a mirror with one line per table and key, without audit columns."""
    return StoredTable(spark, path, RECORDS_SCHEMA)


def sync_mirror(
    mirror: StoredTable, lines: DataFrame, headers: DataFrame, day: date
) -> DataFrame:
    """Sync a plain mirror to the backups of ``day`` and return the merge outcome for each record.

    Readers see the previous version until the merge is complete.
    """
    day_filter = F.col("snap_date") == day
    backup_df = lines.where(day_filter)
    calendar_df = build_snapshot_calendar(
        lines.where(day_filter), headers.where(day_filter)
    )
    report = materialize(
        compute_merge_outcomes(mirror.read(), backup_df, calendar_df), "merge-report"
    )
    mirror.replace(
        report.where(F.col("line").isNotNull()).drop("outcome"), as_of=day.isoformat()
    )
    return report
