"""Queries that read, audit and migrate legacy ``line^hash`` dumps."""

from pyspark.sql import DataFrame, SparkSession

from snapsift.keys import SNAPSHOT, SNAPSHOT_SCHEMA, TABLE, Run
from snapsift.operators import legacy
from snapsift.operators.skew import join_lookup
from snapsift.plans import legacy_dumps
from snapsift.plans.cutover import publish_from_dumps
from snapsift.plans.runs import DeltaJob, RunStatus, raise_failures
from snapsift.plans.verification import verify_deltas
from snapsift.queries import site
from snapsift.runtime.manifests import create_manifest_df
from snapsift.runtime.scratch import allocate_scratch_path
from snapsift.sources.backups import BackupFolders
from snapsift.sources.deltas import read_deltas, read_published
from snapsift.sources.folders import list_folders
from snapsift.sources.tables import load_table


def legacy_dump_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse legacy dumps into typed rows, preserving lines that contain carets or quotes."""
    return legacy.parse_dumps(load_table(spark, sf_dir, "hashed_dumps"))


def hashed_dump_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish deltas by comparing only the hashes in legacy dump folders, and return them with their counts."""
    layout = site.create_scratch_layout(spark)
    site.export_legacy_dumps(spark, sf_dir, layout.dumps)
    counts = legacy_dumps.publish_by_legacy_hashes(
        BackupFolders(spark, layout.backups), layout
    )
    marker_rows = [(*snapshot, count) for snapshot, count in counts.items()]
    markers_df = create_manifest_df(
        spark, marker_rows, f"{SNAPSHOT_SCHEMA}, n_new_keys bigint"
    )
    return join_lookup(read_deltas(spark, layout.deltas, counts), markers_df, SNAPSHOT)


def legacy_to_current_cutover(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the last day's deltas with legacy dumps as the only baseline; return the output and rejected runs."""
    layout = site.create_scratch_layout(spark)
    site.export_legacy_dumps(spark, sf_dir, layout.dumps)
    site.export_backups(spark, sf_dir, layout.backups, site.LAST_DAY)
    backups = BackupFolders(spark, layout.backups)
    snapshots = backups.snapshots() + list_folders(
        spark, layout.dumps, [site.DAY_BEFORE_LAST]
    )
    runs = sorted(
        {
            Run(site.LAST_DAY, *snapshot.table, site.DAY_BEFORE_LAST)
            for snapshot in snapshots
        }
    )
    outcomes = publish_from_dumps(DeltaJob(backups, layout), runs)
    raise_failures(outcomes)
    rejected = {
        run: outcome.status.value
        for run, outcome in outcomes.items()
        if outcome.status != RunStatus.PUBLISHED
    }
    published_df = read_published(
        spark, layout.deltas, [run.curr for run in runs if run not in rejected]
    )
    output_df = published_df.select(*TABLE, "kind", "line")
    rejection_rows = [
        (*run.curr.table, "refused", status) for run, status in rejected.items()
    ]
    return output_df.union(create_manifest_df(spark, rejection_rows, output_df.schema))


def published_delta_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verify deltas published from legacy dumps against the backups to find those that must be republished."""
    backups = site.load_all_backups(spark, sf_dir)
    layout = site.create_scratch_layout(spark)
    site.export_legacy_dumps(spark, sf_dir, layout.dumps)
    runs = [
        Run.nightly(snapshot)
        for snapshot in legacy_dumps.publish_by_legacy_hashes(backups, layout)
    ]
    return verify_deltas(backups, layout.deltas, runs)


def legacy_dump_migration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Migrate legacy dumps to portable fingerprint sets and return the sets."""
    root = allocate_scratch_path(spark, "fingerprint-sets")
    migrated = legacy_dumps.migrate_dumps(
        load_table(spark, sf_dir, "hashed_dumps"), root
    )
    return legacy_dumps.read_fingerprint_sets(spark, root, migrated)


def hash_diff_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find records that the legacy hash comparison missed due to collisions or republished unnecessarily."""
    return legacy.find_hash_errors(load_table(spark, sf_dir, "hashed_dumps"))


def stale_dump_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each legacy dump against its backup, since a stale dump silently corrupts later deltas."""
    dumps, lines = (
        load_table(spark, sf_dir, name) for name in ("hashed_dumps", "snapshot_lines")
    )
    return legacy.audit_dumps(dumps, lines)
