"""Runs that fall back to a dump because the previous backup has expired or belonged to a legacy job."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from snapsift.keys import Run, Snapshot
from snapsift.layout import FINGERPRINT_FOLDER, Area, Layout, is_storable
from snapsift.plans import legacy_dumps
from snapsift.plans.runs import DeltaJob, RunOutcome, BackupFallback, RunStatus, failed
from snapsift.runtime.isolation import run_with_failure_isolation
from snapsift.runtime.manifests import count_by_snapshot
from snapsift.sources.dumps import read_dump_signatures, ensure_dumps


def _convert_legacy_dumps(
    spark: SparkSession, layout: Layout, snapshots: Sequence[Snapshot]
) -> dict[Snapshot, BackupFallback]:
    """Convert legacy dumps to fingerprint sets stored alongside them. A dump with no valid rows yields no fallback."""
    legacy_df = legacy_dumps.read_legacy_dumps(spark, layout.dumps, snapshots)
    migrated = legacy_dumps.migrate_dumps(legacy_df, layout.input_root)
    row_counts = count_by_snapshot(
        legacy_dumps.read_fingerprint_sets(spark, layout.input_root, migrated)
    )
    area = Area(layout.input_root, FINGERPRINT_FOLDER)
    return {
        snapshot: BackupFallback(area, f"old dump of {count} lines")
        for snapshot, count in row_counts.items()
    }


def publish_from_dumps(job: DeltaJob, runs: Sequence[Run]) -> dict[Run, RunOutcome]:
    """Run ``job.publish``, falling back to a committed dump in either format if the previous backup is missing.

    Only the lines of a legacy ``line^hash`` dump are used, as its hashes cannot be recomputed. The dump is not modified;
    ``migrate_dumps`` stores its fingerprints and quarantines its invalid rows. Every current backup is dumped, even
    if its run is rejected with ``MISSING_PREV``, so the next run can work from that dump alone.
    """
    spark, layout = job.backups.spark, job.layout
    prev_snapshots = {run.prev for run in runs if is_storable(run.prev)}
    missing = prev_snapshots - job.backups.inventory(prev_snapshots).keys()
    signatures = read_dump_signatures(spark, layout.dumps, missing)
    fallbacks = {
        snapshot: BackupFallback(layout.dumps, signature)
        for snapshot, signature in signatures.items()
    }
    legacy_snapshots = legacy_dumps.list_committed_legacy_dumps(
        spark, layout.dumps, missing
    )
    errors = run_with_failure_isolation(
        lambda batch: fallbacks.update(_convert_legacy_dumps(spark, layout, batch)),
        legacy_snapshots,
    )

    outcomes = replace(job, stand_ins=fallbacks).publish(
        [run for run in runs if run.prev not in errors]
    )
    missing_prev = [
        run.curr
        for run, outcome in outcomes.items()
        if outcome.status == RunStatus.MISSING_PREV
    ]
    errors |= run_with_failure_isolation(
        lambda batch: ensure_dumps(job.backups, layout.dumps, batch), missing_prev
    )
    for run in runs:
        if error := errors.get(run.prev) or errors.get(run.curr):
            outcomes |= failed([run], error)
    return outcomes
