"""Publish deltas only for backups that pass data quality checks."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsift.keys import SNAPSHOT, SNAPSHOT_SCHEMA, Snapshot
from snapsift.layout import Layout
from snapsift.models.suspects import classify_snapshots
from snapsift.plans.runs import DeltaJob, raise_failures
from snapsift.runtime.manifests import (
    collect_runs,
    collect_snapshots,
    create_manifest_df,
)
from snapsift.runtime.scratch import materialize
from snapsift.sources.backups import BackupFolders, BackupTable


def find_suspect_backups(
    backups: BackupFolders, since: date, approved: Collection[Snapshot] = ()
) -> list[Snapshot]:
    """Return the backups a nightly batch should hold, checking each against earlier trusted ones from ``since`` on."""
    return collect_snapshots(
        classify_snapshots(*backups.as_tables(since), approved).where("hold")
    )


def publish_trusted(
    lines_df: DataFrame, headers_df: DataFrame, layout: Layout
) -> DataFrame:
    """Publish each trusted backup's delta against the previous trusted backup, skipping suspect backups.

    Returns the rows of ``classify_snapshots`` with ``n_new_rows``, which is null where nothing was published.
    """
    classified_df = materialize(classify_snapshots(lines_df, headers_df), "verdicts")
    eligible_df = classified_df.where(~F.col("hold") & F.col("base_date").isNotNull())
    runs = collect_runs(eligible_df.withColumnRenamed("base_date", "prev_date"))
    outcomes = DeltaJob(
        BackupTable.of(lines_df, headers_df), layout, keep_dumps=False
    ).publish(runs)
    raise_failures(outcomes)
    entries = [(*run.curr, outcome.n_new_rows) for run, outcome in outcomes.items()]
    published_df = create_manifest_df(
        lines_df.sparkSession, entries, f"{SNAPSHOT_SCHEMA}, n_new_rows bigint"
    )
    return classified_df.join(published_df, list(SNAPSHOT), "left")
