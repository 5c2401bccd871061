"""Run the delta job on raw files, rejecting any table with corrupt backups."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsift.keys import SNAPSHOT, TABLE, Run
from snapsift.layout import HEADER_FILE, Layout
from snapsift.plans.runs import DeltaJob, RunStatus, raise_failures
from snapsift.runtime.manifests import collect_manifest, create_manifest_df
from snapsift.sources.backups import BackupTable
from snapsift.sources.raw_files import locate_files, scan_files

DAMAGED = "damaged"

_REPORT_SCHEMA = (
    "schema_name string, table_name string, status string, n_damaged bigint, "
    "n_new_rows bigint, n_new_keys bigint"
)


def publish_raw_files(
    files: DataFrame,
    prev_date: date,
    curr_date: date,
    layout: Layout,
    damaged_path: str,
) -> DataFrame:
    """Publish a delta for each table whose files are valid on both dates, and return a report covering all tables.

    A snapshot exists if it has any file, even a sidecar. ``status`` is 'missing_curr', 'missing_prev', 'damaged'
    or 'published'; only published tables get an output folder. Corrupt files are listed at ``damaged_path``.
    """
    snapshot_files = locate_files(files).where(
        F.col("snap_date").isin(prev_date, curr_date)
    )
    scan = scan_files(snapshot_files, damaged_path)
    tables = collect_manifest(
        _compute_table_statuses(snapshot_files, scan.damaged, prev_date, curr_date)
    )
    runs = [
        Run(curr_date, *table[:2], prev_date)
        for table in tables
        if table.status == RunStatus.PUBLISHED
    ]

    header = F.when(F.col("file_name") == HEADER_FILE, F.col("file_bytes"))
    backups = BackupTable(
        scan.lines, snapshot_files.select(*SNAPSHOT, header.alias("header_file"))
    )
    outcomes = DeltaJob(backups, layout, keep_dumps=False).publish(runs)
    raise_failures(outcomes)
    counts = {
        run.curr.table: (outcome.n_new_rows, outcome.n_new_keys)
        for run, outcome in outcomes.items()
    }
    report = [(*table, *counts.get(table[:2], (None, None))) for table in tables]
    return create_manifest_df(files.sparkSession, report, _REPORT_SCHEMA)


def _compute_table_statuses(
    snapshot_files: DataFrame,
    damaged_files: DataFrame,
    prev_date: date,
    curr_date: date,
) -> DataFrame:
    """Return ``status`` and ``n_damaged`` for each table."""
    combined_df = damaged_files.unionByName(
        snapshot_files.select(*SNAPSHOT), allowMissingColumns=True
    )
    status = (
        F.when(
            ~F.bool_or(F.col("snap_date") == curr_date), RunStatus.MISSING_CURR.value
        )
        .when(~F.bool_or(F.col("snap_date") == prev_date), RunStatus.MISSING_PREV.value)
        .when(F.count("damage") > 0, DAMAGED)
        .otherwise(RunStatus.PUBLISHED.value)
    )
    return combined_df.groupBy(*TABLE).agg(
        status.alias("status"), F.count("damage").alias("n_damaged")
    )
