"""Dates, table loaders and folder export helpers for the backup site that the queries run on."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsift.keys import ONE_DAY, SNAPSHOT, Run, Snapshot
from snapsift.layout import HEADER_FILE, MARKER_FILE, Area, Layout
from snapsift.operators.timeline import build_snapshot_calendar
from snapsift.runtime.manifests import collect_manifest, collect_snapshots
from snapsift.runtime.scratch import allocate_scratch_path
from snapsift.runtime.storage import Storage, map_concurrently
from snapsift.sources.backups import (
    BackupTable,
    select_data_lines,
    header_file,
    collect_header_files,
    write_backups,
    write_file_rows,
)
from snapsift.sources.file_sizing import partition_lines_for_write, measure_volumes
from snapsift.sources.folders import snapshot_literals, write_folders
from snapsift.sources.formats import GZIP_TEXT, PLAIN_TEXT
from snapsift.sources.tables import load_table

FIRST_DAY = date(2024, 2, 21)
LAST_DAY = date(2024, 3, 5)
DAY_BEFORE_LAST = LAST_DAY - ONE_DAY

# Bucket and prefix that run requests use to locate the site's backups.
BACKUP_STORE = "s3://vault-a.example"
BACKUP_PREFIX = "inbound"

# The run that compares the backup_prev and backup_curr tables.
LEDGER_RUN = Run(LAST_DAY, "books", "ledger", DAY_BEFORE_LAST)
LEDGER_TABLES = {LEDGER_RUN.prev: "backup_prev", LEDGER_RUN.curr: "backup_curr"}


def load_ledger_lines(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the data lines of the previous and current ledger backups."""
    prev, curr = (
        select_data_lines(load_table(spark, sf_dir, name))
        for name in LEDGER_TABLES.values()
    )
    return prev, curr


def load_lines_and_headers(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, sf_dir, "snapshot_lines"), load_table(
        spark, sf_dir, "snapshot_headers"
    )


def load_lines_and_calendar(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    lines, headers = load_lines_and_headers(spark, sf_dir)
    return lines, build_snapshot_calendar(lines, headers)


def load_ledger_backups(spark: SparkSession, sf_dir: str) -> BackupTable:
    """Load both ledger backups directly from their tables."""
    backup_dfs = {
        snapshot: load_table(spark, sf_dir, name)
        for snapshot, name in LEDGER_TABLES.items()
    }
    prev, curr = (
        select_data_lines(df, *snapshot_literals(snapshot))
        for snapshot, df in backup_dfs.items()
    )
    headers = {snapshot: header_file(df) for snapshot, df in backup_dfs.items()}
    return BackupTable.announcing(prev.unionByName(curr), headers)


def load_all_backups(spark: SparkSession, sf_dir: str) -> BackupTable:
    """Load the backups for all tables and dates directly from the line and header tables."""
    return BackupTable.of(*load_lines_and_headers(spark, sf_dir))


def create_scratch_layout(spark: SparkSession, with_duplicate: bool = False) -> Layout:
    """Create a layout with unused root paths in the shared scratch directory."""
    root = allocate_scratch_path(spark, "site")
    return Layout(
        f"{root}/inbound",
        f"{root}/outbound",
        f"{root}/drop" if with_duplicate else None,
    )


def export_ledger(spark: SparkSession, sf_dir: str, area: Area) -> None:
    """Write both ledger backups as folders of plain and gzip text files."""

    def export_snapshot(snapshot: Snapshot) -> None:
        write_file_rows(
            load_table(spark, sf_dir, LEDGER_TABLES[snapshot]), area, snapshot
        )

    map_concurrently(export_snapshot, LEDGER_TABLES)


def export_backups(
    spark: SparkSession, sf_dir: str, area: Area, *snap_dates: date
) -> None:
    """Write the backups for the given dates (all dates by default) as folders of text files."""
    date_filter = F.col("snap_date").isin(*snap_dates) if snap_dates else F.lit(True)
    lines, headers = (
        df.where(date_filter) for df in load_lines_and_headers(spark, sf_dir)
    )
    write_backups(lines, collect_header_files(headers), area, PLAIN_TEXT)


def export_legacy_dumps(spark: SparkSession, sf_dir: str, area: Area) -> None:
    """Write the legacy dumps as folders of gzip text files."""
    write_backups(
        load_table(spark, sf_dir, "hashed_dumps").withColumnRenamed("framed", "line"),
        {},
        area,
    )


def export_received(spark: SparkSession, sf_dir: str, kind: str, area: Area) -> None:
    """Write the received folders of the given kind as gzip text, keeping headers and markers as received."""
    received_df = load_table(spark, sf_dir, "received_lines").where(
        F.col("folder_kind") == kind
    )
    counts_df = select_data_lines(received_df, *SNAPSHOT).withColumn("copies", F.lit(1))
    volumes = measure_volumes(counts_df, Snapshot, collect_snapshots(received_df))
    write_folders(
        partition_lines_for_write(counts_df, volumes), area, volumes, GZIP_TEXT
    )
    sidecars = received_df.where(
        F.col("file_name").isin(HEADER_FILE, MARKER_FILE)
    ).groupBy(*SNAPSHOT, "file_name")
    storage = Storage(spark, area.root)
    for *snapshot, file_name, lines in collect_manifest(
        sidecars.agg(F.collect_set("line"))
    ):
        storage.write(
            area.file(Snapshot(*snapshot), file_name),
            "".join(f"{line}\n" for line in lines).encode(),
        )
