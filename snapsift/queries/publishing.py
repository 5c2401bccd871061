"""Jobs that read backups, maintain dumps and publish deltas with header and marker files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsift.functions.dates import snap_id
from snapsift.functions.fingerprints import digest_to_hex
from snapsift.keys import ONE_DAY, RUN_SCHEMA, SNAPSHOT, SNAPSHOT_SCHEMA, Run
from snapsift.layout import WEEK_FOLDER, Area, Kind, Layout
from snapsift.operators.launches import resolve_locations
from snapsift.operators.skew import join_lookup
from snapsift.operators.timeline import build_snapshot_calendar
from snapsift.plans import backfill, daily_batch, late_files, table_job
from snapsift.plans.erasure import AccountErasure
from snapsift.plans.raw_publish import publish_raw_files
from snapsift.plans.requests import process_requests
from snapsift.plans.routed_runs import ROOTS, RoutedRuns, get_store_uri
from snapsift.plans.runs import DeltaJob, raise_failures
from snapsift.queries import site
from snapsift.queries.site import LEDGER_RUN
from snapsift.runtime.manifests import (
    collect_manifest,
    collect_runs,
    create_manifest_df,
)
from snapsift.runtime.scratch import allocate_scratch_path
from snapsift.sources.backups import BackupFolders, BackupTable, write_file_rows
from snapsift.sources.deltas import describe_folders, read_deltas, read_published
from snapsift.sources.dumps import ensure_dumps, read_dumps
from snapsift.sources.raw_files import scan_files
from snapsift.sources.tables import load_table


def _publish_ledger(spark: SparkSession, sf_dir: str, layout: Layout) -> None:
    site.export_ledger(spark, sf_dir, layout.backups)
    table_job.publish_table(
        spark,
        layout.input_root,
        layout.output_root,
        LEDGER_RUN.schema_name,
        LEDGER_RUN.table_name,
        prev=LEDGER_RUN.prev_date,
        curr=LEDGER_RUN.snap_date,
        dup_root=layout.dup_root,
    )


def table_delta_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the single-table job on the ledger and return the published data, header and marker."""
    layout = site.create_scratch_layout(spark)
    _publish_ledger(spark, sf_dir, layout)
    return read_published(spark, layout.deltas, [LEDGER_RUN.curr]).select(
        "kind", "line"
    )


def table_delta_dual_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the single-table job with a secondary partner sink and return the contents of both published folders."""
    layout = site.create_scratch_layout(spark, with_duplicate=True)
    _publish_ledger(spark, sf_dir, layout)
    sink_dfs = (
        read_published(spark, sink, [LEDGER_RUN.curr]).select(
            F.lit(sink.relative_folder(LEDGER_RUN.curr)).alias("folder"), "kind", "line"
        )
        for sink in layout.sinks
    )
    return reduce(DataFrame.unionByName, sink_dfs)


def removed_lines_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return the ledger's removed lines so that receivers can delete them."""
    layout = site.create_scratch_layout(spark)
    table_job.publish_removed(
        site.load_ledger_backups(spark, sf_dir), layout, LEDGER_RUN
    )
    return read_deltas(spark, layout.removed, [LEDGER_RUN.curr]).select("line")


def hashed_dump_create(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dump both ledger backups with a fingerprint per line and return the dumps."""
    area = site.create_scratch_layout(spark).dumps
    ensure_dumps(site.load_ledger_backups(spark, sf_dir), area, site.LEDGER_TABLES)
    return read_dumps(spark, area, site.LEDGER_TABLES).select(
        snap_id(F.col("snap_date")).alias("snap_id"),
        "line",
        digest_to_hex("digest").alias("fp"),
    )


def snapshot_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the current ledger backup from a folder of plain and gzip files, excluding sidecar files."""
    area = site.create_scratch_layout(spark).backups
    write_file_rows(load_table(spark, sf_dir, "backup_curr"), area, LEDGER_RUN.curr)
    return BackupFolders(spark, area).lines([LEDGER_RUN.curr]).select("line")


def snapshot_file_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode raw backup files into lines with source metadata. Corrupt files go to a side output."""
    return scan_files(
        load_table(spark, sf_dir, "backup_files"),
        allocate_scratch_path(spark, "damaged-files"),
    ).lines


def raw_files_delta_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the last day's deltas from raw files, rejecting tables with corrupt files, and report per table."""
    files = load_table(spark, sf_dir, "backup_files")
    layout = site.create_scratch_layout(spark)
    return publish_raw_files(
        files,
        site.DAY_BEFORE_LAST,
        site.LAST_DAY,
        layout,
        layout.deltas.path("damaged_files"),
    )


def daily_batch_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the batch on the manually maintained table list as of the day after the last backups; report per label."""
    layout = site.create_scratch_layout(spark, with_duplicate=True)
    site.export_backups(
        spark, sf_dir, layout.backups, site.DAY_BEFORE_LAST, site.LAST_DAY
    )
    labels = [
        label
        for (label,) in collect_manifest(
            load_table(spark, sf_dir, "batch_tables").distinct()
        )
    ]
    return daily_batch.publish_batch(
        spark, labels, layout, site.LAST_DAY + ONE_DAY
    ).drop("error")


def daily_runs_dump_reuse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Process all tables and dates, reusing each dump for two comparisons, and return the manifest."""
    return daily_batch.publish_history(
        site.load_all_backups(spark, sf_dir), site.create_scratch_layout(spark)
    )


def late_files_rerun(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish each nightly run from the data available at the time, rerun stale runs and return the corrections."""
    lines = load_table(spark, sf_dir, "snapshot_lines")
    layout = site.create_scratch_layout(spark)
    arrival_stats = late_files.aggregate_arrival_stats(lines)
    runs = collect_runs(build_snapshot_calendar(arrival_stats).where("consecutive"))
    late_files.publish_as_of_each_night(lines, layout, runs, arrival_stats)
    backups = BackupTable.announcing(lines).with_tallies(arrival_stats)
    return late_files.rerun_stale(
        backups, layout, runs, layout.deltas.path("corrections")
    )


def requested_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Process each run request and return its status and delta size."""
    requests = load_table(spark, sf_dir, "run_requests")
    return process_requests(
        requests,
        site.load_all_backups(spark, sf_dir),
        site.create_scratch_layout(spark),
    )


def run_locations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve the six input and output folders for each run request."""
    return resolve_locations(load_table(spark, sf_dir, "run_requests"))


def rolling_delta_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill deltas for all tables and dates in one batch, including initial loads, and return them."""
    layout = site.create_scratch_layout(spark)
    return read_deltas(
        spark,
        layout.deltas,
        backfill.backfill(site.load_all_backups(spark, sf_dir), layout),
    )


def gap_catch_up_delta(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish and return catch-up deltas after missed backups, using the last available backup as the baseline."""
    layout = site.create_scratch_layout(spark)
    runs = backfill.catch_up(site.load_all_backups(spark, sf_dir), layout)
    published_df = read_deltas(spark, layout.deltas, [run.curr for run in runs])
    return join_lookup(
        published_df, create_manifest_df(spark, runs, RUN_SCHEMA), SNAPSHOT
    ).select(*SNAPSHOT, F.col("prev_date").alias("base_date"), "line")


def weekly_delta_compaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact daily deltas into one delta per week and report the outcome for each line."""
    area = Area(allocate_scratch_path(spark, "weekly"), WEEK_FOLDER)
    return backfill.compact_weeks(*site.load_lines_and_headers(spark, sf_dir), area)


def partner_feed_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the full history as a replayable feed to both sinks and return a summary of each folder."""
    layout = site.create_scratch_layout(spark, with_duplicate=True)
    outcomes = backfill.publish_feed(site.load_all_backups(spark, sf_dir), layout)
    raise_failures(outcomes)
    rows = [
        (sink_name, kind.value, *snapshot, *stats)
        for kind in Kind
        for sink_name, sink in zip(
            ("primary", "duplicate"), layout.sinks_of(kind), strict=True
        )
        for snapshot, stats in describe_folders(spark, sink, outcomes).items()
    ]
    stats_schema = "n_rows bigint, n_bytes bigint, marker bigint, header_line string"
    stats_df = create_manifest_df(
        spark,
        rows,
        f"sink string, folder_kind string, {SNAPSHOT_SCHEMA}, {stats_schema}",
    )
    _, calendar = site.load_lines_and_calendar(spark, sf_dir)
    return stats_df.join(
        calendar.withColumnRenamed("prev_date", "base_date"), list(SNAPSHOT)
    ).select(
        "sink",
        "folder_kind",
        *SNAPSHOT,
        "base_date",
        "n_rows",
        "n_bytes",
        "marker",
        "header_line",
    )


def routed_runs_publish(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Process run requests using their own root paths, with buckets mapped to scratch paths, and report per folder."""
    requests = load_table(spark, sf_dir, "run_requests")
    scratch_dir = allocate_scratch_path(spark, "stores")
    roots = collect_manifest(
        requests.select(F.explode(F.array(*ROOTS))).dropna().distinct()
    )
    store_uris = sorted(
        {get_store_uri(root) for (root,) in roots} | {site.BACKUP_STORE}
    )
    store_paths = {
        uri: f"{scratch_dir}/{index}" for index, uri in enumerate(store_uris)
    }
    site.export_backups(
        spark,
        sf_dir,
        Layout(f"{store_paths[site.BACKUP_STORE]}/{site.BACKUP_PREFIX}", None).backups,
    )
    return RoutedRuns(spark, store_paths).serve(requests).drop("n_bytes")


def closed_account_erasure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish all nightly deltas, erase the closed accounts from backups, dumps and deltas, and report per backup."""
    layout = site.create_scratch_layout(spark, with_duplicate=True)
    site.export_backups(spark, sf_dir, layout.backups)
    backups = BackupFolders(spark, layout.backups)
    raise_failures(
        DeltaJob(backups, layout).publish(
            [Run.nightly(snapshot) for snapshot in backups.snapshots()]
        )
    )
    return AccountErasure(spark, layout, ("core", "accounts"), "account_id").run()
