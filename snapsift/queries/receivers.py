"""Queries for downstream receivers: database mirrors, history tables and restores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsift.keys import ONE_DAY
from snapsift.layout import Kind
from snapsift.operators.drilldown import find_differing_ranges
from snapsift.operators.mirror import compute_append_drift, deduplicate_by_key
from snapsift.plans import archives, mirrors
from snapsift.plans.change_store import ChangeStore
from snapsift.plans.feed_replay import FeedReplay
from snapsift.plans.ledger_totals import LedgerTotals
from snapsift.queries import site
from snapsift.runtime.manifests import collect_dates
from snapsift.runtime.scratch import allocate_scratch_path
from snapsift.sources.tables import load_table


def mirror_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert all subsequent daily deltas into the receiver's mirror and return it."""
    mirror = mirrors.get_upsert_mirror(spark, allocate_scratch_path(spark, "mirror"))
    mirrors.init_upsert_mirror(
        mirror, load_table(spark, sf_dir, "mirror_rows"), site.FIRST_DAY
    )
    mirrors.apply_deltas(mirror, load_table(spark, sf_dir, "snapshot_lines"))
    return mirror.read()


def mirror_sync_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sync the receiver's mirror with the latest full backups and report the action taken for each record."""
    mirror = mirrors.get_plain_mirror(spark, allocate_scratch_path(spark, "mirror"))
    mirror.replace(deduplicate_by_key(load_table(spark, sf_dir, "mirror_rows")))
    return mirrors.sync_mirror(
        mirror, *site.load_lines_and_headers(spark, sf_dir), site.LAST_DAY
    )


def mirror_checksum_drilldown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the fingerprint ranges where the receiver's mirror differs from its source backups."""
    backup = load_table(spark, sf_dir, "snapshot_lines").where(
        F.col("snap_date") == site.FIRST_DAY
    )
    return find_differing_ranges(load_table(spark, sf_dir, "mirror_rows"), backup)


def append_replay_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the daily drift between an append-only receiver and each source table."""
    return compute_append_drift(*site.load_lines_and_calendar(spark, sf_dir))


def line_history_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store all backups as one lossless archive of line validity intervals and return it."""
    lines, headers = site.load_lines_and_headers(spark, sf_dir)
    return archives.archive_lines(
        lines, headers, allocate_scratch_path(spark, "archive")
    ).read()


def record_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the record version history up to the day before the latest, merge in the latest day, and return it."""
    lines, headers = site.load_lines_and_headers(spark, sf_dir)
    versions = archives.get_version_table(
        spark, allocate_scratch_path(spark, "versions")
    )
    if snap_dates := collect_dates(
        lines.select("snap_date").union(headers.select("snap_date"))
    ):
        archives.build_versions(versions, lines, headers, snap_dates[-1] - ONE_DAY)
        archives.extend_versions(versions, lines, headers, snap_dates[-1])
    return versions.read()


def snapshot_restore(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store base snapshots and daily changes, then use only those to restore the database as of the day before last."""
    store = ChangeStore(spark, allocate_scratch_path(spark, "change-store"))
    store.build(*site.load_lines_and_headers(spark, sf_dir))
    return store.restore(site.DAY_BEFORE_LAST)


def receiver_folder_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild each table's distinct lines by replaying received folders up to the first missing or incomplete one."""
    layout = site.create_scratch_layout(spark)
    areas = {Kind.DELTA: layout.deltas, Kind.REMOVED: layout.removed}
    for kind, area in areas.items():
        site.export_received(spark, sf_dir, kind.value, area)
    replay = FeedReplay(spark, areas, allocate_scratch_path(spark, "replay"))
    replay.advance()
    return replay.read()


def ledger_totals_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply one day's changes to the ledger totals per account and currency, and return the totals and changes."""
    (prev, curr), run = site.load_ledger_lines(spark, sf_dir), site.LEDGER_RUN
    ledger = LedgerTotals(spark, allocate_scratch_path(spark, "ledger"))
    ledger.start(prev, run.prev_date)
    ledger.store_changes(prev, curr, run.prev_date, run.snap_date)
    ledger.apply(run.snap_date)
    return ledger.report()
