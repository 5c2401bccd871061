"""Deltas and change logs computed directly from tables, without backup files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsift.functions.fingerprints import digest, fingerprint
from snapsift.keys import TABLE
from snapsift.operators import changes, columns, delta, lineage
from snapsift.operators.compare import compare
from snapsift.operators.pairing import pair_changed_lines
from snapsift.queries import site
from snapsift.sources.tables import load_table


def delta_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return lines in the current ledger backup that are not in the previous one, preserving duplicates."""
    return delta.get_new_rows(*site.load_ledger_lines(spark, sf_dir))


def delta_rows_by_fingerprint(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return new ledger lines with occurrence counts, using only the fingerprints of the previous backup."""
    prev, curr = (
        df.withColumn("digest", digest("line"))
        for df in site.load_ledger_lines(spark, sf_dir)
    )
    return delta.counted_delta_by_digest(prev.drop("line"), curr)


def delta_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ledger delta's total and distinct line counts. Markers store the distinct count."""
    return delta.compute_delta_sizes(
        delta.get_delta_counts(compare(*site.load_ledger_lines(spark, sf_dir)))
    )


def row_fingerprint(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each line of the current ledger backup with its portable fingerprint."""
    _, curr = site.load_ledger_lines(spark, sf_dir)
    return curr.withColumn("fp", fingerprint("line"))


def new_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fingerprints of new ledger lines, to reconcile changes without exchanging records."""
    return delta.new_fingerprints(*site.load_ledger_lines(spark, sf_dir))


def _load_last_two_days(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    lines = load_table(spark, sf_dir, "snapshot_lines")
    snap_dates = (site.DAY_BEFORE_LAST, site.LAST_DAY)
    return [
        lines.where(F.col("snap_date") == snap_date).select(*TABLE, "line")
        for snap_date in snap_dates
    ]


def multi_table_delta(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the last day's deltas for all tables at once. A table with no previous lines is returned in full.

    The backups are shuffled once. Delta counts are then repartitioned so that a hot line is expanded by many tasks.
    """
    return delta.get_new_rows(*_load_last_two_days(spark, sf_dir))


def delta_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry-run the last nightly batch and report each table's planned action and delta size."""
    return delta.build_nightly_manifest(
        *site.load_lines_and_calendar(spark, sf_dir), site.LAST_DAY
    )


def signed_line_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the full daily change log: added lines, removed lines and lines whose count changed."""
    return changes.line_changes(*site.load_lines_and_calendar(spark, sf_dir))


def keyed_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily inserts, updates and deletes by record key, with the old and new lines."""
    return changes.record_changes(*site.load_lines_and_calendar(spark, sf_dir))


def moved_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find records that appear new only because they moved between tables from one day to the next."""
    return changes.line_moves(load_table(spark, sf_dir, "snapshot_lines"))


def header_aware_delta(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily deltas by column name, so changes to the schema or ``updated_at`` do not inflate them."""
    return columns.new_by_columns(*site.load_lines_and_headers(spark, sf_dir))


def column_change_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count updates per column to identify volatile columns."""
    return columns.column_changes(*site.load_lines_and_headers(spark, sf_dir))


def field_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the old and new value of each field changed by a daily update, for use as an audit trail or patch."""
    return columns.field_changes(*site.load_lines_and_headers(spark, sf_dir))


def changed_line_pairing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match new ledger lines to removed lines that differ in a single field."""
    return pair_changed_lines(*site.load_ledger_lines(spark, sf_dir))


def rekeyed_record_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trace records that appear new only because their ID changed back to their original ID."""
    return lineage.trace_rekeys(
        lineage.find_rekey_links(load_table(spark, sf_dir, "snapshot_lines"))
    )
