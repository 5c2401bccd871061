"""Audit reports on the backups and their object store."""

from pyspark.sql import DataFrame, SparkSession

from snapsift.operators import catalog, quality
from snapsift.operators.columns import layout_changes
from snapsift.operators.integrity import find_orphaned_new_rows
from snapsift.queries import site
from snapsift.sources.tables import load_table

# Reference SQL for snapshot_checksums, returning the sorted lines instead of their checksum.
SNAPSHOT_CONTENTS_SQL = """
WITH snapshots AS (
    SELECT snap_date, schema_name, table_name FROM snapshot_lines
    UNION SELECT snap_date, schema_name, table_name FROM snapshot_headers
),
contents AS (
    SELECT snap_date, schema_name, table_name, count(line) AS n_rows,
           coalesce(list(line ORDER BY line) FILTER (line IS NOT NULL), []) AS lines
    FROM snapshots LEFT JOIN snapshot_lines USING (snap_date, schema_name, table_name)
    GROUP BY snap_date, schema_name, table_name
)
SELECT snap_date, schema_name, table_name, c.n_rows, c.lines,
       c.n_rows = p.n_rows AS same_count, c.lines = p.lines AS unchanged
FROM contents c LEFT JOIN (SELECT * REPLACE (snap_date + 1 AS snap_date) FROM contents) p
    USING (snap_date, schema_name, table_name)
"""


def snapshot_churn(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each table's daily additions and removals, and its delta size relative to the full backup."""
    return quality.compute_churn(*site.load_lines_and_calendar(spark, sf_dir))


def snapshot_checksums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a content checksum per backup. Unlike a row count, it shows a table is unchanged and can be skipped."""
    return quality.compute_checksums(*site.load_lines_and_headers(spark, sf_dir))


def snapshot_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each backup's header, field counts and size, and check for duplicates and key conflicts."""
    return quality.validate_snapshots(*site.load_lines_and_headers(spark, sf_dir))


def most_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each backup's ten most duplicated lines, to detect placeholders and duplicate uploads."""
    return quality.get_top_duplicate_lines(load_table(spark, sf_dir, "snapshot_lines"))


def resent_backup_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find backup files that can be removed because they duplicate the lines of an earlier file."""
    return quality.find_resent_files(load_table(spark, sf_dir, "snapshot_lines"))


def header_change_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report schema changes and how much of the table ended up in the delta after each one."""
    return layout_changes(*site.load_lines_and_headers(spark, sf_dir))


def delta_orphan_references(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find accounts referenced by new records but missing from the same day's accounts backup."""
    return find_orphaned_new_rows(
        *site.load_lines_and_headers(spark, sf_dir), "account_id", ("core", "accounts")
    )


def snapshot_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List all backup, dump and delta folders in the object store."""
    return catalog.folder_catalog(load_table(spark, sf_dir, "store_events"))


def snapshot_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pair each stored backup with the previous day's to show gaps and pending runs."""
    return catalog.find_run_backlog(load_table(spark, sf_dir, "store_events"))


def publish_order_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each published folder has a header and a marker, and that the marker was written last."""
    return catalog.audit_publish_order(load_table(spark, sf_dir, "store_events"))


def sink_parity_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that each delta has the same files in the primary and secondary sinks."""
    return catalog.audit_sink_parity(load_table(spark, sf_dir, "store_events"))


def dump_retention_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which dumps can be deleted, which must be rebuilt, and how much storage each uses."""
    return catalog.plan_dump_retention(load_table(spark, sf_dir, "store_events"))


def outdated_deltas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find deltas that need a rerun because they were published before both backups were complete."""
    return catalog.find_outdated_deltas(load_table(spark, sf_dir, "store_events"))
