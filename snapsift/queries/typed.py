"""Queries on typed tables, whose nested values and multi-line strings cannot be compared directly as text lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapsift.functions.dates import snap_id
from snapsift.functions.fingerprints import row_fingerprint
from snapsift.keys import Run
from snapsift.operators.compare import compare, count_copies
from snapsift.operators.delta import get_delta_counts, get_daily_new_rows
from snapsift.operators.field_types import (
    date_field,
    decimal_field,
    id_field,
    infer_column_types,
    text_field,
)
from snapsift.operators.lineage import compute_load_order
from snapsift.operators.skew import expand_copies
from snapsift.plans.runs import DeltaJob, raise_failures
from snapsift.plans.typed_tables import TypedLoad, reload, unload
from snapsift.queries import site
from snapsift.runtime.scratch import allocate_scratch_path
from snapsift.sources.backups import BackupFolders
from snapsift.sources.deltas import read_deltas
from snapsift.sources.folders import list_folders
from snapsift.sources.tables import load_table

TICKETS = ("support", "tickets")
LEDGER_COLUMNS = (
    id_field("entry_id", required=True),
    id_field("account_id"),
    decimal_field("amount", 12, 2),
    text_field("currency"),
    text_field("state"),
    date_field("booked_on"),
    text_field("memo"),
)


def typed_row_fingerprint(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint each ticket row on all columns except ``snap_date`` and count the rows sharing that fingerprint."""
    tickets = load_table(spark, sf_dir, "ticket_snapshots")
    fingerprint = row_fingerprint(
        [name for name in tickets.columns if name != "snap_date"]
    )
    # Pre-aggregate duplicates so that each fingerprint's window partition has at most one row per day.
    counts_df = count_copies(
        tickets.select("ticket_id", "snap_date", fingerprint.alias("fp"))
    )
    return expand_copies(
        counts_df.withColumn("n_equal", F.sum("copies").over(Window.partitionBy("fp")))
    )


def typed_snapshot_delta(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ticket rows with no identical row in the previous day's snapshot."""
    return get_daily_new_rows(load_table(spark, sf_dir, "ticket_snapshots"))


def typed_table_unload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unload the tickets into daily text backups, one losslessly serialized line per row, and return the lines."""
    area = site.create_scratch_layout(spark).backups
    snapshots = unload(load_table(spark, sf_dir, "ticket_snapshots"), area, *TICKETS)
    return (
        BackupFolders(spark, area)
        .lines(snapshots)
        .select(snap_id(F.col("snap_date")).alias("snap_id"), "line")
    )


def typed_delta_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Unload the tickets to text, publish the daily deltas, and reload them as typed rows as a consumer would."""
    tickets = load_table(spark, sf_dir, "ticket_snapshots")
    layout = site.create_scratch_layout(spark)
    runs = [
        Run.nightly(snapshot) for snapshot in unload(tickets, layout.backups, *TICKETS)
    ]
    raise_failures(
        DeltaJob(
            BackupFolders(spark, layout.backups), layout, keep_dumps=False
        ).publish(runs)
    )
    return reload(
        read_deltas(spark, layout.deltas, list_folders(spark, layout.deltas)),
        tickets.schema,
    )


def delta_typed_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the ledger's delta into a typed table and a quarantine table, and return the rows of both."""
    ledger = TypedLoad(
        spark, allocate_scratch_path(spark, "typed-ledger"), LEDGER_COLUMNS
    )
    ledger.load(
        get_delta_counts(compare(*site.load_ledger_lines(spark, sf_dir))),
        site.LEDGER_RUN.curr,
    )
    return ledger.read([site.LEDGER_RUN.curr])


def delta_load_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the last day's changed tickets and all their ancestors, ordered so that parents load first."""
    return compute_load_order(
        load_table(spark, sf_dir, "ticket_snapshots"),
        site.LAST_DAY,
        "ticket_id",
        "parent_id",
    )


def column_type_inference(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each column's type from its values so that consumers can create typed tables."""
    return infer_column_types(*site.load_lines_and_headers(spark, sf_dir))
