"""Sync the mirror (a downstream replica of the database) with the backups and measure its drift.

Records are keyed by table and ``record_key``. Duplicate keys on either side resolve to the maximum line.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapsift.functions.fingerprints import line_shuffle_key
from snapsift.keys import RECORD, SNAPSHOT, TABLE
from snapsift.operators.compare import (
    compare_days,
    is_new,
    union_sides,
    with_record_key,
)
from snapsift.operators.skew import join_lookup
from snapsift.operators.timeline import table_date_window

RECORDS_SCHEMA = "schema_name string, table_name string, record_key string, line string"


def deduplicate_by_key(lines: DataFrame) -> DataFrame:
    """Deduplicate lines by table and record key, returning rows in ``RECORDS_SCHEMA``."""
    records = with_record_key(lines).groupBy(*RECORD).agg(F.max("line").alias("line"))
    return records.select(*TABLE, "record_key", "line")


def get_latest_per_key(
    records: DataFrame, date_column: str, *count_columns: str
) -> DataFrame:
    """Return each record's latest line by ``date_column``, along with the sums of ``count_columns``.

    Null dates sort as oldest. The merge is commutative and associative,
    so a late-arriving row never overwrites a newer one.
    """
    latest = F.max(F.struct(date_column, "line")).alias("newest")
    return (
        records.groupBy(*RECORD)
        .agg(latest, *(F.sum(name).alias(name) for name in count_columns))
        .select(
            *TABLE, "record_key", "newest.line", *count_columns, f"newest.{date_column}"
        )
    )


def compute_merge_outcomes(
    mirror: DataFrame, backup: DataFrame, backed_up_tables: DataFrame
) -> DataFrame:
    """Compute each record's ``outcome`` and resulting ``line`` when a full backup is merged into the mirror.

    The outcome is 'insert', 'update', 'delete' or 'keep'. Deletes apply only to ``backed_up_tables``, so a
    missing backup never empties a table.
    """
    is_curr = F.col("is_curr")
    combined = with_record_key(
        union_sides(mirror.select(*TABLE, "line"), backup.select(*TABLE, "line"))
    )
    records = combined.groupBy(*RECORD).agg(
        F.max(F.when(~is_curr, F.col("line"))).alias("held"),
        F.max(F.when(is_curr, F.col("line"))).alias("wanted"),
    )
    covered_tables = (
        backed_up_tables.select(*TABLE).distinct().withColumn("covered", F.lit(True))
    )
    old_line = F.col("held")
    new_line = F.when(F.col("covered"), F.col("wanted")).otherwise(F.col("held"))
    outcome = (
        F.when(old_line.isNull(), "insert")
        .when(new_line.isNull(), "delete")
        .when(old_line != new_line, "update")
        .otherwise("keep")
    )
    return join_lookup(records, covered_tables, TABLE, "left").select(
        *TABLE, "record_key", outcome.alias("outcome"), new_line.alias("line")
    )


def compute_append_drift(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute per-snapshot drift between the source table and an append-only replica built from daily deltas.

    The replica has ``n_held`` rows, of which ``n_surplus`` are extra, and is missing ``n_lacking`` rows. These
    totals only change when a line's count does, so they are computed as running sums over the changes instead
    of rebuilding the replica for each day.
    """
    line_keys = lines.select(
        line_shuffle_key(F.col("line")).alias("identity"), *SNAPSHOT
    )
    prev = F.col("prev_copies")
    curr = F.col("curr_copies")
    zero = F.lit(0)
    n_appended = F.when(is_new(), curr).otherwise(0)
    n_replica = F.sum(n_appended).over(
        Window.partitionBy("identity", *TABLE).orderBy("snap_date")
    )
    prev_missing = F.greatest(prev - (n_replica - n_appended), zero)
    curr_missing = F.greatest(curr - n_replica, zero)
    increments = {
        "n_rows": curr - prev,
        "n_held": n_appended,
        "n_lacking": curr_missing - prev_missing,
    }

    line_increments = (
        compare_days(line_keys)
        .where(prev != curr)
        .withColumns(increments)
        .select(*SNAPSHOT, *increments)
    )
    snapshots = calendar.select(*SNAPSHOT, F.lit(True).alias("is_snapshot"))
    return (
        line_increments.unionByName(snapshots, allowMissingColumns=True)
        .groupBy(*SNAPSHOT)
        .agg(
            F.max("is_snapshot").alias("is_snapshot"),
            *(F.sum(name).alias(name) for name in increments),
        )
        .withColumns(
            {
                name: F.coalesce(F.sum(name).over(table_date_window()), zero)
                for name in increments
            }
        )
        .where("is_snapshot")
        .withColumn("n_surplus", F.col("n_held") + F.col("n_lacking") - F.col("n_rows"))
        .select(*SNAPSHOT, "n_rows", "n_held", "n_surplus", "n_lacking")
    )
