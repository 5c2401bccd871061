"""Referential integrity checks. The source database does not enforce foreign keys, but downstream loads may."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsift.functions.lines import DELIMITER, field_count
from snapsift.keys import SNAPSHOT, TABLE
from snapsift.operators.columns import header_names
from snapsift.operators.compare import compare_daily_lines, with_record_key
from snapsift.operators.delta import get_delta_counts
from snapsift.operators.skew import join_lookup


def find_orphaned_new_rows(
    lines: DataFrame, headers: DataFrame, fk_column: str, parent_table: tuple[str, str]
) -> DataFrame:
    """Find ``fk_column`` values in each day's new lines with no matching key in ``parent_table`` that day.

    Checks every other table whose header contains the column. ``n_rows`` counts the new lines with the
    value, and ``next_seen`` is the first later date on which it appears in the parent table, if any.
    """
    is_parent = (F.col("schema_name") == parent_table[0]) & (
        F.col("table_name") == parent_table[1]
    )
    child_snapshots = (
        header_names(headers)
        .where(~is_parent & F.array_contains("names", fk_column))
        .select(
            *SNAPSHOT,
            F.size("names").alias("width"),
            F.array_position("names", fk_column).alias("position")
        )
    )
    child_lines = join_lookup(
        lines, child_snapshots.select(*TABLE).distinct(), TABLE, "left_semi"
    )
    fk_value = F.split_part("line", F.lit(DELIMITER), F.col("position").cast("int"))
    fk_counts = (
        join_lookup(
            get_delta_counts(compare_daily_lines(child_lines)),
            child_snapshots,
            SNAPSHOT,
        )
        .where((field_count("line") == F.col("width")) & (fk_value != ""))
        .groupBy(*SNAPSHOT, fk_value.alias("record_key"))
        .agg(F.sum("copies").alias("n_rows"))
    )
    parent_key_dates = (
        with_record_key(lines.where(is_parent))
        .select("record_key", "snap_date")
        .distinct()
    )
    orphans = join_lookup(
        fk_counts, parent_key_dates, ["record_key", "snap_date"], "left_anti"
    )
    dates_by_key = parent_key_dates.groupBy("record_key").agg(
        F.collect_list("snap_date").alias("seen")
    )
    next_seen = F.array_min(
        F.filter("seen", lambda seen_date: seen_date > F.col("snap_date"))
    )
    return join_lookup(orphans, dates_by_key, ["record_key"], "left").select(
        *SNAPSHOT,
        F.col("record_key").alias(fk_column),
        "n_rows",
        next_seen.alias("next_seen")
    )
