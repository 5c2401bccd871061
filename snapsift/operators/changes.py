"""Change logs for what the delta omits: removals, duplicate count changes, keyed updates and cross-table moves."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapsift.functions.lines import DELIMITER, has_key
from snapsift.keys import SNAPSHOT, TABLE
from snapsift.operators.compare import (
    compare_daily_lines,
    compare_daily_records,
    is_new,
    is_removed,
)
from snapsift.operators.skew import join_lookup
from snapsift.operators.timeline import filter_consecutive_days
from snapsift.runtime.scratch import materialize


def line_changes(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return lines whose copy count changed since the previous day, as 'added', 'removed' or 'recounted'.

    Applying these changes to the previous snapshot reproduces the current one exactly.
    """
    changed = compare_daily_lines(lines).where(
        F.col("prev_copies") != F.col("curr_copies")
    )
    change_kind = (
        F.when(is_new(), "added").when(is_removed(), "removed").otherwise("recounted")
    )
    return filter_consecutive_days(changed, calendar).select(
        *SNAPSHOT,
        "line",
        change_kind.alias("change_kind"),
        "prev_copies",
        "curr_copies"
    )


def changed_records(lines: DataFrame) -> DataFrame:
    """Return each ``record_key`` whose ``curr_line`` differs from the previous calendar day's ``prev_line``."""
    records = compare_daily_records(lines.where(has_key("line")))
    return records.where(~F.col("prev_line").eqNullSafe(F.col("curr_line")))


def record_changes(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build a CDC feed of 'insert', 'update' and 'delete' by ``record_key``, with ``old_line`` and ``new_line``."""
    old, new = F.col("prev_line"), F.col("curr_line")
    change_kind = (
        F.when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    return filter_consecutive_days(changed_records(lines), calendar).select(
        *SNAPSHOT,
        "record_key",
        change_kind.alias("change_kind"),
        old.alias("old_line"),
        new.alias("new_line")
    )


def line_moves(lines: DataFrame) -> DataFrame:
    """Find records removed from one table and added to another on the same date, e.g. by archiving or a rename.

    Fragments without a delimiter are skipped. Removals and additions are deduplicated per table and date
    before the join, so it produces only the pairs that appear in the result.
    """
    comparison = compare_daily_lines(lines.where(F.col("line").contains(DELIMITER)))
    changes = materialize(comparison.where(is_new() | is_removed()), "line-changes")
    join_keys = ("snap_date", "line")
    removed = (
        changes.where(is_removed())
        .select(*join_keys, *TABLE)
        .toDF(*join_keys, "from_schema", "from_table")
    )
    added = (
        changes.where(is_new())
        .select(*join_keys, *TABLE)
        .toDF(*join_keys, "to_schema", "to_table")
    )
    return join_lookup(removed, added, join_keys)


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing ``day``."""
    return F.date_sub(day, F.weekday(day))


def weekly_deltas(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Roll up daily deltas into one row per table, week and line.

    ``first_date`` is when the line was first published and ``n_deltas`` is how many deltas contain it.
    ``final_copies`` is its count in the week's last snapshot, or 0 if it had been removed by then.
    """
    week = week_start(F.col("snap_date"))
    day_flags = calendar.select(
        *SNAPSHOT,
        "consecutive",
        (~week.eqNullSafe(week_start(F.col("next_date")))).alias("closes_week")
    )
    is_published = is_new() & F.col("consecutive")
    is_last_in_week = F.col("closes_week")
    return (
        join_lookup(
            compare_daily_lines(lines).where(F.col("curr_copies") > 0),
            day_flags,
            SNAPSHOT,
        )
        .where(is_published | is_last_in_week)
        .groupBy(*TABLE, week.alias("week_start"), "line")
        .agg(
            F.min(F.when(is_published, F.col("snap_date"))).alias("first_date"),
            F.count_if(is_published).alias("n_deltas"),
            F.sum(F.when(is_last_in_week, F.col("curr_copies")).otherwise(0)).alias(
                "final_copies"
            ),
        )
        .where(F.col("n_deltas") > 0)
    )
