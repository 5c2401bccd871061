"""Core snapshot comparisons used by the other operators.

Snapshots are never joined to each other. Both sides are unioned and counted in a single aggregation, which
needs one shuffle and combines duplicate lines map-side, however many there are.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapsift.functions.dates import is_snap_date_in
from snapsift.functions.lines import has_key, record_key
from snapsift.keys import (
    ONE_DAY,
    RECORD,
    RUN_SCHEMA,
    SNAPSHOT,
    TABLE,
    Run,
    required_snapshots,
)
from snapsift.operators.skew import join_lookup
from snapsift.runtime.manifests import create_manifest_df

Measure = tuple[Callable[[Column], Column], Column]

BLOCK_DAYS = 7
_SLOTS = range(BLOCK_DAYS + 1)


def is_new() -> Column:
    """Return a predicate for comparison rows present only on the current side."""
    return (F.col("prev_copies") == 0) & (F.col("curr_copies") > 0)


def is_removed() -> Column:
    """Return a predicate for comparison rows present only on the previous side."""
    return (F.col("prev_copies") > 0) & (F.col("curr_copies") == 0)


def _aggregate_on_line_bytes(
    df: DataFrame, agg_func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Aggregate with ``line`` cast to binary, which Spark groups about a third faster than strings."""
    if ("line", "string") not in df.dtypes:
        return agg_func(df)
    line = F.col("line")
    return agg_func(df.withColumn("line", line.cast("binary"))).withColumn(
        "line", line.cast("string")
    )


def count_copies(df: DataFrame) -> DataFrame:
    """Return each distinct row with its number of ``copies``."""
    return _aggregate_on_line_bytes(
        df, lambda rows: rows.groupBy(rows.columns).agg(F.count("*").alias("copies"))
    )


def side_counts() -> list[Column]:
    """Return the ``prev_copies`` and ``curr_copies`` aggregate expressions for rows tagged with ``is_curr``."""
    is_curr = F.col("is_curr")
    return [
        F.count_if(~is_curr).alias("prev_copies"),
        F.count_if(is_curr).alias("curr_copies"),
    ]


def union_sides(prev: DataFrame, curr: DataFrame) -> DataFrame:
    """Union both sides, tagging each row with ``is_curr``."""
    return prev.withColumn("is_curr", F.lit(False)).unionByName(
        curr.withColumn("is_curr", F.lit(True))
    )


def _count_sides(tagged: DataFrame) -> DataFrame:
    keys = [name for name in tagged.columns if name != "is_curr"]
    return _aggregate_on_line_bytes(
        tagged, lambda rows: rows.groupBy(keys).agg(*side_counts())
    )


def compare(prev: DataFrame, curr: DataFrame) -> DataFrame:
    """Return each distinct row from either side with ``prev_copies`` and ``curr_copies``. Matching is null-safe."""
    return _count_sides(union_sides(prev, curr))


def assign_sides(df: DataFrame, runs: Collection[Run]) -> DataFrame:
    """Assign each snapshot's rows to the runs that use them, tagged with ``is_curr``.

    In the result, ``snap_date`` and ``prev_date`` identify the run, regardless of the row's side.
    """
    run_sides = [(*run, run.prev_date, False) for run in set(runs)]
    run_sides += [(*run, run.snap_date, True) for run in set(runs)]
    run_sides_df = create_manifest_df(
        df.sparkSession, run_sides, f"{RUN_SCHEMA}, row_date date, is_curr boolean"
    )
    dates = (snapshot.snap_date for snapshot in required_snapshots(runs))
    required_rows = df.where(is_snap_date_in(dates)).withColumnRenamed(
        "snap_date", "row_date"
    )
    return join_lookup(required_rows, run_sides_df, ["row_date", *TABLE]).drop(
        "row_date"
    )


def compare_runs(lines: DataFrame, runs: Collection[Run]) -> DataFrame:
    """Return the distinct lines of each run's two snapshots with ``prev_copies`` and ``curr_copies``."""
    return _count_sides(assign_sides(lines.select(*SNAPSHOT, "line"), runs))


def _assign_day_blocks(df: DataFrame) -> DataFrame:
    """Assign each row a block of days, keyed by ``_eve`` (the day before it starts), and a ``_slot`` within it.

    Rows from a block's last day are duplicated into slot 0 of the next block.
    """
    position = F.pmod(F.unix_date("snap_date"), F.lit(BLOCK_DAYS)) + 1
    slots = F.when(position == BLOCK_DAYS, F.array(position, F.lit(0))).otherwise(
        F.array(position)
    )
    return df.withColumn("_slot", F.explode(slots)).withColumn(
        "_eve", F.date_sub("snap_date", "_slot")
    )


def _unpivot_day_blocks(
    blocks: DataFrame, keys: Sequence[str], measure_names: Collection[str]
) -> DataFrame:
    """Unpivot each block's ``name_{slot}`` columns into one row per ``snap_date``."""

    def build_day_struct(n: int) -> str:
        sides = (
            f"{name}_{n - 1} AS prev_{name}, {name}_{n} AS curr_{name}"
            for name in measure_names
        )
        return f"struct(date_add(_eve, {n}) AS snap_date, {', '.join(sides)})"

    return blocks.select(
        *keys, F.inline(F.array(*(F.expr(build_day_struct(n)) for n in _SLOTS[1:])))
    )


def aggregate_adjacent_days(
    df: DataFrame, keys: Sequence[str], **measures: Measure
) -> DataFrame:
    """Aggregate each key for every ``snap_date`` and its previous calendar day, in one pass over the history.

    A measure ``name=(agg_func, value)`` produces the columns ``prev_name`` and ``curr_name``. Each key is
    pivoted into one wide row per block of days, so the shuffle is only slightly larger than the input, whereas
    a self-join would shuffle it twice. The result includes days in a block where the key is absent from both
    sides. Supports streaming DataFrames.
    """
    in_slot = [F.col("_slot") == n for n in _SLOTS]
    slot_aggs = (
        agg_func(F.when(in_slot[n], value)).alias(f"{name}_{n}")
        for name, (agg_func, value) in measures.items()
        for n in _SLOTS
    )
    return _unpivot_day_blocks(
        _assign_day_blocks(df).groupBy(*keys, "_eve").agg(*slot_aggs), keys, measures
    )


def compare_days(df: DataFrame) -> DataFrame:
    """For each ``snap_date``, return the distinct rows of that day or the previous day with both copy counts.

    All other columns form the grouping key. A day without rows is treated as empty, so every row appears
    removed on the day after a table's last snapshot. Filter by the snapshot calendar to exclude such days.
    """
    keys = [name for name in df.columns if name != "snap_date"]
    counts = _aggregate_on_line_bytes(
        df, lambda rows: aggregate_adjacent_days(rows, keys, copies=(F.count, F.lit(1)))
    )
    return counts.where(F.col("prev_copies") + F.col("curr_copies") > 0)


def compare_daily_lines(lines: DataFrame) -> DataFrame:
    """Apply ``compare_days`` to each table's lines, regardless of source file."""
    return compare_days(lines.select("line", *SNAPSHOT))


def compare_history(lines: DataFrame, runs: Collection[Run]) -> DataFrame:
    """Return the same rows as ``compare_runs``. Consecutive nightly runs share the shuffle of their common day."""
    nightly_runs = {run for run in runs if run.snap_date - run.prev_date == ONE_DAY}
    if len(required_snapshots(nightly_runs)) == 2 * len(nightly_runs):
        return compare_runs(lines, runs)
    by_day = join_lookup(
        compare_daily_lines(lines),
        create_manifest_df(lines.sparkSession, nightly_runs, RUN_SCHEMA),
        SNAPSHOT,
    )
    other_runs = set(runs) - nightly_runs
    return by_day.unionByName(compare_runs(lines, other_runs)) if other_runs else by_day


def with_record_key(lines: DataFrame) -> DataFrame:
    """Add a ``record_key`` column, dropping lines that have no key."""
    return lines.where(has_key("line")).withColumn("record_key", record_key("line"))


def compare_daily_records(lines: DataFrame) -> DataFrame:
    """Return ``prev_line`` and ``curr_line`` (null if absent) for each ``snap_date``, table and ``record_key``.

    The key is a line's first field. Duplicate keys within a snapshot are resolved by keeping the maximum line.
    A string max forces a sort aggregate, so each line is first reduced to one row with a bitmask of its days.
    """
    day_mask = F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("_slot"))).alias(
        "days"
    )
    line_masks = _aggregate_on_line_bytes(
        _assign_day_blocks(lines),
        lambda rows: rows.groupBy("line", *TABLE, "_eve").agg(day_mask),
    )
    slot_aggs = (
        F.max(F.when(F.getbit("days", F.lit(n)) == 1, F.col("line"))).alias(f"line_{n}")
        for n in _SLOTS
    )
    blocks = (
        line_masks.withColumn("record_key", record_key("line"))
        .groupBy(*RECORD, "_eve")
        .agg(*slot_aggs)
    )
    return _unpivot_day_blocks(blocks, RECORD, ["line"]).where(
        F.coalesce("prev_line", "curr_line").isNotNull()
    )
