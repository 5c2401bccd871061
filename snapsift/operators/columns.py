"""Column-level comparisons that use the header to parse lines into named fields.

A line is well-formed if its field count matches its own snapshot's header.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapsift.functions.evaluation import project_once
from snapsift.functions.fingerprints import line_shuffle_key
from snapsift.functions.lines import DELIMITER, field_count, fields, record_key
from snapsift.keys import SNAPSHOT, TABLE, Run
from snapsift.operators.compare import (
    compare_daily_lines,
    compare_daily_records,
    compare_runs,
    is_new,
)
from snapsift.operators.skew import expand_copies, join_lookup
from snapsift.operators.timeline import table_date_window
from snapsift.runtime.manifests import collect_runs

VOLATILE_COLUMNS = ("updated_at",)


def header_names(headers: DataFrame) -> DataFrame:
    """Return the column ``names`` of each snapshot that has a header."""
    return headers.select(*SNAPSHOT, fields("header_line").alias("names"))


def well_formed_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the well-formed lines with their column ``names``."""
    joined = join_lookup(
        lines.select(*SNAPSHOT, "line"), header_names(headers), SNAPSHOT
    )
    return joined.where(field_count("line") == F.size("names"))


def successive_headers(headers: DataFrame) -> DataFrame:
    """Pair each header's ``names`` with the ``prev_names`` and ``prev_date`` of the table's previous header."""
    return (
        header_names(headers)
        .withColumns(
            {
                "prev_names": _previous_value("names"),
                "prev_date": _previous_value("snap_date"),
            }
        )
        .where(F.col("prev_date").isNotNull())
    )


def _previous_value(column: str) -> Column:
    return F.lag(column).over(table_date_window())


def _shared_columns(
    headers: DataFrame, ignored_columns: tuple[str, ...] = ()
) -> DataFrame:
    """Return the ``shared`` column names of headers on consecutive days, with their positions in each header."""
    header_pairs = successive_headers(headers).where(
        F.col("prev_date") == F.date_sub("snap_date", 1)
    )
    shared_names = F.filter(
        F.array_intersect("names", "prev_names"),
        lambda name: ~name.isin(*ignored_columns),
    )

    def get_positions(names_col: str) -> Column:
        return F.transform(
            "shared", lambda name: F.array_position(names_col, name).cast("int")
        )

    return header_pairs.withColumn("shared", shared_names).select(
        *SNAPSHOT,
        "shared",
        get_positions("prev_names").alias("prev_positions"),
        get_positions("names").alias("curr_positions"),
        F.size("prev_names").alias("prev_width"),
        F.size("names").alias("curr_width"),
        (F.col("names") == F.col("prev_names")).alias("same_layout"),
    )


def _select_positions(values_col: str, positions_col: str) -> Column:
    return F.transform(
        positions_col, lambda position: F.try_element_at(values_col, position)
    )


def new_by_columns(
    lines: DataFrame,
    headers: DataFrame,
    ignored_columns: tuple[str, ...] = VOLATILE_COLUMNS,
) -> DataFrame:
    """Compute the daily delta on the columns common to both days' headers, excluding ``ignored_columns``.

    Adding, dropping or reordering a column therefore republishes nothing. Malformed lines cannot be parsed
    into columns and are compared as whole lines. Days missing either header produce no rows.

    Whole lines are compared first, which rules out unchanged lines under an unchanged header. The previous
    day's lines are only parsed if the table has an ignored column or a layout change.
    """
    layouts = _shared_columns(headers, ignored_columns)
    same_layout = F.col("same_layout")
    is_candidate = is_new() | (
        ~same_layout
        & (F.col("curr_copies") > 0)
        & (field_count("line") == F.col("curr_width"))
    )
    curr = _with_match_key(
        join_lookup(compare_daily_lines(lines), layouts, SNAPSHOT).where(is_candidate),
        "curr",
    )

    layouts_to_parse = layouts.where(
        ~same_layout | (F.size("shared") < F.col("curr_width"))
    )
    prev_day_lines = lines.select(
        F.date_add("snap_date", 1).alias("snap_date"), *TABLE, "line"
    )
    prev = _with_match_key(
        join_lookup(prev_day_lines, layouts_to_parse, SNAPSHOT), "prev"
    )

    join_keys = ["match_key", *SNAPSHOT]
    unmatched = join_lookup(
        curr, prev.select(join_keys).distinct(), join_keys, "left_anti"
    )
    return expand_copies(
        unmatched.select(*SNAPSHOT, "line", F.col("curr_copies").alias("copies"))
    )


def _with_match_key(df: DataFrame, side: str) -> DataFrame:
    """Add a ``match_key`` for the compared fields. A newline prefix stops malformed lines from matching parsed ones."""
    joined_fields = F.array_join(
        _select_positions("values", f"{side}_positions"), DELIMITER
    )
    text = F.when(F.size("values") == F.col(f"{side}_width"), joined_fields).otherwise(
        F.concat(F.lit("\n"), "line")
    )
    return (
        df.withColumn("values", fields("line"))
        .withColumn("compared", text)
        .select(
            *df.columns, project_once(match_key=line_shuffle_key(F.col("compared")))
        )
    )


def _match_consecutive_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return ``prev_line`` and ``curr_line`` for each record that is well-formed on two consecutive days."""
    return compare_daily_records(
        well_formed_lines(lines, headers).where(record_key("line") != "")
    ).dropna()


def _is_unchanged() -> Column:
    return (F.col("prev_line") == F.col("curr_line")) & (
        F.col("prev_positions") == F.col("curr_positions")
    )


def field_changes(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return ``record_key``, ``column_name``, ``old_value`` and ``new_value`` for each updated field.

    Fields are matched by the names common to both days' headers, so a layout change alone produces no rows.
    """
    field_pairs = F.arrays_zip(
        "shared",
        _select_positions("prev_values", "prev_positions"),
        _select_positions("curr_values", "curr_positions"),
    )
    return (
        join_lookup(
            _match_consecutive_records(lines, headers),
            _shared_columns(headers),
            SNAPSHOT,
        )
        .where(~_is_unchanged())
        .withColumns(
            {f"{side}_values": fields(f"{side}_line") for side in ("prev", "curr")}
        )
        .select(
            *SNAPSHOT,
            "record_key",
            F.inline(field_pairs).alias("column_name", "old_value", "new_value"),
        )
        .where(F.col("old_value") != F.col("new_value"))
    )


def column_changes(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Count changes per table and column across all records present on two consecutive days.

    ``n_sole_change`` counts updates in which only this column changed. Records are pre-aggregated by their
    set of changed columns, so few rows remain to be exploded by column.
    """
    records = _match_consecutive_records(lines, headers)
    layouts = _shared_columns(headers)
    is_unchanged = _is_unchanged()
    change_mask = F.zip_with(
        _select_positions("prev_values", "prev_positions"),
        _select_positions("curr_values", "curr_positions"),
        lambda a, b: a != b,
    )
    mask_counts = (
        join_lookup(records, layouts, SNAPSHOT)
        .withColumns(
            {
                f"{side}_values": F.when(~is_unchanged, fields(f"{side}_line"))
                for side in ("prev", "curr")
            }
        )
        .groupBy(*SNAPSHOT, F.when(~is_unchanged, change_mask).alias("differs"))
        .agg(F.count("*").alias("n_records"))
    )
    column_changed = F.get("differs", F.col("index"))
    has_single_change = F.size(F.array_remove("differs", False)) == 1
    return (
        join_lookup(mask_counts, layouts.select(*SNAPSHOT, "shared"), SNAPSHOT)
        .select("*", F.posexplode("shared").alias("index", "column_name"))
        .groupBy(*TABLE, "column_name")
        .agg(
            F.sum("n_records").alias("n_compared"),
            F.sum(F.when(column_changed, F.col("n_records")).otherwise(0)).alias(
                "n_changed"
            ),
            F.sum(
                F.when(
                    column_changed & has_single_change, F.col("n_records")
                ).otherwise(0)
            ).alias("n_sole_change"),
        )
    )


def layout_changes(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Report schema changes between a table's successive headers and how many lines appear new on each such day.

    Only the snapshots on either side of a change are compared.
    """
    changes = successive_headers(headers).where(F.col("names") != F.col("prev_names"))
    row_counts = (
        compare_runs(lines, collect_runs(changes))
        .groupBy(*Run._fields)
        .agg(
            F.sum("curr_copies").alias("n_rows"),
            F.sum(F.when(is_new(), F.col("curr_copies"))).alias("n_new_rows"),
        )
    )
    schema_diffs = changes.select(
        *Run._fields,
        F.array_join(F.array_except("names", "prev_names"), DELIMITER).alias("added"),
        F.array_join(F.array_except("prev_names", "names"), DELIMITER).alias("dropped"),
        (
            F.array_intersect("names", "prev_names")
            != F.array_intersect("prev_names", "names")
        ).alias("reordered"),
    )
    return schema_diffs.join(row_counts, list(Run._fields), "left").fillna(
        0, ["n_rows", "n_new_rows"]
    )
