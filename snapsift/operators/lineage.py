"""Trace record lineage through key changes and parent-child relationships within a table."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapsift.functions.fingerprints import line_shuffle_key, row_fingerprint
from snapsift.functions.lines import strip_key
from snapsift.keys import ONE_DAY, SNAPSHOT, TABLE
from snapsift.operators.chains import resolve_chain_roots
from snapsift.operators.changes import changed_records
from snapsift.operators.compare import compare, is_new
from snapsift.operators.skew import join_lookup


def find_rekey_links(lines: DataFrame) -> DataFrame:
    """Link a deleted ``old_key`` to an inserted ``new_key`` with identical non-key fields, per table and day.

    Matches are dropped as ambiguous when multiple deleted or multiple inserted keys share the same fields.
    """
    is_deleted = F.col("curr_line").isNull()
    is_inserted = F.col("prev_line").isNull()
    payload_key = line_shuffle_key(strip_key(F.coalesce("prev_line", "curr_line")))
    return (
        changed_records(lines)
        .where(is_deleted | is_inserted)
        .groupBy(payload_key.alias("rest"), *SNAPSHOT)
        .agg(
            F.max(F.when(is_inserted, F.col("record_key"))).alias("new_key"),
            F.max(F.when(is_deleted, F.col("record_key"))).alias("old_key"),
            ((F.count_if(is_inserted) == 1) & (F.count_if(is_deleted) == 1)).alias(
                "unambiguous"
            ),
        )
        .where("unambiguous")
        .select(*SNAPSHOT, "new_key", "old_key")
    )


def trace_rekeys(links: DataFrame) -> DataFrame:
    """Add the record's original key (``root_key``) and cumulative key change count (``n_links``) to each link.

    Keys can be reused, so a link's parent is the latest earlier link whose new key matches its old key. A key
    appears at most once a day in each role, which bounds the size of the window partition.
    """
    link = F.struct(*SNAPSHOT, "new_key", "old_key")
    endpoints = F.array(
        F.struct(F.col("new_key").alias("key"), F.lit(True).alias("produces")),
        F.struct(F.col("old_key").alias("key"), F.lit(False).alias("produces")),
    )
    prior_window = (
        Window.partitionBy("key", *TABLE)
        .orderBy("snap_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    nodes = (
        links.select(*SNAPSHOT, link.alias("node"), F.inline(endpoints))
        .withColumn(
            "parent",
            F.last(F.when(F.col("produces"), F.col("node")), ignorenulls=True).over(
                prior_window
            ),
        )
        .where("NOT produces")
        .select("node", "parent")
    )
    return resolve_chain_roots(nodes).select(
        "node.*",
        F.col("root.old_key").alias("root_key"),
        (F.col("depth") + 1).cast("int").alias("n_links"),
    )


def compute_load_order(
    history: DataFrame, day: date, id_column: str, parent_column: str
) -> DataFrame:
    """Compute a topological load order for the IDs in a typed table's delta for ``day`` and all their ancestors.

    Ascending ``load_level`` puts parents before children. Both it and ``root_id`` are null if the parent chain
    has a cycle. An ID with multiple rows uses its smallest parent ID; a nonexistent parent is treated as null.
    """
    value_columns = [name for name in history.columns if name != "snap_date"]
    projection = [
        F.col(id_column).alias("node"),
        F.col(parent_column).alias("parent"),
        F.unhex(row_fingerprint(value_columns)).alias("digest"),
    ]
    prev, curr = (
        history.where(F.col("snap_date") == snap_date).select(projection)
        for snap_date in (day - ONE_DAY, day)
    )
    records = (
        compare(prev, curr)
        .where(F.col("curr_copies") > 0)
        .groupBy("node")
        .agg(F.min("parent").alias("parent"), F.bool_or(is_new()).alias("in_delta"))
    )
    existing_ids = curr.select(
        F.col("node").alias("parent"), F.lit(True).alias("parent_exists")
    ).distinct()
    nodes = join_lookup(records, existing_ids, ["parent"], "left").select(
        "node",
        F.when(F.col("parent_exists"), F.col("parent")).alias("parent"),
        "in_delta",
        F.col("in_delta").alias("marked"),
    )
    return (
        resolve_chain_roots(nodes)
        .where("marked")
        .select(
            F.col("node").alias(id_column),
            "in_delta",
            F.col("root").alias("root_id"),
            F.col("depth").cast("int").alias("load_level"),
        )
    )
