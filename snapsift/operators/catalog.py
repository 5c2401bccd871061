"""Catalog and audit the object store from its event notifications, without listing objects."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapsift.functions.dates import snap_id
from snapsift.functions.paths import parent_folder
from snapsift.keys import SNAPSHOT, TABLE
from snapsift.operators.objects import (
    BACKUP,
    DELTA,
    DUMP,
    DUPLICATE,
    FOLDERS,
    sum_bytes_where,
    is_data,
    is_header,
    is_kind,
    is_marker,
    get_live_objects,
    get_put_events,
)
from snapsift.operators.skew import join_lookup
from snapsift.operators.timeline import previous_day_value, table_date_window


def folder_catalog(events: DataFrame) -> DataFrame:
    """Return the data file count, data size and sidecar flags for each bucket and folder of any ``kind``."""
    return (
        get_live_objects(events, *FOLDERS)
        .groupBy("bucket", "kind", *SNAPSHOT)
        .agg(
            F.count_if(is_data()).alias("n_files"),
            sum_bytes_where(is_data()).alias("n_bytes"),
            F.bool_or(is_header()).alias("has_header"),
            F.bool_or(is_marker()).alias("has_marker"),
        )
    )


def find_run_backlog(events: DataFrame) -> DataFrame:
    """Pair each stored backup with the previous day and label its run 'published', 'missing_prev' or 'due'."""
    backups = (
        get_live_objects(events, BACKUP, DELTA)
        .groupBy(*SNAPSHOT)
        .agg(
            F.bool_or(is_kind(BACKUP)).alias("stored"),
            F.bool_or(is_kind(DELTA) & is_marker()).alias("published"),
        )
        .where("stored")
    )
    prev_day = F.date_sub("snap_date", 1)
    prev_backup_date = F.lag("snap_date").over(table_date_window())
    status = (
        F.when(F.col("published"), "published")
        .when(prev_backup_date == prev_day, "due")
        .otherwise("missing_prev")
    )
    return backups.select(
        *TABLE,
        snap_id(F.col("snap_date")).alias("curr_id"),
        snap_id(prev_day).alias("prev_id"),
        snap_id(prev_backup_date).alias("latest_earlier_id"),
        status.alias("status"),
    )


def audit_publish_order(events: DataFrame) -> DataFrame:
    """Check that a consumer triggered by the marker would find each published ``folder`` complete.

    ``verdict`` is 'no_marker', 'no_header', 'marker_early' (``n_after_marker`` objects arrived later) or 'ok'.
    """
    objects = get_live_objects(events, DELTA, DUPLICATE).select(
        parent_folder(F.col("object_uri")).alias("folder"), "name", "event_at"
    )
    markers = objects.where(is_marker()).select(
        "folder", F.col("event_at").alias("marker_at")
    )
    marker_at = F.col("marker_at")
    n_after_marker = F.when(
        marker_at.isNotNull(), F.count_if(F.col("event_at") > marker_at)
    )
    verdict = (
        F.when(marker_at.isNull(), "no_marker")
        .when(~F.bool_or(is_header()), "no_header")
        .when(n_after_marker > 0, "marker_early")
        .otherwise("ok")
    )
    return (
        join_lookup(objects, markers, ["folder"], "left")
        .groupBy("folder", "marker_at")
        .agg(n_after_marker.alias("n_after_marker"), verdict.alias("verdict"))
    )


def audit_sink_parity(events: DataFrame) -> DataFrame:
    """Check that each delta and its copy have the same file names and sizes, for tables with a secondary sink.

    ``verdict`` is 'no_primary', 'no_duplicate', 'same' or 'different'.
    """
    in_primary = F.col("in_primary")
    in_duplicate = F.col("in_duplicate")
    folders = (
        get_live_objects(events, DELTA, DUPLICATE)
        .groupBy(*SNAPSHOT, "name", "size_bytes")
        .agg(
            F.bool_or(is_kind(DELTA)).alias("in_primary"),
            F.bool_or(is_kind(DUPLICATE)).alias("in_duplicate"),
        )
        .groupBy(*SNAPSHOT)
        .agg(
            F.count_if(~in_duplicate).alias("n_only_primary"),
            F.count_if(~in_primary).alias("n_only_duplicate"),
            F.bool_or(in_primary).alias("has_primary"),
            F.bool_or(in_duplicate).alias("has_duplicate"),
        )
    )
    verdict = (
        F.when(~F.col("has_primary"), "no_primary")
        .when(~F.col("has_duplicate"), "no_duplicate")
        .when(F.col("n_only_primary") + F.col("n_only_duplicate") == 0, "same")
        .otherwise("different")
    )
    return (
        folders.withColumn(
            "is_copied", F.bool_or("has_duplicate").over(Window.partitionBy(*TABLE))
        )
        .where("is_copied")
        .select(
            *SNAPSHOT, "n_only_primary", "n_only_duplicate", verdict.alias("verdict")
        )
    )


def plan_dump_retention(events: DataFrame) -> DataFrame:
    """Return each dump's size and retention ``decision``. The plan is advisory; nothing is deleted.

    The decision is 'drop' once both deltas that use the dump are published, 'rebuild' if it is incomplete
    or older than one of its backup's data files, and 'keep' otherwise.
    """
    event_at = F.col("event_at")
    snapshots = (
        get_live_objects(events, BACKUP, DUMP, DELTA)
        .groupBy(*SNAPSHOT)
        .agg(
            F.bool_or(is_kind(DUMP)).alias("has_dump"),
            sum_bytes_where(is_kind(DUMP)).alias("n_bytes"),
            F.max(F.when(is_kind(DUMP) & is_marker(), event_at)).alias("dumped_at"),
            F.max(F.when(is_kind(BACKUP) & is_data(), event_at)).alias(
                "last_upload_at"
            ),
            F.bool_or(is_kind(DELTA) & is_marker()).alias("published"),
        )
    )
    next_published_date = F.lead(F.when(F.col("published"), F.col("snap_date"))).over(
        table_date_window()
    )
    decision = (
        F.when(
            F.col("published") & (next_published_date == F.date_add("snap_date", 1)),
            "drop",
        )
        .when(
            F.col("dumped_at").isNull()
            | (F.col("last_upload_at") > F.col("dumped_at")),
            "rebuild",
        )
        .otherwise("keep")
    )
    return (
        snapshots.withColumn("decision", decision)
        .where("has_dump")
        .select(*SNAPSHOT, "n_bytes", "decision")
    )


def find_outdated_deltas(events: DataFrame) -> DataFrame:
    """Find deltas that need a rerun because their input was incomplete at ``published_at``.

    ``reason`` is the first match. 'no_earlier_backup': none of the previous day's backup had arrived, so the
    full table was published. 'late_files' and 'late_earlier_files': a data file for the current or previous
    day, respectively, arrived after that day's dump or after the delta.
    """
    event_at = F.col("event_at")
    published_at = F.col("published_at")
    snapshots = (
        get_put_events(events, BACKUP, DUMP, DELTA)
        .groupBy(*SNAPSHOT)
        .agg(
            F.min(F.when(is_kind(BACKUP), event_at)).alias("begun_at"),
            F.max(F.when(is_kind(BACKUP) & is_data(), event_at)).alias("uploaded_at"),
            F.max(F.when(is_kind(DUMP) & is_marker(), event_at)).alias("dumped_at"),
            F.max(F.when(is_kind(DELTA) & is_marker(), event_at)).alias("published_at"),
        )
    )
    reason = (
        F.when(
            F.coalesce(previous_day_value("begun_at") > published_at, F.lit(True)),
            "no_earlier_backup",
        )
        .when(F.col("uploaded_at") > F.least("dumped_at", published_at), "late_files")
        .when(
            previous_day_value("uploaded_at")
            > F.least(previous_day_value("dumped_at"), published_at),
            "late_earlier_files",
        )
    )
    return snapshots.select(*SNAPSHOT, published_at, reason.alias("reason")).dropna()
