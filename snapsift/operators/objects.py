"""Parse object store event notifications for backup, dump and delta folders."""

from collections import defaultdict
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapsift import layout
from snapsift.functions.dates import SNAP_ID_PATTERN, parse_date_prefix
from snapsift.functions.evaluation import project_once
from snapsift.functions.lines import is_sidecar
from snapsift.functions.paths import template_position

BACKUP = "snapshot"
DUMP = "dump"
DELTA = "delta"
DUPLICATE = "duplicate"

# Path template for each folder kind, relative to ``{scheme}://{bucket}/``.
FOLDERS = {
    BACKUP: f"inbound/{layout.BACKUP_FOLDER}",
    DUMP: f"inbound/{layout.DUMP_FOLDER}",
    DELTA: f"outbound/{layout.DELTA_FOLDER}",
    DUPLICATE: f"drop/{layout.DUPLICATE_FOLDER}",
}


def _uri_prefilter(kinds: tuple[str, ...]) -> Column:
    """Build a cheap predicate that is pushed down to the scan and excludes most URIs of other kinds."""
    root_folders = sorted({FOLDERS[kind].partition("/")[0] for kind in kinds})
    return reduce(
        or_, (F.col("object_uri").contains(f"/{folder}/") for folder in root_folders)
    )


def _uri_template(kind: str) -> str:
    return f"{{scheme}}://{{bucket}}/{FOLDERS[kind]}/{{name}}"


def _uri_matches_kind(kind: str) -> Column:
    pattern = _uri_template(kind).format_map(
        defaultdict(lambda: "[^/]+", date=SNAP_ID_PATTERN)
    )
    return F.col("object_uri").rlike(rf"\A{pattern}\z")


def _with_location(objects: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Filter objects to the given folder ``kinds`` and add location columns parsed from the URI."""

    def get_segment(field: str) -> Column:
        positions = (
            F.when(is_kind(kind), template_position(_uri_template(kind), field))
            for kind in kinds
        )
        return F.get("_segments", F.coalesce(*positions))

    matched_kind = F.coalesce(
        *(F.when(_uri_matches_kind(kind), kind) for kind in kinds)
    )
    location = project_once(
        bucket=get_segment("bucket"),
        snap_date=parse_date_prefix(get_segment("date")),
        schema_name=get_segment("schema"),
        table_name=get_segment("table"),
        name=get_segment("name"),
    )
    return (
        objects.select(
            "*", project_once(kind=matched_kind, _segments=F.split("object_uri", "/"))
        )
        .select(*objects.columns, "kind", location)
        .where(F.col("snap_date").isNotNull())
    )


def get_put_events(events: DataFrame, *kinds: str) -> DataFrame:
    """Return 'put' events for the given folder ``kinds``, including duplicates. Supports streaming DataFrames.

    Adds ``bucket``, ``kind``, the snapshot columns and the object's ``name``. URIs that match no path template
    or contain an invalid date are dropped.
    """
    return _with_location(
        events.where((F.col("event_kind") == "put") & _uri_prefilter(kinds)), kinds
    )


def get_live_objects(events: DataFrame, *kinds: str) -> DataFrame:
    """Return each object's latest event if it is a put, filtered and enriched as in ``get_put_events``."""
    latest_event = F.max(
        F.struct("event_at", "event_id", "event_kind", "size_bytes")
    ).alias("latest")
    objects = (
        events.where(_uri_prefilter(kinds))
        .groupBy("object_uri")
        .agg(latest_event)
        .select("object_uri", "latest.*")
    )
    return _with_location(objects.where(F.col("event_kind") == "put"), kinds)


def is_kind(kind: str) -> Column:
    return F.col("kind") == kind


def is_data() -> Column:
    return ~is_sidecar("name")


def is_header() -> Column:
    return F.col("name") == layout.HEADER_FILE


def is_marker() -> Column:
    return F.col("name") == layout.MARKER_FILE


def sum_bytes_where(condition: Column) -> Column:
    """Sum ``size_bytes`` over the objects matching ``condition``. Null sizes count as 0."""
    return F.coalesce(F.sum(F.when(condition, F.col("size_bytes"))), F.lit(0))
