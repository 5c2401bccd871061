"""Publish and read deltas: gzip text, the backup's header, and a final commit marker with the distinct line count."""

from collections.abc import Collection, Mapping, Sequence
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsift.keys import SNAPSHOT_SCHEMA, Snapshot, group_by_key
from snapsift.layout import HEADER_FILE, MARKER_FILE, Area
from snapsift.runtime.manifests import create_manifest_df
from snapsift.runtime.scratch import interim_table
from snapsift.runtime.storage import map_concurrently
from snapsift.sources import folders
from snapsift.sources.backups import header_line
from snapsift.sources.file_sizing import (
    DataVolume,
    partition_lines_for_write,
    measure_volumes,
)
from snapsift.sources.formats import GZIP_TEXT


class DeltaSize(NamedTuple):
    """Total and distinct line counts of a delta."""

    n_new_rows: int
    n_new_keys: int


def encode_count_marker(count: int) -> bytes:
    return f"{count}\n".encode()


class Delivery(NamedTuple):
    """Data to publish to all ``sinks``: the ``copies`` per ``line`` and the header of each snapshot in ``volumes``."""

    counted: DataFrame
    sinks: Sequence[Area]
    volumes: Mapping[Snapshot, DataVolume]
    headers: Mapping[Snapshot, bytes]


class _StagedSink(NamedTuple):
    """A delivery staged for one sink. It reuses the file names in ``first``, the first sink's staging area."""

    delivery: Delivery
    staging: folders.Staging
    first: folders.Staging
    due: Collection[Snapshot]


def _stage_delivery(
    delivery: Delivery, resume: bool, exit_stack: ExitStack
) -> list[_StagedSink]:
    spark = delivery.counted.sparkSession
    volumes = delivery.volumes
    lines = partition_lines_for_write(
        delivery.counted, volumes, repeatable=len(delivery.sinks) > 1
    )
    staged = []
    for sink in delivery.sinks:
        if pending := set(
            folders.unsealed(spark, sink, volumes) if resume else volumes
        ):
            staging = exit_stack.enter_context(folders.Staging(spark, sink))
            staged.append(
                _StagedSink(
                    delivery, staging, staged[0].staging if staged else staging, pending
                )
            )
    map_concurrently(lambda sink: sink.staging.fill(lines, volumes, GZIP_TEXT), staged)
    return staged


def _commit_snapshot(snapshot: Snapshot, staged: Sequence[_StagedSink]) -> None:
    """Move a snapshot's data and headers into all sinks before writing any marker. Roll back all sinks on failure."""
    promoted = []
    try:
        for delivery, staging, first_staging, _ in reversed(staged):
            if staging is not first_staging:
                staging.name_files_like(first_staging, snapshot)
            if snapshot in delivery.headers:
                staging.write(
                    f"{staging.folder(snapshot)}/{HEADER_FILE}",
                    delivery.headers[snapshot],
                )
            staging.place(snapshot)
            promoted.append(staging)
        for delivery, staging, _, _ in staged:
            marker = encode_count_marker(delivery.volumes[snapshot].n_entries)
            staging.create_whole(staging.area.file(snapshot, MARKER_FILE), marker)
    except Exception:
        for staging in reversed(promoted):
            staging.take_back(snapshot)
        raise


def deliver(
    deliveries: Sequence[Delivery], resume: bool = False, chained: bool = False
) -> dict[Snapshot, Exception]:
    """Overwrite and commit each snapshot's folders in all sinks or none, and return the errors of failed snapshots.

    A table's markers are written in date order. With ``chained``, a failure also blocks that table's later dates.
    With ``resume``, folders that already have a marker are skipped.
    """
    errors: dict[Snapshot, Exception] = {}

    def commit_table(table_snapshots: list[Snapshot]) -> None:
        for i, snapshot in enumerate(table_snapshots):
            try:
                _commit_snapshot(
                    snapshot, [sink for sink in staged if snapshot in sink.due]
                )
            except Exception as error:
                errors.update(
                    dict.fromkeys(table_snapshots[i:] if chained else [snapshot], error)
                )
                if chained:
                    return

    with ExitStack() as exit_stack:
        staged = [
            sink
            for delivery in deliveries
            for sink in _stage_delivery(delivery, resume, exit_stack)
        ]
        snapshots = sorted(
            {snapshot for delivery in deliveries for snapshot in delivery.volumes}
        )
        map_concurrently(
            commit_table,
            group_by_key(snapshots, lambda snapshot: snapshot.table).values(),
        )
    return errors


def deliver_or_raise(delivery: Delivery) -> None:
    """Attempt to publish every snapshot, then raise the error of the earliest one that failed, if any."""
    if errors := deliver([delivery]):
        raise errors[min(errors)]


def publish_deltas(
    counted: DataFrame,
    area: Area,
    snapshots: Collection[Snapshot],
    headers: Mapping[Snapshot, bytes] | None = None,
    duplicates: Sequence[Area] = (),
) -> dict[Snapshot, DeltaSize]:
    """Publish the deltas of ``snapshots`` and return their line counts.

    A snapshot with no new lines is published empty, with a marker count of 0.
    ``duplicates`` are additional sinks that receive the same files as ``area``.
    """
    with interim_table(counted, "deltas") as materialized_df:
        volumes = measure_volumes(materialized_df, Snapshot, snapshots)
        deliver_or_raise(
            Delivery(materialized_df, [area, *duplicates], volumes, headers or {})
        )
    return {
        snapshot: DeltaSize(volume.n_rows, volume.n_entries)
        for snapshot, volume in volumes.items()
    }


def read_deltas(
    spark: SparkSession, area: Area, snapshots: Collection[Snapshot]
) -> DataFrame:
    """Read published deltas into a DataFrame with the snapshot columns and ``line``."""
    return folders.read_folders(spark, area, snapshots, GZIP_TEXT)


def read_published(
    spark: SparkSession, area: Area, snapshots: Collection[Snapshot]
) -> DataFrame:
    """Read every line in the published folders, tagged with its ``kind``: data, header or marker."""
    sidecar_lines = [
        (*snapshot, line.decode(), kind)
        for kind, file_name in (("header", HEADER_FILE), ("marker", MARKER_FILE))
        for snapshot, content in folders.read_sidecars(
            spark, area, snapshots, file_name
        ).items()
        for line in content.splitlines()
    ]
    sidecars = create_manifest_df(
        spark, sidecar_lines, f"{SNAPSHOT_SCHEMA}, line string, kind string"
    )
    return (
        read_deltas(spark, area, snapshots)
        .withColumn("kind", F.lit("data"))
        .unionByName(sidecars)
    )


class FolderContent(NamedTuple):
    """Summary of a committed folder: data line count, data size in bytes, marker count and header."""

    n_rows: int
    n_bytes: int
    marker: int
    header_line: str | None


def describe_folders(
    spark: SparkSession, area: Area, snapshots: Collection[Snapshot]
) -> dict[Snapshot, FolderContent]:
    """Read and summarize the given snapshots' folders, skipping uncommitted ones."""
    markers = folders.read_sidecars(spark, area, snapshots, MARKER_FILE)
    header_files = folders.read_sidecars(spark, area, markers, HEADER_FILE)
    headers = {
        snapshot: header_line(content) for snapshot, content in header_files.items()
    }
    volumes = measure_volumes(
        read_deltas(spark, area, markers).withColumn("copies", F.lit(1)),
        Snapshot,
        markers,
    )
    return {
        snapshot: FolderContent(
            volume.n_rows, volume.n_bytes, int(markers[snapshot]), headers.get(snapshot)
        )
        for snapshot, volume in volumes.items()
    }
