"""Repartition rows for writing, based on the measured size of each output folder.

Large folders are split across many tasks, while small ones get a single file. Adaptive query execution (AQE) could
do this too, but it would coalesce thousands of small folders into one write task.
"""

from collections.abc import Iterable, Mapping, Sequence
from math import ceil
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapsift.functions.lines import stored_size
from snapsift.keys import SNAPSHOT, SNAPSHOT_SCHEMA, Run, Snapshot
from snapsift.operators.skew import (
    COPIES_PER_CHUNK,
    split_into_chunks,
    join_lookup,
    explode_chunks,
)
from snapsift.operators.timeline import filter_by_snapshots
from snapsift.runtime.manifests import collect_manifest, create_manifest_df
from snapsift.runtime.session import get_shuffle_partitions

Key = TypeVar("Key", Snapshot, Run)

# Sizes are uncompressed. Opening a file takes about as long as writing FILE_COST_BYTES to it.
MIN_TASK_BYTES = 2 << 20
MAX_TASK_BYTES = 512 << 20
FILE_COST_BYTES = 1 << 20

# Skip the shuffle when the average output file size is within this range.
MIN_FILE_BYTES = 8 << 20
MAX_FILE_BYTES = 2 << 30

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


class DataVolume(NamedTuple):
    """Size statistics for an output folder: line counts with and without duplicates, and total bytes."""

    n_rows: int = 0
    n_entries: int = 0
    n_bytes: int = 0
    most_copies: int = 0
    has_leading_marks: bool = False


def has_leading_bom() -> Column:
    return F.col("line").startswith(BYTE_ORDER_MARK)


def measure_volumes(
    line_counts: DataFrame, key: type[Key], expected_keys: Iterable[Key] = ()
) -> dict[Key, DataVolume]:
    """Compute the volume per snapshot or run from ``line`` and ``copies``. Includes ``expected_keys`` even if empty."""
    totals = line_counts.groupBy(*key._fields).agg(
        F.sum("copies"),
        F.count("*"),
        F.sum(stored_size("line") * F.col("copies")),
        F.max("copies"),
        F.bool_or(has_leading_bom()),
    )
    n_key_columns = len(key._fields)
    volumes = {
        key(*row[:n_key_columns]): DataVolume(*row[n_key_columns:])
        for row in collect_manifest(totals)
    }
    return dict.fromkeys(expected_keys, DataVolume()) | volumes


def spread_over_tasks(
    rows: DataFrame, folder_bytes: Mapping[Snapshot, int]
) -> DataFrame:
    """Filter rows to the given folders and partition them to produce reasonably sized files.

    A large table stored by date and table, or in arrival order, is already clustered this way and is
    not shuffled. The check reads only the snapshot columns.
    """
    total_bytes = sum(folder_bytes.values())
    if total_bytes >= MIN_FILE_BYTES * max(
        len(folder_bytes), get_shuffle_partitions(rows.sparkSession)
    ):
        filtered_rows = filter_by_snapshots(rows, folder_bytes)
        n_files = (
            filtered_rows.select(*SNAPSHOT, F.spark_partition_id()).distinct().count()
        )
        if n_files * MIN_FILE_BYTES <= total_bytes <= n_files * MAX_FILE_BYTES:
            return filtered_rows
    return _repartition_by_size(rows, folder_bytes)


def is_clustered_by_folder(
    n_files: int, volumes: Mapping[Snapshot, DataVolume]
) -> bool:
    """Return whether a partitioning that yields ``n_files`` can skip the shuffle. One file per folder is unavoidable."""
    total_bytes = sum(volume.n_bytes for volume in volumes.values())
    return (
        (n_files - len(volumes)) * MIN_FILE_BYTES
        <= total_bytes
        <= n_files * MAX_FILE_BYTES
    )


def _repartition_by_size(
    rows: DataFrame, folder_bytes: Mapping[Snapshot, int]
) -> DataFrame:
    """Repartition the rows of the given folders so that tasks have roughly equal write cost."""
    spark = rows.sparkSession
    total_cost = sum(folder_bytes.values()) + len(folder_bytes) * FILE_COST_BYTES
    task_bytes = min(
        max(ceil(total_cost / get_shuffle_partitions(spark)), MIN_TASK_BYTES),
        MAX_TASK_BYTES,
    )
    task_ranges, assigned_bytes = [], 0
    for snapshot, n_bytes in sorted(folder_bytes.items()):
        task_ranges.append(
            (
                *snapshot,
                assigned_bytes // task_bytes,
                max(ceil(n_bytes / task_bytes), 1),
            )
        )
        assigned_bytes += n_bytes + FILE_COST_BYTES
    task_lookup = create_manifest_df(
        spark, task_ranges, f"{SNAPSHOT_SCHEMA}, _first_task int, _n_tasks int"
    )
    partition_id = F.col("_first_task") + F.pmod(
        F.hash(*rows.columns, F.spark_partition_id()), "_n_tasks"
    )
    return (
        join_lookup(rows, task_lookup, SNAPSHOT)
        .select(*rows.columns, partition_id.alias("_task"))
        .repartitionById(
            max((first + count for *_, first, count in task_ranges), default=1), "_task"
        )
        .drop("_task")
    )


def expand_for_write(
    row_counts: DataFrame, volumes: Mapping[Snapshot, DataVolume]
) -> DataFrame:
    """Expand row counts into individual rows for writing. Hot rows are split across tasks first to avoid skew."""
    has_hot_row = any(
        volume.most_copies > COPIES_PER_CHUNK for volume in volumes.values()
    )
    repartition = _repartition_by_size if has_hot_row else spread_over_tasks
    folder_bytes = {folder: volume.n_bytes for folder, volume in volumes.items()}
    return explode_chunks(repartition(split_into_chunks(row_counts), folder_bytes))


def partition_lines_for_write(
    line_counts: DataFrame,
    volumes: Mapping[Snapshot, DataVolume],
    repeatable: bool = False,
    in_place: bool = False,
) -> DataFrame:
    """Expand and partition line counts for a text writer. With ``repeatable``, the output files are deterministic.

    With ``in_place``, the partitioning is preserved, except in folders where a line starts with a byte order mark (BOM).
    """
    line_counts = line_counts.select(*SNAPSHOT, "line", "copies")
    bom_volumes = {
        folder: volume for folder, volume in volumes.items() if volume.has_leading_marks
    }
    non_bom_volumes = {
        folder: volume
        for folder, volume in volumes.items()
        if folder not in bom_volumes
    }
    lines = (
        explode_chunks(
            split_into_chunks(filter_by_snapshots(line_counts, non_bom_volumes))
        )
        if in_place
        else expand_for_write(line_counts, non_bom_volumes)
    )
    if bom_volumes:
        lines = lines.unionByName(
            _with_extra_bom(expand_for_write(line_counts, bom_volumes), SNAPSHOT),
            allowMissingColumns=True,
        )
        return lines.sortWithinPartitions(*SNAPSHOT, "_position", "line").drop(
            "_position"
        )
    return lines.sortWithinPartitions(*SNAPSHOT, "line") if repeatable else lines


def _with_extra_bom(lines: DataFrame, folder_columns: Sequence[str]) -> DataFrame:
    """Add each line's ``_position`` within its file, and prepend a second BOM if the first line starts with one."""
    n_partitions = get_shuffle_partitions(lines.sparkSession)
    position = F.row_number().over(
        Window.partitionBy("_task", *folder_columns).orderBy("line")
    )
    extra_bom = F.when(
        (F.col("_position") == 1) & has_leading_bom(), BYTE_ORDER_MARK
    ).otherwise("")
    return (
        lines.withColumn("_task", F.spark_partition_id() % n_partitions)
        .repartitionById(n_partitions, "_task")
        .withColumn("_position", position)
        .select(*folder_columns, F.concat(extra_bom, "line").alias("line"), "_position")
    )


def escape_leading_bom(lines: DataFrame) -> DataFrame:
    """Prepend an extra BOM when a file's first line starts with one, since readers strip the first BOM."""
    return (
        _with_extra_bom(lines, ()).sortWithinPartitions("_position").drop("_position")
    )
