"""Full backup sources for the delta job, backed by folders of text files or by a table of lines."""

from collections import Counter
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsift.functions.dates import is_snap_date_in, parse_snap_id
from snapsift.functions.evaluation import project_once
from snapsift.functions.fingerprints import lane_sums
from snapsift.functions.lines import is_sidecar, stored_size
from snapsift.functions.paths import scanned_folder, template_position
from snapsift.keys import SNAPSHOT, SNAPSHOT_SCHEMA, Snapshot
from snapsift.layout import GZIP_SUFFIX, HEADER_FILE, MARKER_FILE, Area
from snapsift.operators.timeline import filter_by_snapshots, build_snapshot_calendar
from snapsift.runtime.manifests import (
    collect_manifest,
    collect_snapshots,
    iter_date_batches,
    create_manifest_df,
    snapshots_per_day,
)
from snapsift.runtime.session import get_shuffle_partitions
from snapsift.runtime.storage import Storage, map_concurrently, literal_path
from snapsift.sources import folders
from snapsift.sources.file_sizing import (
    partition_lines_for_write,
    has_leading_bom,
    measure_volumes,
    escape_leading_bom,
    spread_over_tasks,
)
from snapsift.sources.formats import (
    GZIP_TEXT,
    PLAIN_TEXT,
    TextLines,
    create_stream_reader,
)

# Gzip is not splittable, so one task reads the whole file. Above this size, repartition after reading.
LARGE_GZIP_BYTES = 512 << 20

# Table rows may be in any order. Above this many folders, repartition so that not every task writes to every folder.
MAX_FOLDERS_PER_TASK = 4

HEADER_FILES_SCHEMA = f"{SNAPSHOT_SCHEMA}, header_file binary"
_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class Inventory(NamedTuple):
    """Summary of a backup's current contents. The signature changes whenever the data does."""

    signature: str = "empty"
    n_bytes: int = 0
    largest_gzip_bytes: int = 0


class Backups(Protocol):
    """A collection of full backups."""

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read the backups."""

    def snapshots_per_day(self) -> Mapping[date, int]:
        """Return the number of snapshots per date."""

    def snapshots(self, days: Collection[date] | None = None) -> list[Snapshot]:
        """List existing snapshots, oldest first, optionally filtered to ``days``."""

    def inventory(self, snapshots: Collection[Snapshot]) -> dict[Snapshot, Inventory]:
        """Return the inventory of each given snapshot that exists."""

    def lines(self, snapshots: Collection[Snapshot]) -> DataFrame:
        """Return the snapshot columns and ``line`` for all data lines in the given snapshots."""

    def lines_to_copy(self, inventory: Mapping[Snapshot, Inventory]) -> DataFrame:
        """Return the same rows as ``lines``, repartitioned only as needed to write one folder per snapshot."""

    def headers(self, snapshots: Collection[Snapshot]) -> Mapping[Snapshot, bytes]:
        """Return the header file contents of each given snapshot that has a header."""


def iter_snapshot_batches(
    backups: Backups, since: date = date.min, max_days: int | None = None
) -> Iterator[list[Snapshot]]:
    """Batch the snapshots on or after ``since`` by date range, bounding job size regardless of history length."""
    daily_counts = {
        day: count for day, count in backups.snapshots_per_day().items() if day >= since
    }
    return map(backups.snapshots, iter_date_batches(daily_counts, max_days))


def _to_inventory_items(lines: DataFrame, *extra_cols: str) -> DataFrame:
    return lines.select(
        *SNAPSHOT,
        *extra_cols,
        F.xxhash64("line").alias("item_hash"),
        stored_size("line").alias("n_bytes"),
        F.lit(False).alias("is_gzip"),
    )


def aggregate_line_stats(lines: DataFrame, group_col: str) -> DataFrame:
    """Compute partial aggregates per snapshot and ``group_col``. Any subset can be rolled up into an inventory."""
    hash_sums = (
        total.alias(f"lane_{i}")
        for i, total in enumerate(lane_sums(F.col("item_hash")))
    )
    grouped = _to_inventory_items(lines, group_col).groupBy(
        *SNAPSHOT, group_col, "is_gzip"
    )
    return grouped.agg(
        F.count("item_hash").alias("n_items"),
        *hash_sums,
        F.sum("n_bytes").alias("n_bytes"),
    )


def _take_inventory(items: DataFrame) -> dict[Snapshot, Inventory]:
    """Aggregate ``items`` into one inventory per snapshot.

    Accepts either one row per file or line, with the snapshot columns, ``item_hash``, ``n_bytes`` and ``is_gzip``,
    or partial aggregates from ``aggregate_line_stats``.
    """
    if "item_hash" in items.columns:
        count = F.count("item_hash")
        hash_sums = lane_sums(F.col("item_hash"))
    else:
        count = F.zeroifnull(F.sum("n_items"))
        hash_sums = [F.sum(name) for name in items.columns if name.startswith("lane_")]
    totals = items.groupBy(*SNAPSHOT).agg(
        F.concat_ws(":", count, *hash_sums),
        F.coalesce(F.sum("n_bytes"), F.lit(0)),
        F.max(F.when(F.col("is_gzip"), F.col("n_bytes")).otherwise(0)),
    )
    return {Snapshot(*row[:3]): Inventory(*row[3:]) for row in collect_manifest(totals)}


@dataclass(frozen=True)
class BackupFolders:
    """Backups stored as folders of plain and compressed text files."""

    spark: SparkSession
    area: Area

    def snapshots_per_day(self) -> Mapping[date, int]:
        return Counter(snapshot.snap_date for snapshot in self.snapshots())

    def snapshots(self, days: Collection[date] | None = None) -> list[Snapshot]:
        return folders.list_folders(self.spark, self.area, days)

    def inventory(self, snapshots: Collection[Snapshot]) -> dict[Snapshot, Inventory]:
        """Compute inventories from data file names, sizes and modification times, without opening any file."""
        existing = sorted(
            folders.find_existing_folders(self.spark, self.area, snapshots)
        )
        if not existing:
            return {}

        def list_files(paths: list[str]) -> DataFrame:
            return (
                self.spark.read.format("binaryFile")
                .schema(_LISTING_SCHEMA)
                .load(list(map(literal_path, paths)))
            )

        file_name = F.col("_metadata.file_name")
        files = folders.select_data_rows(
            folders.scan_top_level_files(
                self.spark, self.area, existing, _LISTING_SCHEMA, list_files
            ),
            self.area,
            existing,
            F.xxhash64(file_name, "length", "modificationTime").alias("item_hash"),
            F.col("length").alias("n_bytes"),
            file_name.endswith(GZIP_SUFFIX).alias("is_gzip"),
        ).coalesce(self.spark.sparkContext.defaultParallelism)
        return dict.fromkeys(existing, Inventory()) | _take_inventory(files)

    def lines(self, snapshots: Collection[Snapshot]) -> DataFrame:
        return folders.read_folders(self.spark, self.area, snapshots, PLAIN_TEXT)

    def lines_to_copy(self, inventory: Mapping[Snapshot, Inventory]) -> DataFrame:
        oversized = {
            snapshot
            for snapshot, stats in inventory.items()
            if stats.largest_gzip_bytes > LARGE_GZIP_BYTES
        }
        lines = self.lines(inventory.keys() - oversized)
        return (
            lines.unionByName(
                self.lines(oversized).repartition(get_shuffle_partitions(self.spark))
            )
            if oversized
            else lines
        )

    def headers(self, snapshots: Collection[Snapshot]) -> Mapping[Snapshot, bytes]:
        return folders.read_sidecars(self.spark, self.area, snapshots, HEADER_FILE)

    def as_tables(self, since: date = date.min) -> tuple[DataFrame, DataFrame]:
        """Return backups on or after ``since`` as the ``lines`` and ``headers`` DataFrames that operators expect."""
        snapshots = [
            snapshot for snapshot in self.snapshots() if snapshot.snap_date >= since
        ]
        entries = [
            (*snapshot, header_line(content))
            for snapshot, content in self.headers(snapshots).items()
        ]
        return self.lines(snapshots), create_manifest_df(
            self.spark, entries, f"{SNAPSHOT_SCHEMA}, header_line string"
        )

    def calendar(self) -> DataFrame:
        """Build the snapshot calendar from the folder listing, without reading any backup."""
        return build_snapshot_calendar(
            create_manifest_df(self.spark, self.snapshots(), SNAPSHOT_SCHEMA)
        )

    def as_stream(self) -> DataFrame:
        """Stream the snapshot columns, ``file_name`` and ``line`` from all data files as they arrive."""
        template = self.area.template
        pattern = f"{literal_path(self.area.root)}/{template.format(date='[0-9]' * 8, schema='*', table='*')}"
        segments = F.split(scanned_folder(template), "/")
        day, *table = (
            segments[template_position(template, field)]
            for field in ("date", "schema", "table")
        )
        snapshot = project_once(
            snap_date=parse_snap_id(day), schema_name=table[0], table_name=table[1]
        )
        # Recursive lookup disables partition discovery. Files in subfolders get a null date and are dropped.
        lines = create_stream_reader(self.spark, TextLines.schema).text(
            pattern, recursiveFileLookup=True
        )
        return (
            lines.select(snapshot, "_metadata.file_name", "line")
            .where(~is_sidecar("file_name"))
            .dropna()
        )


@dataclass(frozen=True)
class BackupTable:
    """Backups stored as a table with the snapshot columns and ``line``.

    ``sidecars`` has ``HEADER_FILES_SCHEMA``. A snapshot exists if it appears in ``rows`` or ``sidecars``, even with
    a null header file. If set, ``tallies`` must be the ``aggregate_line_stats`` output for exactly these rows;
    inventories are then computed without scanning the lines.
    """

    rows: DataFrame
    sidecars: DataFrame
    tallies: DataFrame | None = None
    _states: dict[Snapshot, Inventory | None] = field(
        default_factory=dict, init=False, repr=False
    )

    @classmethod
    def of(cls, lines: DataFrame, headers: DataFrame) -> "BackupTable":
        """Build from a DataFrame of lines and a DataFrame with one ``header_line`` per snapshot."""
        header = F.concat("header_line", F.lit("\n")).cast("binary")
        return cls(lines, headers.select(*SNAPSHOT, header.alias("header_file")))

    @classmethod
    def announcing(
        cls, lines: DataFrame, snapshots: Mapping[Snapshot, bytes | None] | None = None
    ) -> "BackupTable":
        """Build from ``lines``, registering ``snapshots`` and their optional headers even if they have no lines."""
        entries = [
            (*snapshot, header) for snapshot, header in (snapshots or {}).items()
        ]
        return cls(
            lines, create_manifest_df(lines.sparkSession, entries, HEADER_FILES_SCHEMA)
        )

    def with_tallies(self, tallies: DataFrame) -> "BackupTable":
        return replace(self, tallies=tallies)

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    def _evidence(self) -> DataFrame:
        return self.rows.select(*SNAPSHOT).union(self.sidecars.select(*SNAPSHOT))

    def snapshots_per_day(self) -> Mapping[date, int]:
        return snapshots_per_day(self._evidence())

    def snapshots(self, days: Collection[date] | None = None) -> list[Snapshot]:
        return collect_snapshots(
            self._evidence()
            if days is None
            else self._evidence().where(is_snap_date_in(days))
        )

    def inventory(self, snapshots: Collection[Snapshot]) -> dict[Snapshot, Inventory]:
        """Return inventories, cached because signatures hash the lines. Create a new instance if the rows change."""
        if uncached := set(snapshots) - self._states.keys():
            self._states.update(
                dict.fromkeys(uncached) | self._read_inventory(uncached)
            )
        return {
            snapshot: stats
            for snapshot in snapshots
            if (stats := self._states[snapshot])
        }

    def _read_inventory(
        self, snapshots: Collection[Snapshot]
    ) -> dict[Snapshot, Inventory]:
        items = (
            _to_inventory_items(self.lines(snapshots))
            if self.tallies is None
            else filter_by_snapshots(self.tallies, snapshots)
        )
        sidecar_keys = filter_by_snapshots(self.sidecars, snapshots).select(*SNAPSHOT)
        return _take_inventory(
            items.unionByName(sidecar_keys, allowMissingColumns=True)
        )

    def lines(self, snapshots: Collection[Snapshot]) -> DataFrame:
        return filter_by_snapshots(self.rows, snapshots).select(*SNAPSHOT, "line")

    def lines_to_copy(self, inventory: Mapping[Snapshot, Inventory]) -> DataFrame:
        lines = self.lines(inventory)
        if len(inventory) <= MAX_FOLDERS_PER_TASK:
            return lines
        return spread_over_tasks(
            lines, {snapshot: stats.n_bytes for snapshot, stats in inventory.items()}
        )

    def headers(self, snapshots: Collection[Snapshot]) -> Mapping[Snapshot, bytes]:
        headers_df = (
            filter_by_snapshots(self.sidecars, snapshots)
            .select(*SNAPSHOT, "header_file")
            .dropna()
        )
        return {
            Snapshot(*row[:3]): bytes(row.header_file)
            for row in collect_manifest(headers_df)
        }


def header_line(content: bytes) -> str:
    """Decode a header file and strip trailing newlines."""
    return content.decode(errors="replace").rstrip("\r\n")


def collect_header_files(headers: DataFrame) -> dict[Snapshot, bytes]:
    """Collect each snapshot's ``header_line`` and encode it as header file contents."""
    rows = collect_manifest(headers.select(*SNAPSHOT, "header_line"))
    return {Snapshot(*row[:3]): f"{row.header_line}\n".encode() for row in rows}


def select_data_lines(file_rows: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``extra_cols`` and ``line`` from a ``(file_name, line)`` DataFrame, excluding sidecar files."""
    return file_rows.where(~is_sidecar("file_name")).select(*extra_cols, "line")


def header_file(file_rows: DataFrame) -> bytes | None:
    """Return the header file contents from a ``(file_name, line)`` DataFrame, or None if there is no header."""
    rows = collect_manifest(
        file_rows.where(F.col("file_name") == HEADER_FILE).select("line")
    )
    return "".join(f"{row.line}\n" for row in rows).encode() or None


def write_backups(
    lines: DataFrame,
    headers: Mapping[Snapshot, bytes],
    area: Area,
    text_format: TextLines = GZIP_TEXT,
) -> list[Snapshot]:
    """Write a DataFrame of lines as backup folders and return the snapshots written."""
    counts_df = lines.withColumn("copies", F.lit(1))
    volumes = measure_volumes(counts_df, Snapshot, headers)
    folders.write_folders(
        partition_lines_for_write(counts_df, volumes), area, volumes, text_format
    )
    folders.commit_folders(
        lines.sparkSession, area, dict.fromkeys(volumes, b""), headers
    )
    return sorted(volumes)


def replace_backups(
    partitioned_lines: DataFrame, headers: Mapping[Snapshot, bytes], area: Area
) -> None:
    """Overwrite the backups listed in ``headers`` with the output of ``partition_lines_for_write``.

    Each folder is swapped in together with its header, so an interruption never leaves a backup without one.
    """

    def commit_backup(snapshot: Snapshot) -> None:
        staging.write(f"{staging.folder(snapshot)}/{HEADER_FILE}", headers[snapshot])
        staging.place(snapshot)
        try:
            staging.create_whole(area.file(snapshot, MARKER_FILE), b"")
        except Exception:
            staging.take_back(snapshot)
            raise

    with folders.Staging(partitioned_lines.sparkSession, area) as staging:
        staging.fill(partitioned_lines, headers, GZIP_TEXT)
        map_concurrently(commit_backup, headers)


def write_file_rows(file_rows: DataFrame, area: Area, snapshot: Snapshot) -> None:
    """Write a ``(file_name, line)`` DataFrame as one backup folder, including its header.

    Only lines from ``.gz`` files are compressed. Spark decides how the lines are split across output files.
    """
    is_gzip = F.col("file_name").endswith(GZIP_SUFFIX)
    plain_df = select_data_lines(file_rows.where(~is_gzip))
    gzip_df = select_data_lines(file_rows.where(is_gzip))
    if not file_rows.where(has_leading_bom()).isEmpty():
        plain_df = escape_leading_bom(plain_df)
        gzip_df = escape_leading_bom(gzip_df)
    folders.write_folders(plain_df, area, [snapshot], PLAIN_TEXT)
    GZIP_TEXT.write(gzip_df, area.folder(snapshot))
    if header := header_file(file_rows):
        Storage(file_rows.sparkSession, area.root).write(
            area.file(snapshot, HEADER_FILE), header
        )
