"""Read and write many snapshot folders in one Spark job.

A folder is committed once it has a marker file, which is always written last. Replacing a folder never
deletes data: its previous contents are archived under ``{root}/_replaced/``.
"""

import re
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapsift.functions.lines import SIDECAR_PREFIXES, is_sidecar
from snapsift.functions.paths import scanned_folder
from snapsift.keys import SNAPSHOT, SNAPSHOT_SCHEMA, Snapshot
from snapsift.layout import HEADER_FILE, MARKER_FILE, Area, is_storable
from snapsift.runtime.manifests import create_manifest_df
from snapsift.runtime.storage import (
    OwnFolder,
    Storage,
    map_concurrently,
    generate_unique_name,
)
from snapsift.sources.formats import FileFormat

REPLACED_DIR = "_replaced"
STAGING_DIR = "_staging"
_ANY_NAME = "(?s).+"
_JOB_ID = re.compile("[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}")
_NUMBERED_SCHEMA = f"folder_no int, {SNAPSHOT_SCHEMA}"


def list_folders(
    spark: SparkSession, area: Area, days: Iterable[date] | None = None
) -> list[Snapshot]:
    """List the snapshots that have a folder in the area, oldest first, optionally filtered to ``days``."""
    date_pattern = (
        "[0-9]{8}"
        if days is None
        else "|".join(day.isoformat().replace("-", "") for day in days)
    )
    patterns = area.template.format(
        date=f"(?:{date_pattern})", schema=_ANY_NAME, table=_ANY_NAME
    ).split("/")
    snapshots = []
    for names in Storage(spark, area.root).walk(area.root, patterns):
        segments = dict(zip(area.template.split("/"), names, strict=True))
        schema_name = segments.pop("{schema}")
        table_name = segments.pop("{table}")
        (date_segment,) = segments.values()
        try:
            snapshots.append(
                Snapshot(date.fromisoformat(date_segment[:8]), schema_name, table_name)
            )
        except ValueError:
            continue
    return sorted(snapshots)


def find_existing_folders(
    spark: SparkSession, area: Area, snapshots: Iterable[Snapshot]
) -> set[Snapshot]:
    """Return the subset of ``snapshots`` that have a folder in the area."""
    storage = Storage(spark, area.root)
    candidates = [snapshot for snapshot in snapshots if is_storable(snapshot)]
    exists_flags = map_concurrently(
        lambda snapshot: storage.is_folder(area.folder(snapshot)), candidates
    )
    return {
        snapshot
        for snapshot, exists in zip(candidates, exists_flags, strict=True)
        if exists
    }


def snapshot_literals(snapshot: Snapshot) -> list[Column]:
    """Return the snapshot columns as literals, for rows that all belong to one snapshot."""
    return [
        F.lit(value).alias(name) for name, value in zip(SNAPSHOT, snapshot, strict=True)
    ]


def select_data_rows(
    scan: DataFrame, area: Area, snapshots: Sequence[Snapshot], *columns: Column | str
) -> DataFrame:
    """Select ``folder_no``, the snapshot columns and ``columns`` from a folder scan, excluding sidecar files.

    ``folder_no`` is the index into ``snapshots``; listing a snapshot twice duplicates its rows.
    Each row's folder is resolved with a lookup join, which is much faster than parsing its path.
    """
    data_rows = scan.where(~is_sidecar("_metadata.file_name"))
    if len(snapshots) == 1:
        return data_rows.select(
            F.lit(0).alias("folder_no"), *snapshot_literals(snapshots[0]), *columns
        )
    entries = [
        (f"{area.relative_folder(snapshot)}/", index, *snapshot)
        for index, snapshot in enumerate(snapshots)
    ]
    folder_lookup = create_manifest_df(
        scan.sparkSession, entries, f"_folder string, {_NUMBERED_SCHEMA}"
    )
    rows_with_folder = data_rows.select(
        scanned_folder(area.template).alias("_folder"), *columns
    )
    unexpected_folder_error = F.raise_error(
        F.concat(F.lit("found data in the unexpected folder "), "_folder")
    )
    keys = (
        F.coalesce(name, unexpected_folder_error).alias(name)
        for name in ("folder_no", *SNAPSHOT)
    )
    return rows_with_folder.join(folder_lookup, "_folder", "left").select(
        *keys, *rows_with_folder.columns[1:]
    )


def scan_top_level_files(
    spark: SparkSession,
    area: Area,
    snapshots: Iterable[Snapshot],
    schema: str,
    read: Callable[[list[str]], DataFrame],
) -> DataFrame:
    """Scan only the top-level files of the snapshot folders, using ``read``.

    Spark skips subfolders unless one is named like ``retry=1``, in which case partition discovery either reads only
    that subfolder or fails. In both cases, fall back to passing an explicit list of files.
    """
    paths = [area.folder(snapshot) for snapshot in sorted(set(snapshots))]
    try:
        scan = read(paths)
        if scan.columns == StructType.fromDDL(schema).names:
            return scan
    except PySparkException as error:
        if not (error.getCondition() or "").startswith("CONFLICTING_"):
            raise
    listings = zip(
        paths,
        map_concurrently(Storage(spark, area.root).file_names, paths),
        strict=True,
    )
    return read(
        [
            f"{path}/{name}"
            for path, names in listings
            for name in names
            if name[0] not in SIDECAR_PREFIXES
        ]
    )


def read_numbered_folders(
    spark: SparkSession,
    area: Area,
    snapshots: Sequence[Snapshot],
    file_format: FileFormat,
) -> DataFrame:
    """Read all data files in the snapshot folders. See ``select_data_rows`` for the output columns."""
    if not snapshots:
        return create_manifest_df(
            spark, [], f"{_NUMBERED_SCHEMA}, {file_format.schema}"
        )
    scan = scan_top_level_files(
        spark,
        area,
        snapshots,
        file_format.schema,
        lambda paths: file_format.read(spark, paths),
    )
    return select_data_rows(scan, area, snapshots, *scan.columns)


def read_folders(
    spark: SparkSession,
    area: Area,
    snapshots: Collection[Snapshot],
    file_format: FileFormat,
) -> DataFrame:
    """Read all data files in the snapshot folders, with the snapshot columns prepended."""
    return read_numbered_folders(spark, area, sorted(set(snapshots)), file_format).drop(
        "folder_no"
    )


class Staging(OwnFolder):
    """A staging directory for an area's new folders, which are invisible to readers until promoted by ``place``."""

    def __init__(self, spark: SparkSession, area: Area):
        super().__init__(spark, area.root, STAGING_DIR)
        self.area = area
        self._former = Area(
            area.path(f"{REPLACED_DIR}/{generate_unique_name()}"), area.template
        )
        self._spare = Area(f"{self.path}/folders", area.template)
        self._partitions: dict[Snapshot, str] = {}

    def folder(self, snapshot: Snapshot) -> str:
        return self._partitions.get(snapshot) or self._spare.folder(snapshot)

    def fill(
        self, rows: DataFrame, snapshots: Collection[Snapshot], file_format: FileFormat
    ) -> None:
        """Stage the folders for ``snapshots`` in one job. ``rows`` must not contain any other snapshots."""
        if len(snapshots) == 1:
            file_format.write(rows.drop(*SNAPSHOT), self.folder(next(iter(snapshots))))
        elif snapshots:
            root = f"{self.path}/partitions"
            file_format.write(rows, root, SNAPSHOT)
            partition_dirs = self.walk(root, [_ANY_NAME] * len(SNAPSHOT))
            self._partitions = {
                _parse_partition(segments): "/".join((root, *segments))
                for segments in partition_dirs
            }

    def name_files_like(self, other: "Staging", snapshot: Snapshot) -> None:
        """Rename a folder's files to match those in ``other`` whose names differ only by the write job ID."""
        target_names = {
            _JOB_ID.sub("", name): name for name in other.names(other.folder(snapshot))
        }
        folder = self.folder(snapshot)
        for name in self.names(folder):
            if target_name := target_names.get(_JOB_ID.sub("", name)):
                self.move(f"{folder}/{name}", f"{folder}/{target_name}")

    def place(self, snapshot: Snapshot) -> None:
        """Promote the staged folder, or an empty one if it has no rows. Restore the previous folder on failure."""
        target = self.area.folder(snapshot)
        self.make_folder(self.folder(snapshot))
        if self.exists(target):
            self.move(target, self._former.folder(snapshot))
        try:
            self.move(self.folder(snapshot), target)
        except Exception:
            self._restore(snapshot)
            raise

    def take_back(self, snapshot: Snapshot) -> None:
        """Roll back ``place``."""
        self.move(self.area.folder(snapshot), self.folder(snapshot))
        self._restore(snapshot)

    def _restore(self, snapshot: Snapshot) -> None:
        if self.exists(self._former.folder(snapshot)):
            self.move(self._former.folder(snapshot), self.area.folder(snapshot))


def write_folders(
    rows: DataFrame,
    area: Area,
    snapshots: Collection[Snapshot],
    file_format: FileFormat,
) -> None:
    """Overwrite the folders for ``snapshots`` with ``rows``. If the staging write fails, no folder is changed."""
    with Staging(rows.sparkSession, area) as staging:
        staging.fill(rows, snapshots, file_format)
        map_concurrently(staging.place, snapshots)


def _parse_partition(segments: tuple[str, ...]) -> Snapshot:
    day, schema_name, table_name = (
        unquote(segment.partition("=")[2]) for segment in segments
    )
    return Snapshot(date.fromisoformat(day), schema_name, table_name)


def read_sidecars(
    spark: SparkSession, area: Area, snapshots: Iterable[Snapshot], file_name: str
) -> dict[Snapshot, bytes]:
    """Read the sidecar ``file_name`` for each snapshot that has one."""
    storage = Storage(spark, area.root)
    sidecars = map_concurrently(
        lambda snapshot: (snapshot, storage.read(area.file(snapshot, file_name))),
        snapshots,
    )
    return {snapshot: content for snapshot, content in sidecars if content is not None}


def unsealed(
    spark: SparkSession, area: Area, snapshots: Collection[Snapshot]
) -> list[Snapshot]:
    """Return the snapshots whose folder is missing or uncommitted."""
    markers = read_sidecars(spark, area, snapshots, MARKER_FILE)
    return [snapshot for snapshot in snapshots if snapshot not in markers]


def commit_folders(
    spark: SparkSession,
    area: Area,
    markers: Mapping[Snapshot, bytes],
    headers: Mapping[Snapshot, bytes] | None = None,
) -> None:
    """Commit each folder by writing its header, if any, followed by its marker file."""
    storage = Storage(spark, area.root)

    def commit_folder(snapshot: Snapshot) -> None:
        if headers and snapshot in headers:
            storage.write(area.file(snapshot, HEADER_FILE), headers[snapshot])
        storage.create_whole(area.file(snapshot, MARKER_FILE), markers[snapshot])

    map_concurrently(commit_folder, markers)
