"""Storage layout for backups, dumps and deltas. Tables are located by path; there is no metastore."""

from dataclasses import dataclass
from enum import StrEnum

from snapsift.keys import Snapshot

# Folder and sidecar naming conventions shared with backup producers and delta consumers.
BACKUP_FOLDER = "{date}/{schema}/{table}"
DUMP_FOLDER = "{date}H/{schema}/{table}"
DELTA_FOLDER = "{date}T/{schema}/{table}"
DUPLICATE_FOLDER = "{schema}/{table}/{date}"
HEADER_FILE = "_HEADER_000"
MARKER_FILE = "_SUCCESS"
GZIP_SUFFIX = ".gz"

# Folders for additional outputs: removed lines, weekly deltas, fingerprint sets and quarantined rows.
REMOVED_FOLDER = "{date}R/{schema}/{table}"
DUPLICATE_REMOVED_FOLDER = "{schema}/{table}/{date}R"
WEEK_FOLDER = "{date}W/{schema}/{table}"
FINGERPRINT_FOLDER = "{date}F/{schema}/{table}"
QUARANTINE_FOLDER = "{date}Q/{schema}/{table}"


class Kind(StrEnum):
    """The type of change in a published folder: added lines or removed lines."""

    DELTA = "delta"
    REMOVED = "removed"


_SINK_FOLDERS = {
    Kind.DELTA: (DELTA_FOLDER, DUPLICATE_FOLDER),
    Kind.REMOVED: (REMOVED_FOLDER, DUPLICATE_REMOVED_FOLDER),
}


def is_storable(snapshot: Snapshot) -> bool:
    """Check if the schema and table names are single path segments, which prevents path traversal."""
    return all(
        name not in ("", ".", "..") and "/" not in name for name in snapshot.table
    )


@dataclass(frozen=True)
class Area:
    """A directory tree with one folder per snapshot."""

    root: str
    template: str

    def path(self, relative_path: str) -> str:
        return f"{self.root.rstrip('/')}/{relative_path}"

    def relative_folder(self, snapshot: Snapshot) -> str:
        if not is_storable(snapshot):
            raise ValueError(f"not a usable schema and table name: {snapshot.table}")
        return self.template.format(
            date=snapshot.snap_id,
            schema=snapshot.schema_name,
            table=snapshot.table_name,
        )

    def folder(self, snapshot: Snapshot) -> str:
        return self.path(self.relative_folder(snapshot))

    def file(self, snapshot: Snapshot, name: str) -> str:
        return f"{self.folder(snapshot)}/{name}"


@dataclass(frozen=True)
class Layout:
    """Root paths of a deployment. ``dup_root`` is an optional secondary sink for all published output.

    If ``output_root`` is not set, jobs write only to the secondary sink.
    """

    input_root: str
    output_root: str | None
    dup_root: str | None = None

    @property
    def backups(self) -> Area:
        return Area(self.input_root, BACKUP_FOLDER)

    @property
    def dumps(self) -> Area:
        return Area(self.input_root, DUMP_FOLDER)

    @property
    def deltas(self) -> Area:
        return Area(self.output_root, DELTA_FOLDER)

    @property
    def removed(self) -> Area:
        return Area(self.output_root, REMOVED_FOLDER)

    @property
    def sinks(self) -> list[Area]:
        """All areas that deltas are written to."""
        return self.sinks_of(Kind.DELTA)

    def sinks_of(self, kind: Kind) -> list[Area]:
        roots = self.output_root, self.dup_root
        return [
            Area(root, template)
            for root, template in zip(roots, _SINK_FOLDERS[kind], strict=True)
            if root
        ]
