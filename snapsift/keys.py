"""Key columns and Python value types that identify tables, snapshots and comparison runs."""

from collections.abc import Callable, Iterable
from datetime import UTC, date, datetime, timedelta
from typing import NamedTuple, TypeVar

Item = TypeVar("Item")
Key = TypeVar("Key")

TABLE = ("schema_name", "table_name")
SNAPSHOT = ("snap_date", *TABLE)
RECORD = ("record_key", *TABLE)

SNAPSHOT_SCHEMA = "snap_date date, schema_name string, table_name string"
RUN_SCHEMA = f"{SNAPSHOT_SCHEMA}, prev_date date"

ONE_DAY = timedelta(days=1)


class Snapshot(NamedTuple):
    """The full backup of one table on one day."""

    snap_date: date
    schema_name: str
    table_name: str

    @property
    def table(self) -> tuple[str, str]:
        return self.schema_name, self.table_name

    @property
    def table_path(self) -> str:
        """The table as ``schema/table``, used as a key in JSON metadata. Names never contain a slash."""
        return "/".join(self.table)

    @property
    def snap_id(self) -> str:
        """The snapshot date in the ``yyyyMMdd`` format used in folder names."""
        return self.snap_date.isoformat().replace("-", "")


class Run(NamedTuple):
    """A comparison between a table's ``snap_date`` and ``prev_date`` snapshots."""

    snap_date: date
    schema_name: str
    table_name: str
    prev_date: date

    @classmethod
    def nightly(cls, snapshot: Snapshot) -> "Run":
        """Create the default run, which compares a snapshot against the previous calendar day."""
        return cls(*snapshot, snapshot.snap_date - ONE_DAY)

    @property
    def curr(self) -> Snapshot:
        return Snapshot(self.snap_date, self.schema_name, self.table_name)

    @property
    def prev(self) -> Snapshot:
        return Snapshot(self.prev_date, self.schema_name, self.table_name)


def required_snapshots(runs: Iterable[Run]) -> set[Snapshot]:
    """Return all snapshots that the runs compare."""
    return {snapshot for run in runs for snapshot in (run.prev, run.curr)}


def group_by_key(
    items: Iterable[Item], key: Callable[[Item], Key]
) -> dict[Key, list[Item]]:
    """Group items by key, preserving input order within each group."""
    groups: dict[Key, list[Item]] = {}
    for item in items:
        groups.setdefault(key(item), []).append(item)
    return groups


def today() -> date:
    """Return the current date in UTC, the time zone used for backup dates."""
    return datetime.now(UTC).date()
