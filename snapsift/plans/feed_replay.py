"""A feed consumer that rebuilds each table's distinct lines from only the published delta and removed-lines folders."""

from collections import Counter
from collections.abc import Collection, Iterator, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsift.errors import IncompleteStoreError
from snapsift.keys import TABLE, Snapshot
from snapsift.layout import MARKER_FILE, Area, Kind
from snapsift.operators.skew import join_lookup
from snapsift.operators.timeline import filter_by_snapshots
from snapsift.runtime.manifests import (
    count_by_snapshot,
    iter_date_batches,
    create_manifest_df,
)
from snapsift.runtime.scratch import interim_table
from snapsift.sources import folders
from snapsift.sources.formats import TextLines
from snapsift.sources.stored_table import StoredTable

_TABLE_SCHEMA = "schema_name string, table_name string"
# Skip corrupt files so that each blocks only its own table, whose folder then fails the line count check.
_RECEIVED_TEXT = TextLines("gzip", skip_damaged=True)


class FolderFault(NamedTuple):
    """An invalid folder that blocks its table's replay: ``fault`` is 'missing', 'unsealed' or 'miscounted'."""

    blocked_date: date
    schema_name: str
    table_name: str
    folder: str
    fault: str


def _get_latest_events(events: DataFrame) -> DataFrame:
    return events.groupBy(*TABLE, "line").agg(
        *(F.max(name).alias(name) for name in ("added_date", "removed_date"))
    )


@dataclass(frozen=True)
class FeedReplay:
    """Stores each line's latest added and removed dates at ``path``. A line is active unless its removal is later."""

    spark: SparkSession
    areas: Mapping[Kind, Area]
    path: str

    @property
    def _events(self) -> StoredTable:
        schema = f"{_TABLE_SCHEMA}, line string, added_date date, removed_date date"
        return StoredTable(
            self.spark,
            f"{self.path}/lines",
            schema,
            _get_latest_events,
            keys=(*TABLE, "line"),
        )

    @property
    def blocked(self) -> StoredTable:
        """The faults that blocked tables in the last run."""
        schema = f"blocked_date date, {_TABLE_SCHEMA}, folder string, fault string"
        return StoredTable(self.spark, f"{self.path}/blocked", schema)

    def advance(
        self, through: date = date.max, strict: bool = False
    ) -> list[FolderFault]:
        """Apply each table's changes after its high watermark, up to ``through``, and return the faults.

        A folder is valid if its commit marker matches its distinct line count. A table is blocked from its first date
        without two valid folders until they are repaired. With ``strict``, ``IncompleteStoreError`` is raised
        instead, before the date range containing the fault is applied to any table.
        """
        watermarks = self._events.note().get("as_of", {})
        existing = {
            kind: set(folders.list_folders(self.spark, area))
            for kind, area in self.areas.items()
        }
        pending = sorted(
            snapshot
            for snapshot in set().union(*existing.values())
            if snapshot.snap_date <= through
            and snapshot.snap_id > watermarks.get(snapshot.table_path, "")
        )
        faults: list[FolderFault] = []
        for dates in iter_date_batches(
            Counter(snapshot.snap_date for snapshot in pending)
        ):
            blocked_tables = {(fault.schema_name, fault.table_name) for fault in faults}
            batch = [
                snap
                for snap in pending
                if dates[0] <= snap.snap_date <= dates[-1]
                and snap.table not in blocked_tables
            ]
            faults += self._apply(
                batch,
                {
                    kind: snapshots.intersection(batch)
                    for kind, snapshots in existing.items()
                },
                strict,
            )
        self.blocked.replace(
            create_manifest_df(self.spark, faults, self.blocked.schema).coalesce(1)
        )
        return faults

    def read(self) -> DataFrame:
        """Return each active ``line`` with its ``added_date`` and its table's watermark ``as_of`` and ``blocked_date``."""
        watermarks = self._events.note().get("as_of", {})
        entries = [
            (*table_path.split("/"), date.fromisoformat(snap_id))
            for table_path, snap_id in watermarks.items()
        ]
        blocked_df = self.blocked.read().select(*TABLE, "blocked_date").distinct()
        watermarks_df = create_manifest_df(
            self.spark, entries, f"{_TABLE_SCHEMA}, as_of date"
        )
        active_df = self._events.read().where(
            F.col("added_date") >= F.coalesce("removed_date", "added_date")
        )
        return join_lookup(
            join_lookup(active_df.drop("removed_date"), watermarks_df, TABLE),
            blocked_df,
            TABLE,
            "left",
        )

    def _faults(
        self,
        kind: Kind,
        batch: Collection[Snapshot],
        existing: Collection[Snapshot],
        lines_df: DataFrame,
    ) -> Iterator[FolderFault]:
        area = self.areas[kind]
        counts = count_by_snapshot(lines_df)
        markers = folders.read_sidecars(self.spark, area, existing, MARKER_FILE)
        for snapshot in batch:
            if (
                str(counts.get(snapshot, 0)).encode()
                not in markers.get(snapshot, b"").splitlines()
            ):
                fault = (
                    "miscounted"
                    if snapshot in markers
                    else "unsealed" if snapshot in existing else "missing"
                )
                yield FolderFault(*snapshot, area.folder(snapshot), fault)

    def _apply(
        self,
        batch: list[Snapshot],
        existing: Mapping[Kind, set[Snapshot]],
        strict: bool,
    ) -> list[FolderFault]:
        """Merge the unblocked snapshots in ``batch`` in one commit, and return each table's earliest faults."""
        with ExitStack() as stack:
            lines_by_kind = {}
            for kind, area in self.areas.items():
                received_df = folders.read_folders(
                    self.spark, area, existing[kind], _RECEIVED_TEXT
                )
                lines_by_kind[kind] = stack.enter_context(
                    interim_table(received_df.distinct(), "received")
                )
            faults = sorted(
                fault
                for kind in Kind
                for fault in self._faults(
                    kind, batch, existing[kind], lines_by_kind[kind]
                )
            )
            if strict and faults:
                raise IncompleteStoreError(f"{faults[0].folder} is {faults[0].fault}")
            blocked_dates = {
                (fault.schema_name, fault.table_name): fault.blocked_date
                for fault in reversed(faults)
            }
            if valid := [
                snapshot
                for snapshot in batch
                if snapshot.snap_date < blocked_dates.get(snapshot.table, date.max)
            ]:
                added_df = filter_by_snapshots(
                    lines_by_kind[Kind.DELTA], valid
                ).withColumnRenamed("snap_date", "added_date")
                removed_df = filter_by_snapshots(
                    lines_by_kind[Kind.REMOVED], valid
                ).withColumnRenamed("snap_date", "removed_date")
                watermarks = self._events.note().get("as_of", {}) | {
                    snap.table_path: snap.snap_id for snap in valid
                }
                self._events.add(
                    _get_latest_events(
                        added_df.unionByName(removed_df, allowMissingColumns=True)
                    ),
                    as_of=watermarks,
                )
        return [
            fault
            for fault in faults
            if fault.blocked_date == blocked_dates[fault.schema_name, fault.table_name]
        ]
