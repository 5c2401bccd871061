"""A Parquet table with atomic commits, safe to update while other jobs read it."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from snapsift.runtime.manifests import create_manifest_df
from snapsift.runtime.storage import Storage, generate_unique_name
from snapsift.sources.compaction import select_parts_to_compact
from snapsift.sources.formats import Parquet


@dataclass(frozen=True)
class Commit:
    """A table version: its part folders, and writer-supplied metadata (``note``) describing what they include."""

    number: int
    parts: list[str]
    note: dict[str, Any]


@dataclass(frozen=True)
class StoredTable:
    """A table whose rows are first written to a new folder, then published by a small commit file.

    An interrupted job leaves the table unchanged. Metadata (``note``) is committed atomically with the rows, so
    a job can track what it has applied for exactly-once processing. There must be only one writer at a time.

    With a ``merge`` function, which reduces rows to one per key, ``add`` is an upsert that writes only the new rows.
    Parts are merged on read. If ``keys`` is set, only keys present in a later part are merged; they must not be null.
    Above ``max_parts``, a part is compacted with all later parts once their combined size reaches its own.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame] | None = None
    max_parts: int = 8
    keys: Sequence[str] = ()

    def exists(self) -> bool:
        return self._latest().number > 0

    def note(self) -> dict[str, Any]:
        return self._latest().note

    def read(self) -> DataFrame:
        parts = self._latest().parts
        if not self.merge or len(parts) <= 1:
            return self._read_parts(parts)
        if not self.keys:
            return self.merge(self._read_parts(parts))
        base = self._read_parts(parts[:1])
        updates = self._read_parts(parts[1:])
        unmatched, matched = (
            base.join(updates, list(self.keys), how)
            for how in ("left_anti", "left_semi")
        )
        return self.merge(matched.unionByName(updates)).unionByName(unmatched)

    def replace(self, rows: DataFrame, **metadata: Any) -> None:
        self._commit(self._latest(), [self._write_part(rows)], metadata)

    def add(self, rows: DataFrame, **metadata: Any) -> None:
        """Append the rows, or upsert them if ``merge`` is set. Upserted rows must be unique by key."""
        latest = self._latest()
        parts = [*latest.parts, self._write_part(rows)]
        self._commit(
            latest,
            self._compacted(parts) if len(parts) > self.max_parts else parts,
            metadata,
        )

    def unused_parts(self) -> list[str]:
        """Return superseded or uncommitted part folders. They are safe to delete once no job is using the table."""
        names = set(Storage(self.spark, self.path).names(f"{self.path}/parts")) - set(
            self._latest().parts
        )
        return [f"{self.path}/parts/{name}" for name in sorted(names)]

    def _latest(self) -> Commit:
        storage = Storage(self.spark, self.path)
        commit_files = [
            name
            for name in storage.names(f"{self.path}/commits")
            if name.endswith(".json")
        ]
        if not commit_files:
            return Commit(0, [], {})
        return Commit(
            **json.loads(storage.read(f"{self.path}/commits/{max(commit_files)}"))
        )

    def _read_parts(self, parts: list[str]) -> DataFrame:
        if not parts:
            return create_manifest_df(self.spark, [], self.schema)
        return Parquet(self.schema).read(
            self.spark, [f"{self.path}/parts/{part}" for part in parts]
        )

    def _write_part(self, rows: DataFrame) -> str:
        part = generate_unique_name()
        rows.write.parquet(f"{self.path}/parts/{part}")
        return part

    def _compacted(self, parts: list[str]) -> list[str]:
        parts_to_compact, n_files = select_parts_to_compact(
            self.spark, f"{self.path}/parts", parts
        )
        rows = (
            self.merge(self._read_parts(parts_to_compact))
            if self.merge
            else self._read_parts(parts_to_compact)
        )
        return (
            [*parts[: -len(parts_to_compact)], self._write_part(rows.coalesce(n_files))]
            if parts_to_compact
            else parts
        )

    def _commit(
        self, latest: Commit, parts: list[str], metadata: dict[str, Any]
    ) -> None:
        commit = Commit(latest.number + 1, parts, latest.note | metadata)
        commit_file = f"{self.path}/commits/{commit.number:010d}.json"
        Storage(self.spark, self.path).create_whole(
            commit_file, json.dumps(vars(commit)).encode()
        )
