"""Lineage records for each delta: the dates and signatures of its two input backups.

Records are stored under ``{root}/_inputs/`` so that delta folders contain only the files receivers expect.
"""

import json
from collections.abc import Iterable, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession

from snapsift.keys import Run, Snapshot
from snapsift.layout import Area
from snapsift.runtime.storage import Storage, map_concurrently

INPUT_RECORDS = "_inputs"
# Sentinel value for the previous signature of an initial load.
NO_BACKUP = "none"


class InputRecord(NamedTuple):
    prev_date: date
    prev_signature: str
    curr_signature: str

    @classmethod
    def of(cls, run: Run, signatures: Mapping[Snapshot, str]) -> "InputRecord":
        return cls(
            run.prev_date, signatures.get(run.prev, NO_BACKUP), signatures[run.curr]
        )


def _path(delta_area: Area, snapshot: Snapshot) -> str:
    return delta_area.path(
        f"{INPUT_RECORDS}/{delta_area.relative_folder(snapshot)}.json"
    )


def write_input_records(
    spark: SparkSession, delta_area: Area, records: Mapping[Snapshot, InputRecord]
) -> None:
    storage = Storage(spark, delta_area.root)

    def write_record(snapshot: Snapshot) -> None:
        storage.write(
            _path(delta_area, snapshot),
            json.dumps(records[snapshot], default=str).encode(),
        )

    map_concurrently(write_record, records)


def read_input_records(
    spark: SparkSession, delta_area: Area, snapshots: Iterable[Snapshot]
) -> dict[Snapshot, InputRecord]:
    """Read the input record of each delta that has one. Partially written records are treated as missing."""
    storage = Storage(spark, delta_area.root)
    records = {}
    for snapshot, content in map_concurrently(
        lambda folder: (folder, storage.read(_path(delta_area, folder))), snapshots
    ):
        try:
            prev_date, *signatures = json.loads(content or b"")
        except ValueError:
            continue
        records[snapshot] = InputRecord(date.fromisoformat(prev_date), *signatures)
    return records


def find_initial_loads(
    spark: SparkSession, delta_area: Area, snapshots: Iterable[Snapshot]
) -> set[Snapshot]:
    """Return the snapshots that were intentionally published as full loads because they had no previous backup."""
    records = read_input_records(spark, delta_area, snapshots)
    return {
        snapshot
        for snapshot, record in records.items()
        if record.prev_signature == NO_BACKUP
    }
