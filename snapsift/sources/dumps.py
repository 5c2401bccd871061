"""Hashed dumps: each backup is stored once as Parquet, with a digest for every line.

One day's dump is reused as the previous side of the next day's comparison, which only needs its digests.
A dump's marker file holds the signature of its source backup, so a dump that was only partially written or
that predates a late-arriving file is never reused.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from snapsift.errors import MissingBackupError
from snapsift.functions.fingerprints import digest, is_short
from snapsift.keys import RUN_SCHEMA, SNAPSHOT, Run, Snapshot, required_snapshots
from snapsift.layout import MARKER_FILE, Area
from snapsift.operators.compare import compare_history
from snapsift.operators.delta import get_delta_counts, counted_delta_by_digest
from snapsift.runtime.manifests import create_manifest_df
from snapsift.sources import folders
from snapsift.sources.backups import Backups, Inventory
from snapsift.sources.formats import Parquet

DUMP_FORMAT = Parquet("line string, digest binary")

_MARKER_PREFIX = b"sha256 "


def _encode_marker(inventory: Inventory) -> bytes:
    return _MARKER_PREFIX + f"{inventory.signature}\n".encode()


def read_dump_signatures(
    spark: SparkSession, area: Area, snapshots: Collection[Snapshot]
) -> dict[Snapshot, str]:
    """Return the source backup signature for each snapshot that has a complete dump in this format."""
    markers = folders.read_sidecars(spark, area, snapshots, MARKER_FILE)
    valid_markers = {
        snapshot: marker
        for snapshot, marker in markers.items()
        if marker.startswith(_MARKER_PREFIX)
    }
    return {
        snapshot: marker.removeprefix(_MARKER_PREFIX).decode().strip()
        for snapshot, marker in valid_markers.items()
    }


def refresh_dumps(
    backups: Backups, area: Area, inventory: Mapping[Snapshot, Inventory]
) -> list[Snapshot]:
    """Write any missing, incomplete or stale dumps and return their snapshots."""
    spark = backups.spark
    markers = folders.read_sidecars(spark, area, inventory, MARKER_FILE)
    stale = {
        snapshot: entry
        for snapshot, entry in inventory.items()
        if markers.get(snapshot) != _encode_marker(entry)
    }
    if stale:
        folders.write_folders(
            backups.lines_to_copy(stale).withColumn("digest", digest("line")),
            area,
            stale,
            DUMP_FORMAT,
        )
        folders.commit_folders(
            spark,
            area,
            {snapshot: _encode_marker(entry) for snapshot, entry in stale.items()},
        )
    return sorted(stale)


def ensure_dumps(
    backups: Backups, area: Area, snapshots: Collection[Snapshot]
) -> list[Snapshot]:
    """Run ``refresh_dumps`` for the given snapshots. Raises before writing anything if a backup is missing."""
    inventory = backups.inventory(snapshots)
    if missing := sorted(set(snapshots) - inventory.keys()):
        raise MissingBackupError(f"no backup for {missing}")
    return refresh_dumps(backups, area, inventory)


def read_dumps(
    spark: SparkSession, area: Area, snapshots: Collection[Snapshot]
) -> DataFrame:
    """Read the dumps, returning the snapshot columns, ``line`` and ``digest``."""
    return folders.read_folders(spark, area, snapshots, DUMP_FORMAT)


def diff_dumps(
    spark: SparkSession,
    area: Area,
    runs: Collection[Run],
    earlier_area: Area | None = None,
) -> DataFrame:
    """Compute each run's delta counts using only the dumps. An integer ID replaces the run key in the shuffle.

    If ``earlier_area`` is given, previous snapshots are read from it. Any Parquet folders with a ``digest`` will do.

    When most dumps are both a previous and a current side, as in a history, each line would be shuffled with two
    digests. In that case short lines are compared by value instead, and adjacent runs share one shuffle.
    """
    runs = sorted(set(runs))
    prev_dumps = folders.read_numbered_folders(
        spark, earlier_area or area, [run.prev for run in runs], DUMP_FORMAT
    )
    curr_dumps = folders.read_numbered_folders(
        spark, area, [run.curr for run in runs], DUMP_FORMAT
    )
    run_lookup = create_manifest_df(
        spark, [(i, *run) for i, run in enumerate(runs)], f"folder_no int, {RUN_SCHEMA}"
    )

    def diff_by_digest(prev: DataFrame, curr: DataFrame) -> DataFrame:
        delta_counts = counted_delta_by_digest(
            prev.drop(*SNAPSHOT), curr.drop(*SNAPSHOT)
        )
        return delta_counts.join(run_lookup, "folder_no").drop("folder_no")

    shared_snapshots = {run.prev for run in runs} & {run.curr for run in runs}
    if (earlier_area or area) != area or 2 * len(shared_snapshots) <= len(runs):
        return diff_by_digest(prev_dumps, curr_dumps)
    is_short_line = is_short("line")
    short_line_delta = get_delta_counts(
        compare_history(
            read_dumps(spark, area, required_snapshots(runs)).where(is_short_line), runs
        )
    )
    return diff_by_digest(
        prev_dumps.where(~is_short_line), curr_dumps.where(~is_short_line)
    ).unionByName(short_line_delta)
