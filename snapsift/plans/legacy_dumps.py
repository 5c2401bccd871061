"""Jobs for deployments that still have legacy ``line^hash`` dumps. The legacy dumps are never modified."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsift.functions.fingerprints import digest_to_hex
from snapsift.keys import SNAPSHOT, Run, Snapshot
from snapsift.layout import (
    FINGERPRINT_FOLDER,
    MARKER_FILE,
    QUARANTINE_FOLDER,
    Area,
    Layout,
)
from snapsift.operators import legacy
from snapsift.operators.timeline import filter_by_snapshots
from snapsift.runtime.manifests import collect_snapshots, count_by_snapshot
from snapsift.runtime.scratch import interim_table
from snapsift.runtime.storage import Storage, map_concurrently
from snapsift.sources import folders
from snapsift.sources.backups import Backups, write_backups
from snapsift.sources.deltas import Delivery, deliver_or_raise
from snapsift.sources.dumps import read_dump_signatures
from snapsift.sources.file_sizing import measure_volumes, spread_over_tasks
from snapsift.sources.formats import GZIP_TEXT, Parquet
from snapsift.sources.input_records import InputRecord, write_input_records

FINGERPRINT_SET_FORMAT = Parquet("digest binary, copies bigint")
_SET_ROW_BYTES = 40
# Sentinel signature that matches no backup, so a rerun recomputes legacy-hash deltas from the backups.
_LEGACY_HASHES = "old hashes"


def list_committed_legacy_dumps(
    spark: SparkSession, area: Area, snapshots: Collection[Snapshot]
) -> list[Snapshot]:
    """Return the snapshots that have a committed text dump, excluding Parquet dumps in the same area."""
    storage = Storage(spark, area.root)
    candidates = sorted(
        folders.find_existing_folders(spark, area, snapshots)
        - read_dump_signatures(spark, area, snapshots).keys()
    )
    listings = map_concurrently(
        lambda snapshot: storage.file_names(area.folder(snapshot)), candidates
    )
    return [
        snapshot
        for snapshot, names in zip(candidates, listings, strict=True)
        if MARKER_FILE in names and not any(name.endswith(".parquet") for name in names)
    ]


def read_legacy_dumps(
    spark: SparkSession, area: Area, snapshots: Collection[Snapshot]
) -> DataFrame:
    """Read gzip text dumps, returning the snapshot columns and each raw row as ``framed``."""
    return folders.read_folders(spark, area, snapshots, GZIP_TEXT).withColumnRenamed(
        "line", "framed"
    )


def publish_by_legacy_hashes(backups: Backups, layout: Layout) -> dict[Snapshot, int]:
    """Publish a delta for each pair of legacy dumps on consecutive days, comparing hashes only.

    This reproduces the legacy output, including hash collisions; the backups only supply the headers.
    Empty, uncommitted and Parquet folders are ignored. Returns the number of distinct new hashes per
    delta, which is also written to its marker.
    """
    spark = backups.spark
    committed = list_committed_legacy_dumps(
        spark, layout.dumps, folders.list_folders(spark, layout.dumps)
    )
    with interim_table(
        legacy.new_hashes(read_legacy_dumps(spark, layout.dumps, committed)),
        "new-hashes",
    ) as hash_diff:
        targets = collect_snapshots(hash_diff.where(F.col("old_hash").isNull()))
        hashes = filter_by_snapshots(hash_diff.dropna(), targets)
        new_hash_counts = count_by_snapshot(hashes)
        counts = dict.fromkeys(targets, 0) | new_hash_counts
        curr_dumps = read_legacy_dumps(spark, layout.dumps, new_hash_counts)
        with interim_table(
            legacy.lookup_lines_by_hash(curr_dumps, hashes), "deltas"
        ) as deltas:
            measured = measure_volumes(deltas, Snapshot, counts)
            volumes = {
                target: measured[target]._replace(n_entries=count)
                for target, count in counts.items()
            }
            deliver_or_raise(
                Delivery(deltas, layout.sinks, volumes, backups.headers(targets))
            )
    records = {
        target: InputRecord(
            Run.nightly(target).prev_date, _LEGACY_HASHES, _LEGACY_HASHES
        )
        for target in targets
    }
    write_input_records(spark, layout.deltas, records)
    return counts


def migrate_dumps(dumps: DataFrame, root: str) -> list[Snapshot]:
    """Convert legacy dumps into portable fingerprint sets under ``{root}/{date}F/{schema}/{table}/``.

    Invalid rows are quarantined unchanged in ``{root}/{date}Q/{schema}/{table}/``. They are written first, so a
    committed set implies a complete quarantine. Returns the migrated snapshots.
    """
    invalid_df = legacy.get_invalid_rows(dumps).withColumnRenamed("framed", "line")
    write_backups(invalid_df, {}, Area(root, QUARANTINE_FOLDER))
    area = Area(root, FINGERPRINT_FOLDER)
    sizes = {
        snapshot: n_rows * _SET_ROW_BYTES
        for snapshot, n_rows in count_by_snapshot(dumps).items()
    }
    fingerprints_df = spread_over_tasks(legacy.fingerprint_sets(dumps), sizes)
    folders.write_folders(fingerprints_df, area, sizes, FINGERPRINT_SET_FORMAT)
    folders.commit_folders(dumps.sparkSession, area, dict.fromkeys(sizes, b""))
    return sorted(sizes)


def read_fingerprint_sets(
    spark: SparkSession, root: str, snapshots: Collection[Snapshot]
) -> DataFrame:
    """Read migrated dumps, returning the snapshot columns, ``fp`` and ``copies``."""
    df = folders.read_folders(
        spark, Area(root, FINGERPRINT_FOLDER), snapshots, FINGERPRINT_SET_FORMAT
    )
    return df.select(*SNAPSHOT, digest_to_hex("digest").alias("fp"), "copies")
