"""Tests for the files written by jobs that process legacy ``line^hash`` dumps."""

from pathlib import Path

import pytest

from snapsift.errors import MissingBackupError
from snapsift.keys import Run
from snapsift.layout import HEADER_FILE, MARKER_FILE, QUARANTINE_FOLDER, Area
from snapsift.plans.cutover import publish_from_dumps
from snapsift.plans.legacy_dumps import (
    migrate_dumps,
    publish_by_legacy_hashes,
    read_legacy_dumps,
)
from snapsift.plans.runs import DeltaJob
from snapsift.plans.table_job import publish_table
from snapsift.sources.backups import BackupFolders
from snapsift.sources.folders import list_folders
from snapsift.sources.input_records import read_input_records
from tests.support import (
    file_states,
    march,
    read_published_lines,
    write_backup_file,
    write_header_file,
    write_backup_with_marker,
    read_sidecar,
    snap,
)


def test_markers_record_new_hash_count_including_zero(spark, layout):
    write_backup_with_marker(layout.dumps, snap(1), ["old^1"])
    write_backup_with_marker(
        layout.dumps, snap(2), ["lost^1", "old^2", "a^b^2", "a^b^2", "garbled^x"]
    )
    write_backup_with_marker(layout.dumps, snap(3), ["old^2"])

    write_header_file(layout.backups, snap(2), "id")
    assert publish_by_legacy_hashes(BackupFolders(spark, layout.backups), layout) == {
        snap(2): 1,
        snap(3): 0,
    }
    assert list_folders(spark, layout.deltas) == [snap(2), snap(3)]
    assert read_published_lines(layout.deltas, snap(2)) == ["a^b", "a^b", "old"]
    assert [read_sidecar(layout.deltas, snap(day), MARKER_FILE) for day in (2, 3)] == [
        "1\n",
        "0\n",
    ]
    assert [read_sidecar(layout.deltas, snap(day), HEADER_FILE) for day in (2, 3)] == [
        "id\n",
        None,
    ]
    assert read_input_records(spark, layout.deltas, [snap(2)])[
        snap(2)
    ].prev_date == march(1)


def test_migration_quarantines_invalid_rows_without_modifying_legacy_dumps(
    spark, layout
):
    invalid_lines = ["", "no caret", "no caret", "plus^+1"]
    write_backup_with_marker(layout.dumps, snap(1), ["a^1", *invalid_lines])
    states_before = file_states(layout.input_root)

    assert migrate_dumps(
        read_legacy_dumps(spark, layout.dumps, [snap(1)]), layout.output_root
    ) == [snap(1)]
    assert (
        read_published_lines(Area(layout.output_root, QUARANTINE_FOLDER), snap(1))
        == invalid_lines
    )
    assert file_states(layout.input_root) == states_before


def test_empty_or_uncommitted_previous_dump_is_treated_as_missing(spark, layout):
    Path(layout.dumps.folder(snap(1, "left over"))).mkdir(parents=True)
    write_backup_file(layout.dumps, snap(1, "unsealed"), ["a^1"], "part-0.gz")
    write_backup_with_marker(layout.dumps, snap(1, "no rows"), [])
    for table in ("left over", "unsealed", "no rows"):
        write_backup_with_marker(layout.dumps, snap(2, table), ["a^1", "b^2"])
    assert publish_by_legacy_hashes(BackupFolders(spark, layout.backups), layout) == {}
    assert list_folders(spark, layout.deltas) == []


def test_parquet_dumps_are_never_read_as_text(spark, layout):
    write_backup_file(layout.backups, snap(1), ["a"])
    write_backup_file(layout.backups, snap(2), ["a", "b"])
    publish_table(
        spark, layout.input_root, layout.output_root, "s", "t", march(1), march(2)
    )
    assert publish_by_legacy_hashes(BackupFolders(spark, layout.backups), layout) == {}
    assert read_published_lines(layout.deltas, snap(2)) == ["b"]


def test_cutover_run_uses_legacy_dump_and_next_run_uses_new_dump(spark, layout):
    def publish(day, **options):
        roots = layout.input_root, layout.output_root
        return publish_table(
            spark, *roots, "s", "t", march(day - 1), march(day), **options
        )

    write_backup_with_marker(layout.dumps, snap(1), ["old^7", "a^b^7", "garbled^x"])
    legacy_dump_states = file_states(layout.dumps.folder(snap(1)))
    backup_file = write_backup_file(
        layout.backups, snap(2), ["old", "a^b", "garbled", "new", "new"]
    )
    with pytest.raises(MissingBackupError):
        publish(2)
    assert publish(2, from_dump=True) == (3, 2)
    assert read_published_lines(layout.deltas, snap(2)) == ["garbled", "new", "new"]
    assert read_published_lines(
        Area(layout.input_root, QUARANTINE_FOLDER), snap(1)
    ) == ["garbled^x"]
    assert file_states(layout.dumps.folder(snap(1))) == legacy_dump_states

    backup_file.unlink()
    backup_file.parent.rmdir()
    write_backup_file(layout.backups, snap(3), ["new", "newer"])
    assert publish(3, from_dump=True) == (1, 1)


def test_tables_without_usable_dump_are_rejected_and_do_not_block_others(spark, layout):
    write_backup_with_marker(layout.dumps, snap(1, "sound"), ["a^1"])
    write_backup_with_marker(layout.dumps, snap(1, "invalid"), ["a^x"])
    write_backup_file(layout.dumps, snap(1, "unsealed"), ["a^1"], "part-0.gz")
    write_backup_with_marker(layout.dumps, snap(1, "damaged"), [])
    # Simulate a corrupt gzip file.
    Path(layout.dumps.file(snap(1, "damaged"), "part-0.gz")).write_bytes(b"not gzip")
    expected = {
        "sound": "published",
        "invalid": "missing_prev",
        "unsealed": "missing_prev",
        "damaged": "failed",
    }
    for table in expected:
        write_backup_file(layout.backups, snap(2, table), ["a", "b"])

    job = DeltaJob(BackupFolders(spark, layout.backups), layout)
    outcomes = publish_from_dumps(
        job, [Run.nightly(snap(2, table)) for table in expected]
    )
    assert {
        run.table_name: outcome.status for run, outcome in outcomes.items()
    } == expected
    assert list_folders(spark, layout.deltas) == [snap(2, "sound")]
    assert read_sidecar(layout.dumps, snap(2, "invalid"), MARKER_FILE)
