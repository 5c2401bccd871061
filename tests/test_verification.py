"""Tests for verifying published deltas against their source backups."""

from pathlib import Path

from snapsift.keys import Run
from snapsift.layout import HEADER_FILE, MARKER_FILE
from snapsift.operators.quality import find_resent_files
from snapsift.plans.runs import DeltaJob
from snapsift.plans.verification import verify_deltas
from snapsift.runtime.manifests import create_manifest_df
from snapsift.sources.backups import BackupFolders
from tests.support import (
    to_multiset,
    file_states,
    write_backup_file,
    write_header_file,
    snap,
)


def test_verify_deltas_reports_each_failure_type_and_writes_nothing(
    spark, layout, tmp_path
):
    tables = [
        "sound",
        "unmarked",
        "late",
        "padded",
        "miscounted",
        "headless",
        "unpublished",
        "unknown",
    ]
    for table in tables[:-1]:
        write_backup_file(layout.backups, snap(4, table), ["old"])
        write_backup_file(layout.backups, snap(5, table), ["old", "new", "new"])
        write_header_file(layout.backups, snap(5, table), "id")
    backups = BackupFolders(spark, layout.backups)
    runs = [Run.nightly(snap(5, table)) for table in tables]
    DeltaJob(backups, layout).publish(runs[:-2])
    # Inject synthetic faults for verification to detect.
    Path(layout.deltas.file(snap(5, "unmarked"), MARKER_FILE)).unlink()
    write_backup_file(layout.backups, snap(5, "late"), ["new", ""], "late.txt")
    write_backup_file(layout.deltas, snap(5, "padded"), ["new", "old"], "extra.gz")
    write_backup_file(layout.deltas, snap(5, "miscounted"), ["2"], MARKER_FILE)
    Path(layout.deltas.file(snap(5, "headless"), HEADER_FILE)).unlink()
    files_before = file_states(tmp_path)

    assert to_multiset(
        verify_deltas(backups, layout.deltas, runs).drop("snap_date", "schema_name")
    ) == to_multiset(
        [
            ("sound", 0, 0, "ok"),
            ("unmarked", 0, 0, "no_marker"),
            ("late", 2, 0, "wrong_lines"),
            ("padded", 0, 2, "wrong_lines"),
            ("miscounted", 0, 0, "wrong_count"),
            ("headless", 0, 0, "wrong_header"),
            ("unpublished", 2, 0, "no_marker"),
            ("unknown", None, None, "no_backup"),
        ]
    )
    assert file_states(tmp_path) == files_before


def test_resent_file_must_match_lines_and_counts_of_earlier_file_in_same_snapshot(
    spark,
):
    files = {
        (1, "z", 1): "aab",
        (1, "y", 2): "aba",
        (1, "x", 3): "baa",
        (1, "w", 4): "ab",
        (2, "v", 5): "aab",
    }
    rows = [
        (*snap(day), name, arrived_at, line)
        for (day, name, arrived_at), lines in files.items()
        for line in lines
    ]
    schema = "snap_date date, schema_name string, table_name string, file_name string, arrived_at int, line string"
    assert to_multiset(
        find_resent_files(create_manifest_df(spark, rows, schema))
    ) == to_multiset((*snap(1), name, "z", 3) for name in "yx")
