"""Tests for multi-table, multi-day jobs: failures, restarts, late files, run requests and backfills."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from snapsift.errors import ManifestTooLargeError, MissingBackupError
from snapsift.keys import TABLE, Run
from snapsift.layout import HEADER_FILE, MARKER_FILE, WEEK_FOLDER, Area
from snapsift.plans import runs
from snapsift.plans.backfill import backfill, catch_up, compact_weeks
from snapsift.plans.daily_batch import publish_batch, publish_history
from snapsift.plans.late_files import rerun_stale
from snapsift.plans.requests import process_requests
from snapsift.runtime import manifests
from snapsift.runtime.storage import Storage
from snapsift.sources.backups import BackupFolders, BackupTable
from snapsift.sources.folders import list_folders
from snapsift.sources.tables import SCHEMAS
from tests.support import (
    create_backup_table,
    to_multiset,
    file_states,
    create_headers_df,
    create_history_df,
    march,
    read_published_lines,
    write_backup_file,
    write_header_file,
    read_sidecar,
    snap,
)


class SimulatedCrash(BaseException):
    """Simulates process termination. Exception handlers in the library must not swallow it."""


def write_two_daily_backups(layout, *tables):
    for table in tables:
        write_backup_file(layout.backups, snap(4, table), ["old"])
        write_backup_file(layout.backups, snap(5, table), ["old", f"new in {table}"])


def run_batch_and_get_statuses(spark, layout, tables, **options):
    report_df = publish_batch(
        spark, [f"s.{table}" for table in tables], layout, march(6), **options
    )
    return [row.status for row in report_df.collect()]


def test_failed_table_gets_no_marker_and_does_not_block_other_tables(spark, layout):
    write_two_daily_backups(layout, "a", "b", "c")
    # Simulate a corrupt gzip file.
    Path(layout.backups.file(snap(5, "b"), "broken.gz")).write_bytes(b"not gzip")

    assert run_batch_and_get_statuses(spark, layout, "abc") == [
        "published",
        "failed",
        "published",
    ]
    assert list_folders(spark, layout.deltas) == [snap(5, "a"), snap(5, "c")]
    assert read_published_lines(layout.deltas, snap(5, "c")) == ["new in c"]
    assert not list(Path(layout.input_root).glob("_staging*"))


def test_large_tables_run_in_separate_jobs_and_held_tables_are_skipped(
    spark, layout, monkeypatch
):
    monkeypatch.setattr(runs, "OWN_JOB_BYTES", 100)
    write_two_daily_backups(layout, "a", "b", "c", "d")
    write_backup_file(layout.backups, snap(5, "a"), ["bulk"] * 100, "part-1.txt")
    group_sizes, original_diff = [], runs.diff_dumps
    monkeypatch.setattr(
        runs,
        "diff_dumps",
        lambda *args: group_sizes.append(len(args[2])) or original_diff(*args),
    )

    assert run_batch_and_get_statuses(spark, layout, "abcd", held={snap(4, "d")}) == [
        "published"
    ] * 3 + ["held"]
    assert sorted(group_sizes) == [1, 2]
    assert read_published_lines(layout.deltas, snap(5, "a")) == ["bulk"] * 100 + [
        "new in a"
    ]


def test_resumed_batch_publishes_remaining_folders_without_rewriting_completed_ones(
    spark, layout, tmp_path, monkeypatch
):
    layout = replace(layout, dup_root=f"{tmp_path}/drop")
    primary, duplicate = layout.sinks
    write_two_daily_backups(layout, "a", "b")
    original_create_whole = Storage.create_whole

    def crash_before_last_marker(storage, path, content):
        if path == duplicate.file(snap(5, "b"), MARKER_FILE):
            raise SimulatedCrash
        original_create_whole(storage, path, content)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Storage, "create_whole", crash_before_last_marker)
        run_batch_and_get_statuses(spark, layout, "ab")
    completed_states = file_states(primary.path("20240305T")) | file_states(
        duplicate.folder(snap(5, "a"))
    )

    assert run_batch_and_get_statuses(spark, layout, "ab", resume=True) == [
        "kept",
        "published",
    ]
    assert read_published_lines(duplicate, snap(5, "b")) == ["new in b"]
    states_after_resume = file_states(tmp_path)
    assert completed_states.items() <= states_after_resume.items()

    assert run_batch_and_get_statuses(spark, layout, "ab", resume=True) == [
        "kept",
        "kept",
    ]
    assert file_states(tmp_path) == states_after_resume


def test_folder_skipped_on_resume_is_stale_if_late_file_arrived(
    spark, layout, tmp_path
):
    write_two_daily_backups(layout, "a")
    run_batch_and_get_statuses(spark, layout, "a")
    write_backup_file(layout.backups, snap(5, "a"), ["late"], "part-1.txt")
    layout = replace(layout, dup_root=f"{tmp_path}/drop")
    assert run_batch_and_get_statuses(spark, layout, "a", resume=True) == ["published"]

    nightly_runs = [Run.nightly(snap(5, "a"))]
    assert read_published_lines(layout.deltas, snap(5, "a")) == ["new in a"]
    assert (
        runs.DeltaJob(BackupFolders(spark, layout.backups), layout).stale(nightly_runs)
        == nightly_runs
    )


def test_publish_history_reads_each_backup_exactly_once(spark, layout, monkeypatch):
    for day, lines in {1: ["a"], 2: ["a", "b"], 4: ["a"], 7: ["alone"]}.items():
        write_backup_file(layout.backups, snap(day), lines)
    write_header_file(layout.backups, snap(3), "id")
    reads, original_lines = [], BackupFolders.lines
    monkeypatch.setattr(
        BackupFolders,
        "lines",
        lambda self, snapshots: reads.extend(snapshots)
        or original_lines(self, snapshots),
    )

    manifest_df = publish_history(
        BackupFolders(spark, layout.backups), layout, days_per_pass=1
    ).drop(*TABLE)
    assert sorted(reads) == [snap(day) for day in (1, 2, 3, 4, 7)]
    assert sorted(map(tuple, manifest_df.collect())) == [
        (march(1), "missing_prev", 1, None, None),
        (march(2), "published", 2, 1, 1),
        (march(3), "published", 0, 0, 0),
        (march(4), "published", 1, 1, 1),
        (march(7), "missing_prev", 1, None, None),
    ]


def test_late_file_rebuilds_only_its_dump_and_two_dependent_deltas(spark, layout):
    for day, lines in {1: ["a"], 2: ["a"], 3: ["a", "late"], 4: ["a", "d"]}.items():
        write_backup_file(layout.backups, snap(day), lines)
    backups = BackupFolders(spark, layout.backups)
    nightly_runs = [Run.nightly(snap(day)) for day in (2, 3, 4)]
    runs.DeltaJob(backups, layout).publish(nightly_runs)
    unaffected_folders = [
        layout.deltas.folder(snap(4)),
        *(layout.dumps.folder(snap(day)) for day in (1, 3, 4)),
    ]
    states_before = [file_states(folder) for folder in unaffected_folders]

    write_backup_file(layout.backups, snap(2), ["late", "late"], "part-1.txt")
    corrections_df = rerun_stale(
        backups, layout, nightly_runs, layout.deltas.path("corrections")
    )
    assert to_multiset(corrections_df) == to_multiset(
        [(*snap(2), "late", 0, 2), (*snap(3), "late", 1, 0)]
    )
    assert [file_states(folder) for folder in unaffected_folders] == states_before
    assert runs.DeltaJob(backups, layout).stale(nightly_runs) == []


def test_highest_successful_request_id_takes_precedence_for_same_folder(spark, layout):
    for day, lines in {1: ["a"], 2: ["a", "b"], 3: ["a", "b", "c"]}.items():
        write_backup_file(layout.backups, snap(day), lines)
    rows = [
        (request_id, datetime(2024, 3, 3), "in", "out", "s", "t", prev_id, None, None)
        for request_id, prev_id in {
            1: "20240301",
            2: None,
            3: "20240301",
            4: "20240101",
        }.items()
    ]
    requests_df = manifests.create_manifest_df(spark, rows, SCHEMAS["run_requests"])
    results_df = process_requests(
        requests_df, BackupFolders(spark, layout.backups), layout
    )
    assert to_multiset(
        results_df.select("request_id", "status", "n_new_rows")
    ) == to_multiset(
        [(1, "done", 2), (2, "done", 1), (3, "done", 2), (4, "missing_prev", None)]
    )
    assert read_published_lines(layout.deltas, snap(3)) == ["b", "c"]
    assert read_sidecar(layout.deltas, snap(3), MARKER_FILE) == "2\n"


def test_strict_backfill_raises_if_previous_backup_is_missing(spark, layout):
    backups = create_backup_table(
        spark, {snap(1): ["a"], snap(3): ["a"], snap(4): ["a", "b"]}
    )
    with pytest.raises(MissingBackupError):
        backfill(backups, layout, since=march(2), strict=True)
    assert not Path(layout.output_root).exists()
    assert backfill(backups, layout, since=march(4), strict=True) == [snap(4)]
    assert read_published_lines(layout.deltas, snap(4)) == ["b"]


def test_backfill_overwrites_single_day_without_modifying_others(spark, layout):
    backfill(create_backup_table(spark, {snap(1): ["a"], snap(2): ["a", "b"]}), layout)
    first_day_states = file_states(layout.deltas.folder(snap(1)))
    backfill(
        create_backup_table(spark, {snap(1): ["a"], snap(2): ["a"]}),
        layout,
        since=march(2),
    )
    assert read_published_lines(layout.deltas, snap(2)) == []
    assert file_states(layout.deltas.folder(snap(1))) == first_day_states


def test_catch_up_publishes_only_first_day_after_gap(spark, layout):
    history = {snap(1): ["a"], snap(2): ["b"], snap(5): ["a", "a", "b"], snap(6): ["c"]}
    catch_up(create_backup_table(spark, history, {snap(5): "id"}), layout)
    assert list_folders(spark, layout.deltas) == [snap(5)]
    assert read_published_lines(layout.deltas, snap(5)) == ["a", "a"]
    assert [
        read_sidecar(layout.deltas, snap(5), name)
        for name in (HEADER_FILE, MARKER_FILE)
    ] == ["id\n", "1\n"]


def test_table_based_jobs_run_on_backup_folders(spark, layout):
    for day, lines in {-3: ["too early"], 1: ["a"], 4: ["a", "b"]}.items():
        write_backup_file(layout.backups, snap(day), lines)
    write_header_file(layout.backups, snap(4), "id")
    tables = BackupFolders(spark, layout.backups).as_tables(since=march(1))
    assert catch_up(BackupTable.of(*tables), layout) == [Run(*snap(4), march(1))]
    assert read_published_lines(layout.deltas, snap(4)) == ["b"]
    assert read_sidecar(layout.deltas, snap(4), HEADER_FILE) == "id\n"


def test_folder_calendar_does_not_read_backup_files(spark, layout):
    # Simulate corrupt gzip files, which would fail if read.
    for day in (1, 2, 4):
        write_backup_file(layout.backups, snap(day), [], "broken.gz").write_bytes(
            b"not gzip"
        )
    calendar_df = BackupFolders(spark, layout.backups).calendar()
    assert to_multiset(calendar_df.select("prev_date", "consecutive")) == to_multiset(
        [(None, False), (march(1), True), (march(2), False)]
    )


def test_weekly_delta_contains_new_lines_as_of_end_of_week(spark, tmp_path):
    area = Area(str(tmp_path), WEEK_FOLDER)
    monday = snap(4)
    lines_df = create_history_df(
        spark,
        {
            snap(3): ["a"],
            monday: ["a", "brief", "kept"],
            snap(5): ["a", "kept", "kept"],
        },
    )
    compact_weeks(
        lines_df, create_headers_df(spark, {monday: "early", snap(5): "late"}), area
    )
    assert list_folders(spark, area) == [monday]
    assert read_published_lines(area, monday) == ["kept", "kept"]
    assert [
        read_sidecar(area, monday, name) for name in (HEADER_FILE, MARKER_FILE)
    ] == ["late\n", "1\n"]


def test_oversized_manifest_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(manifests, "MAX_ENTRIES", 3)
    assert len(manifests.collect_manifest(spark.range(3))) == 3
    with pytest.raises(ManifestTooLargeError):
        manifests.collect_manifest(spark.range(4))
