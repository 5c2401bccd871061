"""Tests for the single-table job and its dumps, run against the local filesystem."""

from dataclasses import replace
from pathlib import Path

import pytest

from snapsift.errors import MissingBackupError
from snapsift.keys import ONE_DAY, Run, Snapshot, today
from snapsift.layout import HEADER_FILE, MARKER_FILE
from snapsift.plans.table_job import publish_removed, publish_table
from snapsift.runtime.storage import Storage
from snapsift.sources import backups, dumps
from snapsift.sources.backups import BackupFolders
from snapsift.sources.deltas import read_deltas
from tests.awkward_site import BOM
from tests.support import (
    to_multiset,
    file_states,
    march,
    read_published_lines,
    write_backup_file,
    write_header_file,
    read_sidecar,
    snap,
)

PREV, CURR = snap(4), snap(5)


def run_job(spark, layout):
    return publish_table(
        spark,
        layout.input_root,
        layout.output_root,
        "s",
        "t",
        march(4),
        march(5),
        layout.dup_root,
    )


def dump(spark, layout, *snapshots):
    return dumps.ensure_dumps(
        BackupFolders(spark, layout.backups), layout.dumps, snapshots
    )


def read_dump_lines(spark, layout, snapshot):
    return sorted(
        row.line for row in dumps.read_dumps(spark, layout.dumps, [snapshot]).collect()
    )


def test_publishes_new_lines_verbatim_including_duplicates(spark, layout):
    new_lines = [
        "has^caret,2",
        "two^5^x",
        '"unbalanced',
        "",
        "",
        "  padded ",
        "back\\slash",
        "NULL",
        "Old",
    ]
    write_backup_file(layout.backups, PREV, ["old", "removed"], "part-0.gz")
    write_header_file(layout.backups, PREV, "former|header")
    write_backup_file(layout.backups, CURR, ["old", "old", *new_lines[:4]])
    write_backup_file(layout.backups, CURR, new_lines[4:], "part-1.txt.gz")
    write_header_file(layout.backups, CURR, "id|name")
    for name in (".log", "_a=b", "_temporary/part-9.txt"):
        write_backup_file(layout.backups, CURR, ["not data"], name)

    assert run_job(spark, layout) == (9, 8)
    assert read_published_lines(layout.deltas, CURR) == sorted(new_lines)
    assert read_sidecar(layout.deltas, CURR, HEADER_FILE) == "id|name\n"
    assert read_sidecar(layout.deltas, CURR, MARKER_FILE) == "8\n"
    assert Path(layout.output_root, "20240305T/s/t").is_dir()
    assert Path(layout.input_root, "20240304H/s/t", MARKER_FILE).exists()


def test_identical_backups_for_yesterday_and_today_produce_empty_delta(spark, layout):
    current = Snapshot(today(), "s", "t")
    for snapshot in (current, current._replace(snap_date=current.snap_date - ONE_DAY)):
        write_backup_file(layout.backups, snapshot, ["same"])

    assert publish_table(spark, layout.input_root, layout.output_root, "s", "t") == (
        0,
        0,
    )
    assert read_published_lines(layout.deltas, current) == []
    assert read_sidecar(layout.deltas, current, MARKER_FILE) == "0\n"
    assert read_sidecar(layout.deltas, current, HEADER_FILE) is None


@pytest.mark.parametrize("present", [PREV, CURR])
def test_missing_backup_raises_and_writes_nothing(spark, layout, tmp_path, present):
    write_backup_file(layout.backups, present, ["a"])
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(MissingBackupError):
        run_job(spark, layout)
    with pytest.raises(MissingBackupError):
        dump(spark, layout, PREV, CURR)
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_overwrites_both_sinks_and_archives_previous_contents(spark, layout, tmp_path):
    layout = replace(layout, dup_root=f"{tmp_path}/drop")
    write_backup_file(layout.backups, PREV, ["a"])
    write_backup_file(layout.backups, CURR, ["b", "b"])
    for sink in layout.sinks:
        write_backup_file(sink, CURR, ["left over"], "former.gz")
        write_header_file(sink, CURR, "left over")

    for _ in range(2):
        run_job(spark, layout)
        for sink in layout.sinks:
            assert read_published_lines(sink, CURR) == ["b", "b"]
            assert read_sidecar(sink, CURR, HEADER_FILE) is None
            assert len(list(Path(sink.root, "_replaced").rglob("former.gz"))) == 1
    assert Path(tmp_path, "drop/s/t/20240305", MARKER_FILE).read_text() == "1\n"


def test_marker_is_written_after_data_and_header(spark, layout, monkeypatch):
    write_backup_file(layout.backups, PREV, ["a"])
    write_backup_file(layout.backups, CURR, ["b"])
    write_header_file(layout.backups, CURR, "id")
    states_before_marker = []
    original_create_whole = Storage.create_whole

    def spy_create_whole(storage, path, content):
        if path == layout.deltas.file(CURR, MARKER_FILE):
            sidecars = [
                read_sidecar(layout.deltas, CURR, name)
                for name in (HEADER_FILE, MARKER_FILE)
            ]
            states_before_marker.append(
                (read_published_lines(layout.deltas, CURR), *sidecars)
            )
        original_create_whole(storage, path, content)

    monkeypatch.setattr(Storage, "create_whole", spy_create_whole)
    run_job(spark, layout)
    assert states_before_marker == [(["b"], "id\n", None)]


def test_single_line_delta_preserves_leading_bom(spark, layout):
    write_backup_file(layout.backups, PREV, ["a"])
    write_backup_file(layout.backups, CURR, [f"{BOM}a", f"{BOM}b"])
    run_job(spark, layout)
    assert to_multiset(
        read_deltas(spark, layout.deltas, [CURR]).select("line")
    ) == to_multiset([(f"{BOM}b",)])


def test_removed_lines_are_published_separately_with_previous_header(spark, layout):
    write_backup_file(layout.backups, PREV, ["gone", "gone", "fewer", "fewer"])
    write_header_file(layout.backups, PREV, "earlier")
    write_backup_file(layout.backups, CURR, ["fewer", "new"])
    write_header_file(layout.backups, CURR, "later")

    assert publish_removed(
        BackupFolders(spark, layout.backups), layout, Run.nightly(CURR)
    ) == (2, 1)
    removed_area = layout.removed
    assert read_published_lines(removed_area, CURR) == ["gone", "gone"]
    assert [
        read_sidecar(removed_area, CURR, name) for name in (HEADER_FILE, MARKER_FILE)
    ] == ["earlier\n", "1\n"]
    assert not Path(layout.deltas.folder(CURR)).exists()


def test_complete_dump_of_unchanged_backup_is_not_rebuilt(spark, layout):
    write_backup_file(layout.backups, CURR, ["a"])
    assert dump(spark, layout, CURR) == [CURR]
    files_before = file_states(layout.dumps.folder(CURR))
    write_header_file(layout.backups, CURR, "sidecars are not input")
    assert dump(spark, layout, CURR) == []
    assert file_states(layout.dumps.folder(CURR)) == files_before


def test_dump_is_rebuilt_after_late_or_rewritten_file(spark, layout):
    write_backup_file(layout.backups, CURR, ["a"])
    dump(spark, layout, CURR)
    write_backup_file(layout.backups, CURR, ["late"], "part-1.txt")
    assert dump(spark, layout, CURR) == [CURR]
    write_backup_file(layout.backups, CURR, ["b"])
    assert dump(spark, layout, CURR) == [CURR]
    assert read_dump_lines(spark, layout, CURR) == ["b", "late"]


@pytest.mark.parametrize("has_marker", [False, True])
def test_incomplete_or_legacy_dump_is_rebuilt(spark, layout, has_marker):
    write_backup_file(layout.backups, CURR, ["a", "a"])
    write_backup_file(layout.dumps, CURR, ["a^1"], "part-00000.gz")
    if has_marker:
        write_backup_file(layout.dumps, CURR, [], MARKER_FILE)
    assert dump(spark, layout, CURR) == [CURR]
    assert read_dump_lines(spark, layout, CURR) == ["a", "a"]


def test_large_gzip_file_is_dumped_by_multiple_tasks(spark, layout, monkeypatch):
    monkeypatch.setattr(backups, "LARGE_GZIP_BYTES", 100)
    lines = sorted(map(str, range(500)))
    write_backup_file(layout.backups, CURR, lines, "all.gz")
    dump(spark, layout, CURR)
    assert read_dump_lines(spark, layout, CURR) == lines
    assert len(list(Path(layout.dumps.folder(CURR)).glob("*.parquet"))) > 1
