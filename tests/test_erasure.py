"""Tests for account erasure. All account data is synthetic."""

import gzip
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from snapsift.errors import IncompleteStoreError
from snapsift.keys import Run
from snapsift.layout import HEADER_FILE, MARKER_FILE, Kind
from snapsift.plans import erasure
from snapsift.plans.runs import DeltaJob
from snapsift.sources.backups import BackupFolders
from snapsift.sources.file_sizing import BYTE_ORDER_MARK
from snapsift.sources.folders import Staging
from tests.support import (
    to_multiset,
    file_states,
    read_published_lines,
    write_backup_file,
    write_header_file,
    write_backup_with_marker,
    settings,
    read_sidecar,
    snap,
)


def read_file_text(file):
    if file.suffix == ".parquet":
        return str(pq.read_table(file).to_pylist())
    return (
        gzip.decompress(file.read_bytes())
        if file.suffix == ".gz"
        else file.read_bytes()
    ).decode(errors="replace")


def test_retried_erasure_leaves_closed_accounts_only_in_reported_superseded_copies(
    spark, layout, tmp_path, monkeypatch
):
    layout = replace(layout, dup_root=f"{tmp_path}/drop")
    history = {
        snap(1, "accounts"): ("account|name", ["1|kept", "2|secret"]),
        snap(2, "accounts"): ("account|name", ["1|kept"]),
        snap(1, "orders"): ("id|account", ["2|1", "2"]),
        snap(2, "orders"): ("id|account", ["2|1", "secret|2", "secret|2", "new|1"]),
    }
    for snapshot, (header, lines) in history.items():
        write_backup_file(layout.backups, snapshot, lines)
        write_header_file(layout.backups, snapshot, header)
    nightly_runs = [Run.nightly(snap(2, table)) for table in ("accounts", "orders")]
    DeltaJob(BackupFolders(spark, layout.backups), layout, kinds=tuple(Kind)).publish(
        nightly_runs
    )
    unaffected_folders = [
        area.folder(snap(1, "orders")) for area in (layout.backups, layout.dumps)
    ]
    states_before = list(map(file_states, unaffected_folders))
    job = erasure.AccountErasure(spark, layout, ("s", "accounts"), "account")
    original_publish = erasure.publish_deltas

    def fail_after_backups(line_counts_df, area, *args):
        if area != layout.backups:
            raise OSError("stopped")
        original_publish(line_counts_df, area, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(erasure, "publish_deltas", fail_after_backups)
        job.run()
    job.run()

    paths_with_secret = [
        str(file) for file in file_states(tmp_path) if "secret" in read_file_text(file)
    ]
    assert paths_with_secret and all(
        path.startswith(tuple(job.superseded_copies())) for path in paths_with_secret
    )
    assert list(map(file_states, unaffected_folders)) == states_before
    for sink in layout.sinks:
        assert read_published_lines(sink, snap(2, "orders")) == ["new|1"]
        assert read_sidecar(sink, snap(2, "orders"), HEADER_FILE) == "id|account\n"
        assert read_sidecar(sink, snap(2, "orders"), MARKER_FILE) == "1\n"


def erase_second_account(spark, layout, orders):
    history = {
        snap(1, "accounts"): ["a|1", "b|2"],
        snap(2, "accounts"): ["a|1"],
        **orders,
    }
    for snapshot, lines in history.items():
        write_backup_file(layout.backups, snapshot, lines)
        write_header_file(layout.backups, snapshot, "id|account")
    return to_multiset(
        erasure.AccountErasure(spark, layout, ("s", "accounts"), "account").run()
    )


def test_backups_are_filtered_and_rewritten_without_shuffle(
    spark, layout, monkeypatch, capsys
):
    original_fill = Staging.fill
    monkeypatch.setattr(
        Staging,
        "fill",
        lambda staging, df, *args: df.explain() or original_fill(staging, df, *args),
    )
    report = erase_second_account(
        spark, layout, {snap(1): ["x|1", "x|1", "y|2", "", "z|"], snap(2): ["y|2"]}
    )

    plan = capsys.readouterr().out
    assert "FileScan text" in plan and "Exchange" not in plan.replace(
        "BroadcastExchange", ""
    )
    assert {(*snap(1), 1, 4, None, None), (*snap(2), 1, 0, None, None)} <= report.keys()
    for snapshot, expected_lines in {
        snap(1): ["", "x|1", "x|1", "z|"],
        snap(2): [],
    }.items():
        assert read_published_lines(layout.backups, snapshot) == expected_lines
        assert read_sidecar(layout.backups, snapshot, HEADER_FILE) == "id|account\n"
        assert read_sidecar(layout.backups, snapshot, MARKER_FILE) == ""


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_rewritten_backups_preserve_leading_byte_order_marks(
    spark, layout, broadcast_limit
):
    bom_line = f"{BYTE_ORDER_MARK}x|1"
    other_lines = [f"x|{account}" for account in range(3, 40)]
    orders = {snap(1): ["y|2", bom_line, bom_line], snap(2): ["y|2", *other_lines]}
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        erase_second_account(spark, layout, orders)
    expected = [
        (*snapshot, line) for snapshot, lines in orders.items() for line in lines[1:]
    ]
    assert to_multiset(
        BackupFolders(spark, layout.backups).lines(orders)
    ) == to_multiset(expected)


def test_report_scans_only_backups_without_account_column(spark, layout, monkeypatch):
    scanned_counts = {}
    original_count = erasure.count_by_snapshot
    monkeypatch.setattr(
        erasure,
        "count_by_snapshot",
        lambda df: scanned_counts.update(original_count(df)) or scanned_counts,
    )
    write_backup_file(layout.backups, snap(1, "headless"), ["y|2", ""])
    report = erase_second_account(
        spark,
        layout,
        {snap(1): ["y|2", "y|2", "", "2"], snap(2): ["z|", "z|"], snap(3): []},
    )

    assert scanned_counts == {snap(1, "headless"): 2}
    expected_counts = {
        snap(1): (2, 2),
        snap(2): (0, 2),
        snap(3): (0, 0),
        snap(1, "headless"): (0, 2),
    }
    expected_counts |= {snap(1, "accounts"): (1, 1), snap(2, "accounts"): (0, 1)}
    assert report == to_multiset(
        (*snapshot, *counts, None, None) for snapshot, counts in expected_counts.items()
    )


def test_identical_sink_folders_are_filtered_once_and_differing_ones_separately(
    spark, layout, tmp_path, monkeypatch
):
    layout = replace(layout, dup_root=f"{tmp_path}/drop")
    for sink, row_id, header in zip(
        layout.sinks, "pq", ("id|account", "account|id"), strict=True
    ):
        for day, lines in {
            1: ["y|2", "x|1", "x|1", ""],
            2: ["y|2", f"{row_id}|1"],
            3: ["1|2", "2|1"],
        }.items():
            write_backup_with_marker(sink, snap(day), lines, str(len(set(lines))))
            write_header_file(sink, snap(day), header if day == 3 else "id|account")
    filtered_snapshots = []
    original_publish = erasure.publish_deltas
    monkeypatch.setattr(
        erasure,
        "publish_deltas",
        lambda *args: filtered_snapshots.extend(args[2]) or original_publish(*args),
    )
    erase_second_account(spark, layout, {})

    assert to_multiset(filtered_snapshots) == to_multiset(map(snap, (1, 2, 2, 3, 3)))
    for sink, row_id, retained_line in zip(
        layout.sinks, "pq", ("2|1", "1|2"), strict=True
    ):
        for day, expected_lines in {
            1: ["", "x|1", "x|1"],
            2: [f"{row_id}|1"],
            3: [retained_line],
        }.items():
            assert read_published_lines(sink, snap(day)) == expected_lines
            assert (
                read_sidecar(sink, snap(day), MARKER_FILE)
                == f"{len(set(expected_lines))}\n"
            )


def test_incomplete_duplicate_sink_raises_but_erasure_still_applies_to_primary(
    spark, layout, tmp_path
):
    layout = replace(layout, dup_root=f"{tmp_path}/drop")
    write_backup_with_marker(layout.deltas, snap(1), ["x|1", "y|2"], "2")
    write_backup_file(layout.sinks[1], snap(1), ["x|1", "y|2"], "part-0.gz")
    for sink in layout.sinks:
        write_header_file(sink, snap(1), "id|account")
    with pytest.raises(IncompleteStoreError):
        erase_second_account(spark, layout, {})
    assert [read_published_lines(sink, snap(1)) for sink in layout.sinks] == [
        ["x|1"],
        ["x|1", "y|2"],
    ]
