"""Test sink contents and rollback behavior for successful and failed publishes."""

from collections import Counter
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from snapsift.keys import SNAPSHOT_SCHEMA, Run, Snapshot
from snapsift.layout import HEADER_FILE, MARKER_FILE, Kind, Layout
from snapsift.plans import runs
from snapsift.plans.backfill import backfill, publish_feed
from snapsift.plans.daily_batch import publish_history
from snapsift.plans.guarded_publish import publish_trusted
from snapsift.plans.late_files import rerun_stale
from snapsift.plans.raw_publish import publish_raw_files
from snapsift.plans.routed_runs import RoutedRuns
from snapsift.plans.runs import DeltaJob
from snapsift.plans.table_job import publish_removed
from snapsift.queries import comparisons, publishing
from snapsift.runtime import manifests
from snapsift.runtime.manifests import create_manifest_df
from snapsift.runtime.storage import Storage
from snapsift.sources.backups import BackupFolders
from snapsift.sources.file_sizing import (
    BYTE_ORDER_MARK,
    partition_lines_for_write,
    measure_volumes,
)
from snapsift.sources.folders import list_folders, write_folders
from snapsift.sources.formats import GZIP_TEXT
from snapsift.sources.input_records import read_input_records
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
    write_backup_with_marker,
    read_sidecar,
    snap,
)


@pytest.fixture
def dual(layout, tmp_path):
    return replace(layout, dup_root=f"{tmp_path}/drop")


def run_nightly_and_get_statuses(spark, layout, tables):
    history = {
        snap(day, table): ["old", f"{table} {day}"]
        for day in (4, 5)
        for table in tables
    }
    outcomes = DeltaJob(create_backup_table(spark, history), layout).publish(
        [Run.nightly(snap(5, table)) for table in tables]
    )
    return {run.table_name: outcome.status for run, outcome in outcomes.items()}


def block(path):
    """Create a file where a directory is expected so that writes under it fail."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).touch()


@pytest.mark.parametrize("tables", ["a", "ab"])
def test_failed_write_preserves_existing_delta_and_marker(spark, layout, tables):
    snapshots = [snap(5, table) for table in tables]
    for snapshot in snapshots:
        write_backup_with_marker(layout.deltas, snapshot, ["good"], "1")
    original_state = file_states(layout.output_root)
    df = create_history_df(spark, dict.fromkeys(snapshots, ["bad"])).repartition(2)
    failing_df = df.withColumn("line", F.raise_error(F.col("line")).cast("string"))
    with pytest.raises(Exception, match="bad"):
        write_folders(failing_df, layout.deltas, snapshots, GZIP_TEXT)
    assert file_states(layout.output_root) == original_state


def test_table_blocked_in_one_sink_updates_neither_and_others_commit_once(
    spark, dual, monkeypatch
):
    write_backup_with_marker(dual.deltas, snap(5, "b"), ["former"], "1")
    original_state = file_states(dual.deltas.folder(snap(5, "b")))
    block(f"{dual.dup_root}/s/b")
    committed_paths = []
    create_whole = Storage.create_whole
    monkeypatch.setattr(
        Storage,
        "create_whole",
        lambda *args: committed_paths.append(args[1]) or create_whole(*args),
    )

    assert run_nightly_and_get_statuses(spark, dual, "abc") == {
        "a": "published",
        "b": "failed",
        "c": "published",
    }
    sink_commit_counts = Counter(
        path for path in committed_paths if not path.startswith(dual.input_root)
    )
    assert sink_commit_counts == Counter(
        sink.file(snap(5, table), MARKER_FILE) for sink in dual.sinks for table in "ac"
    )
    assert file_states(dual.deltas.folder(snap(5, "b"))) == original_state


def test_marker_write_failure_rolls_back_both_sinks(spark, dual, monkeypatch):
    write_backup_with_marker(dual.deltas, snap(5, "a"), ["former"], "1")
    original_state = file_states(dual.deltas.folder(snap(5, "a")))
    create_whole = Storage.create_whole

    def fail_in_duplicate_sink(storage, path, content):
        if path.startswith(dual.dup_root):
            raise OSError("refused")
        create_whole(storage, path, content)

    monkeypatch.setattr(Storage, "create_whole", fail_in_duplicate_sink)
    assert run_nightly_and_get_statuses(spark, dual, "a") == {"a": "failed"}
    assert file_states(dual.deltas.folder(snap(5, "a"))) == original_state
    assert list_folders(spark, dual.sinks[1]) == []


def test_unwritable_root_fails_all_tables_before_comparison(spark, dual, monkeypatch):
    block(dual.dup_root)
    refresh_calls = []
    monkeypatch.setattr(runs, "refresh_dumps", lambda *args: refresh_calls.append(args))
    assert set(run_nightly_and_get_statuses(spark, dual, "abcd").values()) == {"failed"}
    assert not refresh_calls


def test_sinks_have_identical_files_before_markers_are_written(
    spark, dual, monkeypatch
):
    history = {
        snap(5, "a"): [*map(str, range(3000)), *["hot" * 30] * 90_000],
        snap(5, "b"): [BYTE_ORDER_MARK, "z"],
    }
    create_whole = Storage.create_whole

    def read_files(sink, snapshot):
        states = file_states(sink.folder(snapshot))
        return {
            file.name: file.read_bytes()
            for file in states
            if MARKER_FILE not in file.name
        }

    def verify_sinks_and_commit(storage, path, content):
        snapshot = snap(5, "a" if "/s/a/" in path else "b")
        primary, duplicate = (read_files(sink, snapshot) for sink in dual.sinks)
        assert primary == duplicate and HEADER_FILE in primary and len(primary) > 1
        create_whole(storage, path, content)

    monkeypatch.setattr(Storage, "create_whole", verify_sinks_and_commit)
    assert backfill(
        create_backup_table(spark, history, dict.fromkeys(history, "id")), dual
    ) == list(history)


def publish_guarded(spark, history, layout):
    publish_trusted(
        create_history_df(spark, history), create_headers_df(spark, {}), layout
    )


def publish_raw(spark, history, layout):
    rows = [
        (f"{snapshot.snap_id}/s/t/part", "\n".join(lines).encode())
        for snapshot, lines in history.items()
    ]
    files_df = create_manifest_df(spark, rows, SCHEMAS["backup_files"])
    publish_raw_files(
        files_df, march(2), march(5), layout, layout.deltas.path("damaged")
    )


@pytest.mark.parametrize("publish", [publish_guarded, publish_raw])
def test_guarded_and_raw_publishers_write_both_sinks_and_record_inputs(
    spark, dual, publish
):
    publish(spark, {snap(2): ["a"], snap(5): ["a", "b"]}, dual)
    assert [read_published_lines(sink, snap(5)) for sink in dual.sinks] == [
        ["b"],
        ["b"],
    ]
    assert read_input_records(spark, dual.deltas, [snap(5)])[
        snap(5)
    ].prev_date == march(2)


def test_removed_lines_are_written_to_both_sinks(spark, dual):
    publish_removed(
        create_backup_table(spark, {snap(4): ["a", "b"], snap(5): ["a"]}),
        dual,
        Run.nightly(snap(5)),
    )
    assert [
        read_published_lines(sink, snap(5)) for sink in dual.sinks_of(Kind.REMOVED)
    ] == [["b"], ["b"]]


def test_feed_stops_table_at_first_failure_and_resumes_from_it(
    spark, dual, monkeypatch
):
    monkeypatch.setattr(manifests, "PASS_SNAPSHOTS", 6)
    backups = create_backup_table(
        spark, {snap(day, table): [str(day)] for day in (1, 2, 3, 4) for table in "ab"}
    )
    create_whole = Storage.create_whole
    failing_marker_path = dual.sinks_of(Kind.REMOVED)[1].file(snap(2, "b"), MARKER_FILE)

    def fail_one_marker_write(storage, path, content):
        if path == failing_marker_path:
            raise OSError("refused")
        create_whole(storage, path, content)

    with monkeypatch.context() as patch:
        patch.setattr(Storage, "create_whole", fail_one_marker_write)
        outcomes = publish_feed(backups, dual)
    failed_snapshots = [snap(day, "b") for day in (2, 3, 4)]
    assert [
        snapshot for snapshot, outcome in outcomes.items() if outcome.status == "failed"
    ] == failed_snapshots
    for sink in (*dual.sinks, *dual.sinks_of(Kind.REMOVED)):
        assert set(list_folders(spark, sink)) == outcomes.keys() - failed_snapshots

    outcomes = publish_feed(backups, dual, resume=True)
    assert [
        snapshot for snapshot, outcome in outcomes.items() if outcome.status != "kept"
    ] == failed_snapshots


@pytest.mark.parametrize("publish", [backfill, publish_history])
def test_history_over_manifest_limit_is_published_in_passes(
    spark, layout, monkeypatch, publish
):
    history = {
        snap(day, table): ["same", str(day)] for day in range(1, 5) for table in "abc"
    }
    monkeypatch.setattr(manifests, "MAX_ENTRIES", 9)
    monkeypatch.setattr(manifests, "PASS_SNAPSHOTS", 6)
    publish(create_backup_table(spark, history, dict.fromkeys(history, "id")), layout)
    assert all(
        read_published_lines(layout.deltas, snap(day, table)) == [str(day)]
        for day in (2, 3, 4)
        for table in "abc"
    )


def test_corrections_survive_failure_after_deltas_are_overwritten(
    spark, layout, tmp_path, monkeypatch
):
    for day in (4, 5):
        write_backup_file(layout.backups, snap(day), ["a"])
    backups = BackupFolders(spark, layout.backups)
    nightly_runs = [Run.nightly(snap(5))]
    DeltaJob(backups, layout).publish(nightly_runs)
    write_backup_file(layout.backups, snap(5), ["late"], "late.txt")

    def fail_write(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(runs, "write_input_records", fail_write)
        rerun_stale(backups, layout, nightly_runs, f"{tmp_path}/fixes")
    assert read_published_lines(layout.deltas, snap(5)) == ["late"]
    assert to_multiset(
        rerun_stale(backups, layout, nightly_runs, f"{tmp_path}/fixes")
    ) == to_multiset([(*snap(5), "late", 0, 1)])


@pytest.mark.parametrize("strays", [["retry=1"], ["retry=1", "_try=2/x=3", "plain"]])
def test_unexpected_subfolders_are_ignored(spark, layout, strays):
    backups = BackupFolders(spark, layout.backups)
    all_snapshots = [snap(4), snap(5)]
    for snapshot in all_snapshots:
        write_backup_file(layout.backups, snapshot, ["real"])
    inventory = backups.inventory(all_snapshots)
    for subfolder in strays:
        write_backup_file(layout.backups, snap(5), ["stray"], f"{subfolder}/part.txt")
    assert backups.inventory(all_snapshots) == inventory
    for snapshots in (all_snapshots, all_snapshots[1:]):
        assert to_multiset(backups.lines(snapshots)) == to_multiset(
            (*snapshot, "real") for snapshot in snapshots
        )


def test_byte_order_mark_does_not_affect_partitioning_of_other_folders(spark):
    rows = [(*snap(1, "a"), "x" * 99, 300_000), (*snap(1, "b"), BYTE_ORDER_MARK, 1)]
    counts_df = create_manifest_df(
        spark, rows, f"{SNAPSHOT_SCHEMA}, line string, copies bigint"
    )
    partitioned_df = partition_lines_for_write(
        counts_df, measure_volumes(counts_df, Snapshot)
    ).withColumn("task", F.spark_partition_id())
    folders_per_task_df = partitioned_df.groupBy("task").agg(
        F.count_distinct("table_name").alias("n_folders")
    )
    assert {row.n_folders for row in folders_per_task_df.collect()} == {1}


def test_manifest_matches_batch_results_for_listed_tables(spark, sample_tables):
    manifest_rows = (
        comparisons.delta_manifest(spark, sample_tables)
        .replace("ready", "published", "status")
        .collect()
    )
    manifest_by_label = {
        f"{row.schema_name}.{row.table_name}": row[2:] for row in manifest_rows
    }
    results_by_label = {
        row.table_label: row[1:4]
        for row in publishing.daily_batch_publish(spark, sample_tables).collect()
    }
    common_labels = manifest_by_label.keys() & results_by_label.keys()
    assert {manifest_by_label[label][0] for label in common_labels} == {
        "published",
        "missing_prev",
        "missing_curr",
    }
    assert all(
        manifest_by_label[label] == results_by_label[label] for label in common_labels
    )


def test_run_requests_use_own_roots_and_fall_back_to_previous_on_failure(
    spark, tmp_path
):
    stores = {"s3://one": f"{tmp_path}/one", "s3://two": f"{tmp_path}/two"}
    for store, lines in (("one", ["a"]), ("two", ["a", "b", "c"])):
        write_backup_file(
            Layout(f"{tmp_path}/{store}/in", None).backups, snap(4), lines
        )
        write_backup_file(
            Layout(f"{tmp_path}/{store}/in", None).backups,
            snap(5),
            ["a", "b", "b", "c"],
        )
    block(f"{tmp_path}/two/blocked")
    roots_by_request = {
        1: ("s3://one/in", "s3://one/out", "s3://two/drop/"),
        2: ("s3://two/in/", "s3://one/out//", ""),
        3: ("s3://one/in", "s3://one/out", "s3://two/blocked"),
        4: ("s3://one/nothing", "s3://one/out", None),
        5: ("s3://one/in", "s3://one/../escaped", None),
    }
    rows = [
        (request_id, datetime(2024, 3, 5), *roots[:2], "s", "t", None, None, roots[2])
        for request_id, roots in roots_by_request.items()
    ]

    report_df = RoutedRuns(spark, stores).serve(
        create_manifest_df(spark, rows, SCHEMAS["run_requests"])
    )
    assert to_multiset(
        report_df.select("folder", "request_id", "n_rows", "marker")
    ) == to_multiset(
        [
            ("s3://one/out/20240305T/s/t", 2, 0, 0),
            ("s3://two/drop/s/t/20240305", 1, 3, 2),
        ]
    )
    assert (
        read_sidecar(Layout("", f"{tmp_path}/one/out").deltas, snap(5), MARKER_FILE)
        == "0\n"
    )
    assert not (tmp_path / "escaped").exists()
