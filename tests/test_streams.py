"""Tests for streaming job output after each micro-batch and for recovery from mid-batch failures."""

import os
import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from snapsift.layout import MARKER_FILE
from snapsift.plans.requests import process_triggers
from snapsift.queries.streams import stream_daily_deltas, stream_first_seen_lines
from snapsift.runtime.manifests import create_manifest_df
from snapsift.runtime.session import get_shuffle_partitions
from snapsift.runtime.storage import Storage
from snapsift.sources import formats
from snapsift.sources.backups import BackupFolders
from snapsift.sources.tables import SCHEMAS, get_largest_batch_bytes, stream_table
from snapsift.streaming import runner
from snapsift.streaming.daily_deltas import DailyDeltaStream
from snapsift.streaming.first_seen import FirstSeenLines
from snapsift.streaming.mirror import MirrorStream
from snapsift.streaming.store_watch import RunTriggers, UploadVolume
from snapsift.streaming.table_delta import TableDeltaStream
from tests.support import (
    to_multiset,
    file_states,
    create_history_df,
    march,
    read_published_lines,
    write_backup_file,
    write_header_file,
    snap,
    fetch_sql_rows,
    write_parquet,
    write_tables,
)


@pytest.fixture(
    params=["undisturbed", "stopped before storing", "stopped after storing"]
)
def deliver(request, spark, tmp_path, monkeypatch):
    """Return a function that feeds one batch to a job.

    In the "stopped" variants, the job first fails on that batch and is then restarted.
    """
    input_dir = tmp_path / "inbox"
    original_create_whole = Storage.create_whole
    input_dir.mkdir()

    def failing_create_whole(storage, path, content):
        if request.param == "stopped after storing":
            original_create_whole(storage, path, content)
        raise OSError("stopped")

    def deliver_batch(job, table, rows):
        write_parquet(
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            rows,
            SCHEMAS[table],
        )
        stream_df = spark.readStream.schema(SCHEMAS[table]).parquet(str(input_dir))
        if request.param != "undisturbed":
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(Storage, "create_whole", failing_create_whole)
                job.start(stream_df).awaitTermination()
        job.start(stream_df).awaitTermination()
        return to_multiset(job.read())

    return deliver_batch


def make_snapshot_lines_input(*lines):
    return "snapshot_lines", [
        (*snap(day), "file", datetime(2024, 3, 9), line) for day, line in lines
    ]


def put(event_id, day, file_name, event_time, size=1):
    return (
        event_id,
        event_time,
        "put",
        f"s3://bucket/inbound/{snap(day).snap_id}/s/t/{file_name}",
        size,
    )


def test_table_delta_appends_new_lines_and_writes_marker_on_finish(
    spark, deliver, tmp_path
):
    prev_df = create_manifest_df(
        spark, [("f", "old"), ("_HEADER_000", "new")], SCHEMAS["backup_prev"]
    )
    job = TableDeltaStream(prev_df, f"{tmp_path}/job")
    assert deliver(
        job, "backup_curr", [("a", "old"), ("a", "new"), (".log", "x")]
    ) == to_multiset([("a", "new")])
    assert deliver(job, "backup_curr", [("a", "new"), ("b", "")]) == to_multiset(
        [("a", "new"), ("a", "new"), ("b", "")]
    )
    assert not Path(job.path, MARKER_FILE).exists()
    job.finish()
    assert Path(job.path, MARKER_FILE).read_text() == "2\n"

    deliver(job, "backup_curr", [("overdue", "newer")])
    job.finish()
    assert Path(job.path, MARKER_FILE).read_text() == "3\n"


def test_late_files_add_update_and_retract_daily_deltas(spark, deliver, tmp_path):
    job = DailyDeltaStream(spark, f"{tmp_path}/job")
    assert deliver(job, *make_snapshot_lines_input((7, "a"), (7, "b"))) == to_multiset(
        []
    )
    assert deliver(job, *make_snapshot_lines_input((6, "z"), (7, "a"))) == to_multiset(
        [(*snap(7), "a", 2), (*snap(7), "b", 1)]
    )
    assert deliver(
        job, *make_snapshot_lines_input((6, "a"), (7, "a"), (8, "b"))
    ) == to_multiset([(*snap(7), "b", 1)])


def test_backup_folders_can_be_read_as_a_stream(spark, layout, tmp_path):
    job = DailyDeltaStream(spark, f"{tmp_path}/job")
    table = "a b"
    write_backup_file(layout.backups, snap(4, table), ["old"])
    write_backup_file(layout.backups, snap(5, table), ["old", "late", ""], "part-0.gz")
    write_header_file(layout.backups, snap(5, table), "id")
    write_backup_file(layout.dumps, snap(5, table), ["not a backup"])
    stream_df = BackupFolders(spark, layout.backups).as_stream()
    job.start(stream_df).awaitTermination()
    assert to_multiset(job.read()) == to_multiset(
        (*snap(5, table), line, 1) for line in ("late", "")
    )

    late_file = write_backup_file(
        layout.backups, snap(4, table), ["late"], "part-1.txt"
    )
    os.utime(late_file, (1_000_000, 1_000_000))
    job.start(stream_df).awaitTermination()
    assert to_multiset(job.read()) == to_multiset([(*snap(5, table), "", 1)])


def test_first_seen_deduplicates_lines_across_batches(spark, deliver, tmp_path):
    job = FirstSeenLines(spark, f"{tmp_path}/job")
    first_row = ("s", "t", "a", march(5))
    assert deliver(job, *make_snapshot_lines_input((5, "a"), (5, "a"))) == to_multiset(
        [first_row]
    )
    assert deliver(
        job, *make_snapshot_lines_input((1, "a"), (400, "a"), (1, ""))
    ) == to_multiset([first_row, ("s", "t", "", march(1))])


def test_first_seen_emits_each_distinct_line_once_with_one_of_its_dates(spark, tables):
    source_rows = set(
        fetch_sql_rows(
            tables,
            "SELECT schema_name, table_name, line, snap_date FROM snapshot_lines",
        )
    )
    emitted_rows = [
        tuple(row) for row in stream_first_seen_lines(spark, tables).collect()
    ]
    assert set(emitted_rows) <= source_rows
    assert to_multiset(row[:3] for row in emitted_rows) == to_multiset(
        {row[:3] for row in source_rows}
    )


def test_late_file_does_not_overwrite_newer_record(spark, deliver, tmp_path):
    job = MirrorStream(spark, f"{tmp_path}/job")
    job.seed(create_history_df(spark, {snap(1): ["1|z", "2|z"]}))
    expected = to_multiset(
        [("s", "t", "1", "1|b", march(5)), ("s", "t", "2", "2|z", None)]
    )
    assert deliver(job, *make_snapshot_lines_input((5, "1|a"), (5, "1|b"))) == expected
    job.seed(create_history_df(spark, {}))
    assert deliver(job, *make_snapshot_lines_input((4, "1|y"), (5, "1|a"))) == expected


def test_trigger_is_stored_once_when_snapshot_pair_is_complete(
    spark, deliver, tmp_path
):
    job = RunTriggers(spark, f"{tmp_path}/job")
    early, middle, late = (datetime(2024, 3, 9, hour) for hour in (1, 2, 3))
    snapshot_pair = ("s", "t", "20240307", "20240306")
    assert deliver(
        job, "store_events", [put(1, 7, "_SUCCESS", middle), put(2, 6, "data", early)]
    ) == to_multiset([])
    assert deliver(job, "store_events", [put(3, 6, "_SUCCESS", late)]) == to_multiset(
        [(*snapshot_pair, late)]
    )
    assert deliver(job, "store_events", [put(4, 6, "_SUCCESS", early)]) == to_multiset(
        [(*snapshot_pair, middle)]
    )


def test_process_triggers_is_idempotent(spark, layout, tmp_path):
    events = [put(day, day, MARKER_FILE, datetime(2024, 3, 9)) for day in (4, 5)]
    for day in (3, 4, 5):
        write_backup_file(layout.backups, snap(day), ["old", str(day)])
    job = RunTriggers(spark, f"{tmp_path}/job")
    backups = BackupFolders(spark, layout.backups)
    job.start(
        stream_table(spark, write_tables(tmp_path, store_events=events), "store_events")
    ).awaitTermination()
    for expected_status in ("published", "kept"):
        outcomes = process_triggers(job.read(), backups, layout)
        assert {run.curr: outcome.status for run, outcome in outcomes.items()} == {
            snap(5): expected_status
        }
    assert read_published_lines(layout.deltas, snap(5)) == ["5"]


def test_upload_volume_deduplicates_events_across_batches(spark, deliver, tmp_path):
    job = UploadVolume(spark, f"{tmp_path}/job")
    hour = datetime(2024, 3, 5, 23)
    event = put(1, 5, "a", hour, size=10)
    assert deliver(job, "store_events", [event, event]) == to_multiset(
        [("s", hour, 1, 10, 0)]
    )
    late_upload = put(2, 4, "a", hour.replace(minute=59), size=None)
    assert deliver(job, "store_events", [event, late_upload]) == to_multiset(
        [("s", hour, 2, 10, 1)]
    )


def create_file_stream(spark, input_dir, table, batches):
    input_dir.mkdir()
    for batch_index, rows in enumerate(batches):
        write_parquet(input_dir / f"{batch_index}.parquet", rows, SCHEMAS[table])
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", 1)
        .parquet(str(input_dir))
    )


@pytest.mark.parametrize("job_class", [DailyDeltaStream, FirstSeenLines])
def test_state_store_excludes_line_text(spark, tmp_path, job_class):
    lines = [random.Random(seed).randbytes(10_000).hex() for seed in range(100)]
    table, rows = make_snapshot_lines_input(
        (4, "earlier"), *((5, line) for line in lines)
    )
    job = job_class(spark, f"{tmp_path}/job")
    job.start(
        create_file_stream(spark, tmp_path / "inbox", table, [rows])
    ).awaitTermination()
    assert {row.line for row in job.read().collect()} >= set(lines)
    state_bytes = sum(
        file.stat().st_size for file in file_states(f"{job.path}/_checkpoint/state")
    )
    assert 0 < state_bytes < sum(map(len, lines)) / 20


def test_small_batches_do_not_rewrite_mirror_seed_files(spark, tmp_path):
    job = MirrorStream(spark, f"{tmp_path}/job")
    job.seed(
        create_history_df(
            spark,
            {snap(1): [f"{n}|{random.Random(n).random()}" for n in range(20_000)]},
        )
    )
    seed_files = set(job.read().inputFiles())
    batches = [
        make_snapshot_lines_input((day, f"0|{day}"), (day, f"{day}|new"))[1]
        for day in range(2, 13)
    ]
    job.start(
        create_file_stream(spark, tmp_path / "inbox", "snapshot_lines", batches)
    ).awaitTermination()

    mirror_df = job.read()
    assert seed_files < set(mirror_df.inputFiles())
    assert len({Path(file).parent for file in mirror_df.inputFiles()}) <= 8
    assert mirror_df.count() == 20_000
    assert to_multiset(mirror_df.dropna().select("line")) == to_multiset(
        [("0|12",), *((f"{day}|new",) for day in range(2, 13))]
    )


def test_only_first_batch_reads_previous_backup(spark, tmp_path):
    prev_df = create_manifest_df(
        spark, [("f", str(n)) for n in range(5000)], SCHEMAS["backup_prev"]
    )
    job = TableDeltaStream(prev_df, f"{tmp_path}/job")
    batches = [[("f", str(n)), ("f", f"new {n}")] for n in range(10)]
    query = job.start(
        create_file_stream(spark, tmp_path / "inbox", "backup_curr", batches)
    )
    query.awaitTermination()

    assert [progress.numInputRows >= 5000 for progress in query.recentProgress] == [
        True
    ] + [False] * 9
    assert to_multiset(job.read()) == to_multiset(new_row for _, new_row in batches)
    assert len(job.read().inputFiles()) <= 8


def test_large_backlog_uses_more_state_partitions(spark, tmp_path, monkeypatch):
    _, rows = make_snapshot_lines_input((4, "0"), *((5, str(n)) for n in range(1000)))
    tables = write_tables(tmp_path, snapshot_lines=rows)
    num_partitions = get_shuffle_partitions(spark) + 3
    original_conf = spark.conf.getAll
    monkeypatch.setattr(
        runner,
        "STATE_TASK_BYTES",
        (tmp_path / "snapshot_lines.parquet").stat().st_size // num_partitions + 1,
    )
    deltas_df = stream_daily_deltas(spark, tables)

    assert to_multiset(deltas_df) == to_multiset(
        (*snap(5), str(n), 1) for n in range(1, 1000)
    )
    (job_dir,) = {
        Path(file.removeprefix("file:")).parents[2]
        for file in deltas_df.inputFiles()
        if "/parts/" in file
    }
    assert len(list(job_dir.glob("_checkpoint/state/0/[0-9]*"))) == num_partitions
    assert spark.conf.getAll == original_conf


def test_large_backlog_file_is_split_into_small_partitions(
    spark, layout, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "SCAN_TASK_BYTES", 1000)
    file = write_backup_file(layout.backups, snap(5), [f"{n:09}" for n in range(2000)])
    rows_per_partition = []

    def record_partition_counts(batch_df, batch_id):
        rows_per_partition.extend(
            row["count"]
            for row in batch_df.groupBy(F.spark_partition_id()).count().collect()
        )

    stream_df = BackupFolders(spark, layout.backups).as_stream()
    runner.run_backlog(
        lambda df: runner.start_stream(df, f"{tmp_path}/j", record_partition_counts),
        stream_df,
        file.stat().st_size,
    )
    assert sum(rows_per_partition) == 2000 and max(rows_per_partition) <= 101


def test_batch_size_is_capped_but_fits_largest_file(spark, tmp_path, monkeypatch):
    (table_dir := tmp_path / "snapshot_lines.parquet").mkdir()
    num_partitions = get_shuffle_partitions(spark)
    for size in (10, 20, 30):
        (table_dir / f"{size}.parquet").write_bytes(bytes(size * num_partitions))
    for bytes_per_task, expected in {100: 60, 40: 40, 5: 30}.items():
        monkeypatch.setattr(formats, "STREAM_BYTES_PER_TASK", bytes_per_task)
        assert (
            get_largest_batch_bytes(spark, str(tmp_path), "snapshot_lines")
            == expected * num_partitions
        )
