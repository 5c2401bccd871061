from datetime import datetime

from pyspark.sql import functions as F

from snapsift.keys import Run
from snapsift.plans import late_files
from snapsift.queries.publishing import late_files_rerun
from snapsift.sources import backups
from snapsift.sources.backups import BackupTable
from snapsift.sources.tables import load_table
from tests.support import to_multiset, file_states, snap, write_tables


def make_arrival_row(day, arrival_parts, line):
    return (
        *snap(day),
        "part-0.txt",
        arrival_parts and datetime(2024, 3, *arrival_parts),
        line,
    )


ARRIVALS = [
    make_arrival_row(1, (1, 23, 59, 59), "a"),
    make_arrival_row(2, (2, 1), "a"),
    *[make_arrival_row(2, (3, 0), "late")] * 2,
    make_arrival_row(2, (9, 0), ""),
    make_arrival_row(3, (2, 5), "late"),
    make_arrival_row(3, (3, 5), ""),
    make_arrival_row(4, (4, 5), "d"),
    make_arrival_row(5, None, "undated"),
]
CORRECTIONS = [
    (*snap(2), "late", 0, 2),
    (*snap(2), "", 0, 1),
    (*snap(3), "", 1, 0),
    (*snap(5), "undated", 0, 1),
]


def create_arrivals_df(spark, tables_dir, rows):
    return load_table(
        spark, write_tables(tables_dir, snapshot_lines=rows), "snapshot_lines"
    )


def test_inventory_does_not_rescan_snapshot_lines(spark, tmp_path, monkeypatch):
    input_files = []
    original_take_inventory = backups._take_inventory

    def spy_take_inventory(df):
        input_files.extend(df.inputFiles())
        return original_take_inventory(df)

    monkeypatch.setattr(backups, "_take_inventory", spy_take_inventory)
    assert to_multiset(
        late_files_rerun(spark, write_tables(tmp_path, snapshot_lines=ARRIVALS))
    ) == to_multiset(CORRECTIONS)
    assert input_files and not any(
        file.endswith("snapshot_lines.parquet") for file in input_files
    )


def test_inventory_from_arrival_stats_matches_full_scan_with_null_duplicate_or_missing_lines(
    spark, tmp_path
):
    rows_with_nulls = [
        make_arrival_row(1, (1, 1), None),
        make_arrival_row(6, (6, 1), None),
        (None, "s", None, None, None, "a"),
    ]
    lines_df = create_arrivals_df(spark, tmp_path, ARRIVALS + rows_with_nulls)
    stats_df = late_files.aggregate_arrival_stats(lines_df)
    snapshots = [snap(day) for day in range(1, 9)]
    for has_arrived in (
        F.lit(True),
        F.col("arrived_at").cast("date") <= F.col("snap_date"),
    ):
        table = BackupTable.announcing(
            lines_df.where(has_arrived), dict.fromkeys([snap(2), snap(7)])
        )
        assert table.with_tallies(stats_df.where(has_arrived)).inventory(
            snapshots
        ) == table.inventory(snapshots)


def test_rerun_without_arrival_stats_does_not_rewrite_up_to_date_dumps_or_deltas(
    spark, layout, tmp_path
):
    lines_df = create_arrivals_df(spark, tmp_path, ARRIVALS)
    nightly_runs = [Run.nightly(snap(day)) for day in (2, 3, 4, 5)]
    late_files.publish_as_of_each_night(lines_df, layout, nightly_runs)
    unaffected_folders = [
        layout.deltas.folder(snap(4)),
        *(layout.dumps.folder(snap(day)) for day in (1, 3, 4)),
    ]
    states_before = list(map(file_states, unaffected_folders))

    corrections_df = late_files.rerun_stale(
        BackupTable.announcing(lines_df), layout, nightly_runs, f"{tmp_path}/fixes"
    )
    assert to_multiset(corrections_df) == to_multiset(CORRECTIONS)
    assert (
        all(states_before)
        and list(map(file_states, unaffected_folders)) == states_before
    )
