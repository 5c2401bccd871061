"""Tests for the command-line interface."""

import json
from itertools import product

import pytest

from snapsift.cli import main
from snapsift.layout import MARKER_FILE
from snapsift.plans.late_files import read_corrections
from snapsift.queries import get_reference_sql
from tests.support import (
    to_multiset,
    read_published_lines,
    write_backup_file,
    write_backup_with_marker,
    read_sidecar,
    snap,
)


@pytest.fixture
def roots(spark, layout):
    write_backup_file(layout.backups, snap(4), ["a"])
    write_backup_file(layout.backups, snap(5), ["a", "b", "b"])
    return [layout.input_root, layout.output_root]


def test_table_prints_counts_and_rerun_writes_corrections(
    spark, layout, roots, tmp_path, capsys
):
    assert (
        main(["table", *roots, "s", "t", "--prev", "20240304", "--curr", "20240305"])
        == 0
    )
    assert json.loads(capsys.readouterr().out) == {"n_new_rows": 2, "n_new_keys": 1}

    write_backup_file(layout.backups, snap(4), ["b"], "late.txt")
    assert (
        main(
            [
                "rerun",
                *roots,
                "--since",
                "20240301",
                "--corrections",
                f"{tmp_path}/fixes",
            ]
        )
        == 0
    )
    assert to_multiset(read_corrections(spark, f"{tmp_path}/fixes")) == to_multiset(
        [(*snap(5), "b", 2, 0)]
    )


def test_batch_reports_every_table_and_exits_1_if_any_is_unpublished(
    layout, roots, capsys
):
    assert main(["batch", *roots, "s.t", "s.unknown", "--run-date", "20240306"]) == 1
    report = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert [entry["status"] for entry in report] == ["published", "missing_curr"]
    assert read_published_lines(layout.deltas, snap(5)) == ["b", "b"]


def test_batch_screening_holds_truncated_backup(spark, layout, capsys):
    for day, table in product(range(1, 7), ("whole", "cut")):
        n_lines = 20 if (day, table) == (6, "cut") else 100 + day
        write_backup_file(layout.backups, snap(day, table), map(str, range(n_lines)))
    options = ["--run-date", "20240307", "--screen-since", "20240301"]
    assert (
        main(
            [
                "batch",
                layout.input_root,
                layout.output_root,
                "s.whole",
                "s.cut",
                *options,
            ]
        )
        == 1
    )
    assert [
        json.loads(line)["status"] for line in capsys.readouterr().out.splitlines()
    ] == ["published", "held"]


def test_rerun_and_verify_use_original_baseline_backup(layout, roots, tmp_path, capsys):
    write_backup_file(layout.backups, snap(1), ["b"])
    common_args = [*roots, "--dup", f"{tmp_path}/drop", "--since", "20240301"]
    assert (
        main(
            [
                "table",
                *common_args[:4],
                "s",
                "t",
                "--prev",
                "20240301",
                "--curr",
                "20240305",
            ]
        )
        == 0
    )
    assert main(["verify", *common_args]) == 0

    write_backup_file(layout.backups, snap(5), ["late"], "late.txt")
    capsys.readouterr()
    assert main(["verify", *common_args]) == 1
    assert [
        json.loads(line)["n_missing"] for line in capsys.readouterr().out.splitlines()
    ] == [1, 1]
    assert main(["rerun", *common_args, "--corrections", f"{tmp_path}/fixes"]) == 0
    assert read_published_lines(layout.deltas, snap(5)) == ["a", "late"]
    assert main(["verify", *common_args]) == 0


@pytest.mark.parametrize(
    ("command", "days"),
    [
        (["backfill", "--since", "20240301"], [4, 5, 8]),
        (["catch-up"], [8]),
        (["feed"], [4, 5, 8]),
    ],
)
def test_output_of_each_command_can_be_rerun_and_verified(
    layout, roots, tmp_path, capsys, command, days
):
    write_backup_file(layout.backups, snap(8), ["a", "c"])
    common_args = [*roots, "--dup", f"{tmp_path}/drop"]
    assert main([*command, *common_args]) == 0
    assert [
        int(json.loads(line)["snap_date"][-2:])
        for line in capsys.readouterr().out.splitlines()
    ] == days

    write_backup_file(layout.backups, snap(8), ["late"], "late.txt")
    assert (
        main(
            [
                "rerun",
                *common_args,
                "--since",
                "20240301",
                "--corrections",
                f"{tmp_path}/fixes",
            ]
        )
        == 0
    )
    assert "late" in read_published_lines(layout.deltas, snap(8))
    assert main(["verify", *common_args, "--since", "20240301"]) == 0


def test_batch_uses_dump_as_baseline_only_with_from_dump_flag(layout, roots):
    write_backup_with_marker(layout.dumps, snap(3), ["z^1"])
    batch_args = ["batch", *roots, "s.t", "--run-date", "20240305"]
    assert main(batch_args) == 1
    assert main([*batch_args, "--from-dump"]) == 0


def test_missing_backup_exits_1(roots):
    assert (
        main(["table", *roots, "s", "t", "--prev", "20240101", "--curr", "20240305"])
        == 1
    )


def test_allow_initial_enables_initial_load_but_requires_current_backup(layout, roots):
    initial_load_args = [
        "table",
        *roots,
        "s",
        "t",
        "--allow-initial",
        "--prev",
        "20240101",
    ]
    assert main([*initial_load_args, "--curr", "20240306"]) == 1
    assert main([*initial_load_args, "--curr", "20240305"]) == 0
    assert read_published_lines(layout.deltas, snap(5)) == ["a", "b", "b"]
    assert read_sidecar(layout.deltas, snap(5), MARKER_FILE) == "2\n"


@pytest.mark.parametrize("day", ["2024-03-05", "20240230", "2024W101"])
def test_invalid_date_is_usage_error(day):
    with pytest.raises(SystemExit):
        main(["table", "in", "out", "s", "t", "--curr", day])
