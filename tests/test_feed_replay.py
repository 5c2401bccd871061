"""Tests for rebuilding tables using only the published feed folders."""

from dataclasses import replace
from pathlib import Path

import pytest

from snapsift.errors import IncompleteStoreError
from snapsift.layout import Kind
from snapsift.plans.backfill import publish_feed
from snapsift.plans.feed_replay import FeedReplay
from tests.awkward_site import EDGE_CASE_LINES
from tests.support import (
    create_backup_table,
    to_multiset,
    march,
    write_backup_file,
    write_backup_with_marker,
    snap,
)


def create_feed_replay(spark, layout, tmp_path):
    return FeedReplay(
        spark, {kind: layout.sinks_of(kind)[-1] for kind in Kind}, f"{tmp_path}/replay"
    )


def test_replay_rebuilds_each_daily_backup_from_feed(spark, layout, tmp_path):
    layout = replace(layout, dup_root=f"{tmp_path}/drop")
    lines_by_day = {
        1: EDGE_CASE_LINES * 2,
        2: EDGE_CASE_LINES[5:],
        3: [],
        7: EDGE_CASE_LINES[::2],
    }
    publish_feed(
        create_backup_table(
            spark,
            {snap(day): lines for day, lines in lines_by_day.items()},
            {snap(3): "id"},
        ),
        layout,
    )
    replay = create_feed_replay(spark, layout, tmp_path)
    for day, lines in lines_by_day.items():
        assert replay.advance(through=march(day), strict=True) == []
        assert to_multiset(replay.read().select("line", "as_of")) == to_multiset(
            (line, march(day)) for line in set(lines)
        )


def test_invalid_feed_folder_blocks_only_its_table_until_repaired(
    spark, layout, tmp_path
):
    faults = {
        "missing": "missing",
        "unsealed": "unsealed",
        "miscounted": "miscounted",
        "damaged": "miscounted",
    }
    for table in ("sound", *faults):
        for day in (1, 2, 3):
            write_backup_with_marker(
                layout.deltas, snap(day, table), [str(day)] * 2, "1"
            )
            if day != 2 or table in ("sound", "damaged"):
                write_backup_with_marker(
                    layout.removed, snap(day, table), [str(day - 1)], "1"
                )
    write_backup_file(layout.removed, snap(2, "unsealed"), ["1"], "part-0.gz")
    write_backup_with_marker(layout.removed, snap(2, "miscounted"), ["1"], "2")
    # Simulate a corrupt gzip file.
    Path(layout.removed.file(snap(2, "damaged"), "part-0.gz")).write_bytes(b"not gzip")
    replay = create_feed_replay(spark, layout, tmp_path)

    with pytest.raises(IncompleteStoreError):
        replay.advance(strict=True)
    assert replay.read().isEmpty()

    replay.advance()
    expected_blocked = [
        (*snap(2, table), layout.removed.folder(snap(2, table)), fault)
        for table, fault in faults.items()
    ]
    assert to_multiset(replay.blocked.read()) == to_multiset(expected_blocked)
    stale_rows = [("s", table, "1", march(1), march(1), march(2)) for table in faults]
    assert to_multiset(replay.read()) == to_multiset(
        [("s", "sound", "3", march(3), march(3), None), *stale_rows]
    )

    for table in faults:
        write_backup_with_marker(layout.removed, snap(2, table), ["1"], "1")
    assert replay.advance() == []
    assert to_multiset(replay.read()) == to_multiset(
        ("s", table, "3", march(3), march(3), None) for table in ("sound", *faults)
    )
