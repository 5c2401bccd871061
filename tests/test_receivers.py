"""Test failure recovery, incremental updates and round trips for mirrors, archives and restores."""

import hashlib
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from snapsift.errors import IncompleteStoreError
from snapsift.keys import TABLE
from snapsift.operators.drilldown import find_differing_ranges
from snapsift.operators.mirror import deduplicate_by_key
from snapsift.plans import archives, mirrors
from snapsift.plans.backfill import backfill
from snapsift.plans.change_store import ChangeStore
from snapsift.queries import get_reference_sql, site
from snapsift.queries.receivers import mirror_checksum_drilldown
from snapsift.runtime import manifests
from snapsift.runtime.manifests import create_manifest_df
from snapsift.runtime.storage import Storage
from snapsift.sources.backups import BackupTable
from snapsift.sources.stored_table import StoredTable
from snapsift.sources.tables import load_table
from tests.support import (
    assert_matches_sql,
    to_multiset,
    create_headers_df,
    create_history_df,
    march,
    write_backup_file,
    write_backup_with_marker,
    snap,
    fetch_sql_rows,
)


def refuse_commit(*_):
    raise OSError("stopped before the commit")


def test_stored_table_merges_parts_and_compacts_at_part_limit(spark, tmp_path):
    schema = "k string, n bigint"
    table = StoredTable(
        spark,
        str(tmp_path),
        schema,
        lambda df: df.groupBy("k").agg(F.sum("n").alias("n")),
        2,
    )
    assert not table.exists() and table.read().isEmpty()
    for total in (1, 2, 3, 4):
        table.add(create_manifest_df(spark, [("a", 1)], schema), total=total)
        assert to_multiset(table.read()) == to_multiset([("a", total)])
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2
    assert table.note() == {"total": 4}


def test_incremental_upsert_with_failed_commit_matches_single_upsert(
    spark, awkward_tables, tmp_path, monkeypatch
):
    lines_df, initial_df = (
        load_table(spark, awkward_tables, name)
        for name in ("snapshot_lines", "mirror_rows")
    )
    mirror = mirrors.get_upsert_mirror(spark, str(tmp_path))
    mirrors.init_upsert_mirror(mirror, initial_df, site.FIRST_DAY)
    mirrors.apply_deltas(mirror, lines_df.where(F.col("snap_date") <= march(3)))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Storage, "create_whole", refuse_commit)
        mirrors.apply_deltas(mirror, lines_df)

    mirrors.init_upsert_mirror(mirror, initial_df, site.FIRST_DAY)
    assert mirrors.apply_deltas(mirror, lines_df) == [march(4), march(5), march(6)]
    assert mirrors.apply_deltas(mirror, lines_df) == []
    assert_matches_sql(
        mirror.read(), awkward_tables, get_reference_sql("mirror_upsert")
    )


def test_receiver_builds_same_mirror_from_published_deltas_only(
    spark, awkward_tables, layout, tmp_path
):
    backfill(
        BackupTable.announcing(load_table(spark, awkward_tables, "snapshot_lines")),
        layout,
    )
    write_backup_file(layout.deltas, snap(7), ["1|still being written"], "part-0.gz")
    mirror = mirrors.get_upsert_mirror(spark, f"{tmp_path}/mirror")
    mirrors.init_upsert_mirror(
        mirror, load_table(spark, awkward_tables, "mirror_rows"), site.FIRST_DAY
    )
    mirrors.apply_published(mirror, layout.deltas, march(4))
    with pytest.raises(IncompleteStoreError):
        mirrors.apply_published(mirror, layout.deltas, march(7))

    assert mirrors.apply_published(mirror, layout.deltas, march(6)) == [
        march(5),
        march(6),
    ]
    assert_matches_sql(
        mirror.read(), awkward_tables, get_reference_sql("mirror_upsert")
    )


def test_late_arriving_delta_is_applied_to_mirror(spark, layout, tmp_path):
    mirror = mirrors.get_upsert_mirror(spark, f"{tmp_path}/mirror")
    mirrors.init_upsert_mirror(mirror, create_history_df(spark, {}), march(1))
    write_backup_with_marker(layout.deltas, snap(2, "prompt"), ["1|a"])
    write_backup_with_marker(layout.deltas, snap(3, "late"), ["1|newer"])
    mirrors.apply_published(mirror, layout.deltas, march(3))
    write_backup_with_marker(layout.deltas, snap(2, "late"), ["1|older", "2|b"])
    assert mirrors.apply_published(mirror, layout.deltas, march(3)) == [march(2)]
    assert to_multiset(mirror.read().select("line", "n_applied")) == to_multiset(
        [("1|a", 1), ("1|newer", 2), ("2|b", 1)]
    )


def test_late_arriving_backup_is_merged_into_version_history(spark, tmp_path):
    versions = archives.get_version_table(spark, str(tmp_path))
    history = {snap(2, "prompt"): ["1|a"]}
    for available_history in (history, history | {snap(2, "late"): ["1|b"]}):
        archives.extend_versions(
            versions,
            create_history_df(spark, available_history),
            create_headers_df(spark, {}),
            march(2),
        )
    assert to_multiset(
        versions.read().select("table_name", "version_no")
    ) == to_multiset([("prompt", 1), ("late", 1)])


def test_mirror_sync_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    mirror = mirrors.get_plain_mirror(spark, str(tmp_path))
    mirror.replace(
        deduplicate_by_key(create_history_df(spark, {snap(1): ["1|old", "2|gone"]}))
    )
    sync_args = (
        create_history_df(spark, {snap(5): ["1|new", "3|added"]}),
        create_headers_df(spark, {}),
        march(5),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Storage, "create_whole", refuse_commit)
        mirrors.sync_mirror(mirror, *sync_args)
    assert to_multiset(mirror.read().select("line")) == to_multiset(
        [("1|old",), ("2|gone",)]
    )

    mirrors.sync_mirror(mirror, *sync_args)
    assert to_multiset(mirror.read().select("line")) == to_multiset(
        [("1|new",), ("3|added",)]
    )
    assert to_multiset(
        mirrors.sync_mirror(mirror, *sync_args).select("outcome")
    ) == to_multiset([("keep",)] * 2)


def get_state_as_of(tables_dir, day):
    statement = get_reference_sql("snapshot_restore").replace(
        "2024-03-04", day.isoformat()
    )
    return to_multiset(
        fetch_sql_rows(
            tables_dir, f"SELECT schema_name, table_name, line FROM ({statement})"
        )
    )


def test_line_archive_restores_every_backup(spark, awkward_tables, tmp_path):
    archive = archives.archive_lines(
        *site.load_lines_and_headers(spark, awkward_tables), str(tmp_path)
    )
    for day in map(march, range(-10, 8)):
        assert to_multiset(
            archives.read_archived_lines(archive, day)
        ) == get_state_as_of(awkward_tables, day)


def test_incremental_version_history_matches_full_build(
    spark, awkward_tables, tmp_path
):
    lines_df, headers_df = site.load_lines_and_headers(spark, awkward_tables)
    versions = archives.get_version_table(spark, str(tmp_path))
    archives.build_versions(versions, lines_df, headers_df, march(2))
    for day in (3, 4, 4, 3, 5, 6):
        archives.extend_versions(versions, lines_df, headers_df, march(day))
    assert_matches_sql(
        versions.read(), awkward_tables, get_reference_sql("record_version_history")
    )


def test_change_store_supports_daily_incremental_updates(
    spark, awkward_tables, tmp_path
):
    backup_dfs = site.load_lines_and_headers(spark, awkward_tables)
    store = ChangeStore(spark, str(tmp_path))
    store.build(*(df.where(F.col("snap_date") <= march(3)) for df in backup_dfs))
    for day in (4, 5, 5):
        store.extend(*backup_dfs, march(day))
    for day in (march(-1), march(5)):
        assert to_multiset(
            store.restore(day).select(*TABLE, "line")
        ) == get_state_as_of(awkward_tables, day)


def test_change_store_over_manifest_limit_is_built_and_restored_in_passes(
    spark, tmp_path, monkeypatch
):
    history = {
        snap(day, table): ["same", str(day)] for day in range(1, 5) for table in "abc"
    }
    monkeypatch.setattr(manifests, "MAX_ENTRIES", 6)
    monkeypatch.setattr(manifests, "PASS_SNAPSHOTS", 6)
    store = ChangeStore(spark, str(tmp_path))
    store.build(create_history_df(spark, history), create_headers_df(spark, {}))
    assert to_multiset(store.restore(march(4)).select("line")) == to_multiset(
        [("same",), ("4",)] * 3
    )


def test_restore_fails_only_when_required_change_set_is_missing(spark, tmp_path):
    store = ChangeStore(spark, str(tmp_path))
    with pytest.raises(IncompleteStoreError):
        store.restore(march(1))
    store.build(
        create_history_df(spark, {snap(1): ["a"], snap(2): ["b"], snap(3): ["c"]}),
        create_headers_df(spark, {}),
    )
    change_set_dir = Path(store.sets.folder(snap(2)))
    for file in change_set_dir.iterdir():
        file.unlink()

    assert to_multiset(store.restore(march(1)).select("line")) == to_multiset([("a",)])
    with pytest.raises(IncompleteStoreError):
        store.restore(march(3))
    change_set_dir.rmdir()
    with pytest.raises(IncompleteStoreError):
        store.restore(march(2))


def reference_ranges(tables_dir, max_lines):
    fingerprints_by_table = defaultdict(lambda: (set(), set()))
    statement = """SELECT schema_name, table_name, 0, line FROM mirror_rows UNION ALL
                   SELECT schema_name, table_name, 1, line FROM snapshot_lines WHERE snap_date = '2024-02-21'"""
    for schema_name, table_name, side, line in fetch_sql_rows(tables_dir, statement):
        fingerprints_by_table[schema_name, table_name][side].add(
            hashlib.sha256(line.encode()).hexdigest()
        )

    def drill_down(prefix, *sides):
        mirror, backup = (
            {fp for fp in side if fp.startswith(prefix)} for side in sides
        )
        if mirror == backup:
            return []
        if max(len(mirror), len(backup)) <= max_lines:
            return [(prefix, len(mirror), len(backup))]
        return [
            diff_range
            for digit in "0123456789abcdef"
            for diff_range in drill_down(prefix + digit, mirror, backup)
        ]

    return to_multiset(
        (*table, *diff_range)
        for table, sides in fingerprints_by_table.items()
        for diff_range in drill_down("", *sides)
    )


def test_drilldown_ranges_match_recursive_reference(spark, tables):
    assert to_multiset(mirror_checksum_drilldown(spark, tables)) == reference_ranges(
        tables, 16
    )


def test_multi_pass_drilldown_matches_reference(spark, sample_tables):
    backup_df = load_table(spark, sample_tables, "snapshot_lines").where(
        F.col("snap_date") == site.FIRST_DAY
    )
    ranges_df = find_differing_ranges(
        load_table(spark, sample_tables, "mirror_rows"),
        backup_df,
        max_lines=1,
        digits_per_pass=1,
    )
    assert to_multiset(ranges_df) == reference_ranges(sample_tables, 1)
