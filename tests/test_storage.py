"""Check that Storage behaves the same on locally mounted and Hadoop-only file systems."""

import uuid
from pathlib import Path

import pytest

from snapsift.layout import HEADER_FILE, MARKER_FILE, Layout
from snapsift.plans.daily_batch import publish_batch
from snapsift.runtime.storage import OwnFolder, Storage
from snapsift.sources.stored_table import StoredTable
from tests.support import (
    to_multiset,
    create_lines_df,
    march,
    read_published_lines,
    write_backup_file,
    write_header_file,
    settings,
    read_sidecar,
    snap,
)


@pytest.fixture(params=["plain path", "file URI", "Hadoop"])
def root(request, spark, tmp_path):
    """Yield a path or URI for ``tmp_path``. Hadoop's ViewFs stands in for HDFS or an object store."""
    mount_table = uuid.uuid4().hex
    roots = {
        "plain path": str(tmp_path),
        "file URI": tmp_path.as_uri(),
        "Hadoop": f"viewfs://{mount_table}/data",
    }
    with settings(
        spark, {f"fs.viewfs.mounttable.{mount_table}.link./data": tmp_path.as_uri()}
    ):
        yield roots[request.param]


def test_storage_writes_and_lists_files_and_move_never_overwrites(
    spark, root, tmp_path
):
    storage = Storage(spark, root)
    assert (
        storage.read(f"{root}/a/b c/file") is None and storage.names(f"{root}/a") == []
    )
    storage.create_whole(f"{root}/a/b c/file", b"\x00\xff")
    storage.write(f"{root}/a/other", b"")

    assert (
        storage.read(f"{root}/a/b c/file")
        == Path(tmp_path, "a/b c/file").read_bytes()
        == b"\x00\xff"
    )
    assert storage.walk(root, ["a", ".+"]) == [("a", "b c")]
    with pytest.raises(FileExistsError):
        storage.move(f"{root}/a/other", f"{root}/a/b c/file")


def test_own_folder_cleanup_preserves_sibling_folders(spark, root, tmp_path):
    Path(tmp_path, "work-of-another-run").mkdir()
    with OwnFolder(spark, root, "work") as work_dir:
        work_dir.write(f"{work_dir.path}/deep/file", b"")
    assert [entry.name for entry in tmp_path.iterdir()] == ["work-of-another-run"]


def test_batch_is_published_and_overwritten_on_rerun(spark, root, layout):
    for table in ("a", "b c"):
        write_backup_file(layout.backups, snap(4, table), ["old"], "part-0.gz")
        write_header_file(layout.backups, snap(5, table), "id")
    for new_line in ("first", "second"):
        write_backup_file(layout.backups, snap(5, "b c"), ["old", new_line])
        publish_batch(
            spark, ["s.a", "s.b c"], Layout(f"{root}/in", f"{root}/out"), march(6)
        )

        assert read_published_lines(layout.deltas, snap(5, "b c")) == [new_line]
        assert [
            read_sidecar(layout.deltas, snap(5, "a"), name)
            for name in (HEADER_FILE, MARKER_FILE)
        ] == ["id\n", "0\n"]


def test_stored_table_lists_unused_parts_and_keeps_them_readable(spark, root):
    table = StoredTable(spark, f"{root}/table", "line string")
    table.replace(create_lines_df(spark, ["former"]))
    previous_df = table.read()
    assert table.unused_parts() == []
    table.replace(create_lines_df(spark, ["a"]))
    table.add(create_lines_df(spark, ["b"]))

    assert to_multiset(table.read()) == to_multiset([("a",), ("b",)])
    assert (
        to_multiset(previous_df)
        == to_multiset(spark.read.parquet(*table.unused_parts()))
        == to_multiset([("former",)])
    )
