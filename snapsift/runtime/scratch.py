"""Scratch storage for intermediate results, kept in the shared checkpoint folder to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from snapsift.errors import SnapsiftError
from snapsift.runtime.session import is_local
from snapsift.runtime.storage import OwnFolder, literal_path

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scratch_folders: list[OwnFolder] = []


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder (``spark.checkpoint.dir``). Only a local session may leave it unset."""
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise SnapsiftError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="snapsift-")


def _create_folder(spark: SparkSession, purpose: str) -> OwnFolder:
    return OwnFolder(spark, get_shared_root(spark), f"snapsift-{purpose}")


def allocate_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared root and register it for cleanup."""
    folder = _create_folder(spark, purpose)
    _scratch_folders.append(folder)
    return folder.path


def cleanup_scratch() -> None:
    """Delete this process's scratch folders. Call only when the results that read from them are no longer needed."""
    while _scratch_folders:
        _scratch_folders.pop().discard()


def _through_table(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal_path(path))


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back to truncate lineage and give the planner their actual size."""
    return _through_table(rows, allocate_scratch_path(rows.sparkSession, purpose))


@contextmanager
def interim_table(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block, deleting the table on exit."""
    with _create_folder(rows.sparkSession, purpose) as folder:
        yield _through_table(rows, folder.path)
