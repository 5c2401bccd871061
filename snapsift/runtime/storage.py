"""Folder and small-file operations on any file system that Spark supports.

This module never reads or writes table data. It handles what Spark's readers and writers do not expose:
header files, marker files and the folders themselves.
"""

import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from typing import TypeVar

from pyspark.sql import SparkSession

from snapsift.runtime.file_systems import get_file_system

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_CALLS = 16
_GLOB_CHARACTERS = re.compile(r"[\\*?\[\]{}]")


def map_concurrently(
    action: Callable[[Item], Result],
    items: Iterable[Item],
    workers: int = CONCURRENT_CALLS,
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool, since storage and Spark calls are mostly I/O-bound.

    A failure does not cancel the other items; the first error is raised after all of them finish.
    """
    items = list(items)
    if len(items) <= 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor(workers) as pool:
        futures = [pool.submit(action, item) for item in items]
    return [future.result() for future in futures]


def generate_unique_name() -> str:
    """Generate a folder name that is unique across runs and sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def literal_path(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat every path as a glob pattern."""
    return _GLOB_CHARACTERS.sub(r"\\\g<0>", path)


class Storage:
    """Client for the file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._files = get_file_system(spark, root)

    def exists(self, path: str) -> bool:
        return self._files.exists(path)

    def is_folder(self, path: str) -> bool:
        return self._files.is_folder(path)

    def make_folder(self, path: str) -> None:
        self._files.make_folder(path)

    def names(self, folder: str) -> list[str]:
        """Return the names of a folder's direct children, or an empty list if the folder is missing."""
        return list(self._files.entries(folder)) if self.exists(folder) else []

    def file_names(self, folder: str) -> list[str]:
        """Return the names of the top-level files in a folder, which must exist."""
        return [
            name
            for name, is_folder in self._files.entries(folder).items()
            if not is_folder
        ]

    def walk(self, root: str, patterns: Sequence[str]) -> list[tuple[str, ...]]:
        """Return the folders under ``root`` that match one regex per level, as tuples of path segments."""

        def list_subfolders(parent: tuple[str, ...]) -> list[tuple[str, ...]]:
            entries = self._files.entries("/".join((root, *parent)))
            names = (name for name, is_folder in entries.items() if is_folder)
            return [
                (*parent, name)
                for name in names
                if re.fullmatch(patterns[len(parent)], name)
            ]

        level = [()] if self.exists(root) else []
        for _ in patterns:
            level = [
                child
                for children in map_concurrently(list_subfolders, level)
                for child in children
            ]
        return level

    def read(self, path: str) -> bytes | None:
        """Return the contents of a small file, or None if it is missing."""
        return self._files.read(path) if self.exists(path) else None

    def write(self, path: str, content: bytes) -> None:
        self._files.write(path, content)

    def create_whole(self, path: str, content: bytes) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        folder, _, name = path.rpartition("/")
        temp_path = f"{folder}/.{name}.{generate_unique_name()}"
        self.write(temp_path, content)
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Move a file or folder, raising ``FileExistsError`` if the target exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(target.rpartition("/")[0])
        self._files.rename(source, target)


class OwnFolder(Storage):
    """A uniquely named temporary folder owned by this run. The library never deletes anything else."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent)
        self.path = f"{parent.rstrip('/')}/{prefix}-{generate_unique_name()}"

    def discard(self) -> None:
        self._files.delete_folder(self.path)

    def __enter__(self) -> "OwnFolder":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()


def check_writable(spark: SparkSession, root: str) -> None:
    """Check that a file can be created under ``root``, propagating the storage error if not."""
    with OwnFolder(spark, root, "_probe") as folder:
        folder.write(f"{folder.path}/empty", b"")
