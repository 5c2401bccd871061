"""File operations that jobs perform outside Spark, on any Hadoop file system or a mounted disk."""

import os
import re
import shutil
from contextlib import closing
from pathlib import Path
from typing import Protocol

from pyspark.sql import SparkSession

_FILE_SCHEME = re.compile(r"\Afile:(//[^/]*)?")


class FileSystem(Protocol):
    """Minimal file system interface. Paths are Spark-style strings, with or without a URI scheme."""

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""

    def is_folder(self, path: str) -> bool:
        """Return whether the path is an existing folder."""

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents if they do not exist."""

    def entries(self, folder: str) -> dict[str, bool]:
        """Map the name of each direct child of ``folder`` to whether it is a folder."""

    def read(self, path: str) -> bytes:
        """Return the contents of a file."""

    def write(self, path: str, content: bytes) -> None:
        """Create or overwrite a file, creating parent folders as needed."""

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder. The target must not exist, but its parent must."""

    def delete_folder(self, path: str) -> None:
        """Recursively delete a folder if it exists."""


class HadoopFileSystem:
    """Access to ``s3a://``, ``hdfs://`` and similar paths using the session's connectors and credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def is_mounted(self) -> bool:
        return self._fs.getUri().getScheme() == "file"

    def working_folder(self) -> str:
        return self._fs.getWorkingDirectory().toUri().getPath()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def make_folder(self, path: str) -> None:
        if not self._fs.mkdirs(self._path(path)):
            raise OSError(f"cannot create the folder {path}")

    def entries(self, folder: str) -> dict[str, bool]:
        return {
            status.getPath().getName(): status.isDirectory()
            for status in self._fs.listStatus(self._path(folder))
        }

    def read(self, path: str) -> bytes:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes())

    def write(self, path: str, content: bytes) -> None:
        with closing(self._fs.create(self._path(path), True)) as stream:
            stream.write(content)

    def rename(self, source: str, target: str) -> None:
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def delete_folder(self, path: str) -> None:
        self._fs.delete(self._path(path), True)


class MountedFileSystem:
    """Direct access to local disks and network mounts, where Hadoop would spawn ``chmod`` per file and folder."""

    def __init__(self, working_folder: str):
        self._working_folder = Path(working_folder)

    def _path(self, path: str) -> Path:
        return self._working_folder / _FILE_SCHEME.sub("", path)

    def exists(self, path: str) -> bool:
        return os.path.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return os.path.isdir(self._path(path))

    def make_folder(self, path: str) -> None:
        self._path(path).mkdir(parents=True, exist_ok=True)

    def entries(self, folder: str) -> dict[str, bool]:
        return {entry.name: entry.is_dir() for entry in os.scandir(self._path(folder))}

    def read(self, path: str) -> bytes:
        return self._path(path).read_bytes()

    def write(self, path: str, content: bytes) -> None:
        file = self._path(path)
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)

    def rename(self, source: str, target: str) -> None:
        self._path(source).rename(self._path(target))

    def delete_folder(self, path: str) -> None:
        if self.exists(path):
            shutil.rmtree(self._path(path))


def get_file_system(spark: SparkSession, root: str) -> FileSystem:
    """Return the file system that Spark resolves ``root`` to."""
    hadoop_fs = HadoopFileSystem(spark, root)
    return (
        MountedFileSystem(hadoop_fs.working_folder())
        if hadoop_fs.is_mounted()
        else hadoop_fs
    )
