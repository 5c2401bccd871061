"""Read backups supplied as raw bytes in a table of ``file_path`` and ``file_bytes``.

Unlike Spark's text reader, this reader validates each file as a whole: a file that is truncated or is not valid
UTF-8 yields no lines and is reported as corrupt instead.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsift.functions.dates import parse_snap_id
from snapsift.functions.lines import is_sidecar
from snapsift.functions.paths import segment_from_end, template_segment
from snapsift.keys import SNAPSHOT
from snapsift.layout import BACKUP_FOLDER
from snapsift.runtime.scratch import materialize
from snapsift.sources.file_decoding import BLOCKS_SCHEMA, decode_batches

_FOUR_SEGMENTS = r"\A[^/]+/[^/]+/[^/]+/[^/]+\z"


class FileScan(NamedTuple):
    """Decoded lines (``line``) and corrupt files (``damage``), each with the snapshot columns and ``file_name``."""

    lines: DataFrame
    damaged: DataFrame


def locate_files(files: DataFrame) -> DataFrame:
    """Filter to paths matching ``{yyyyMMdd}/{schema}/{table}/{name}`` and add the snapshot columns and ``file_name``."""
    path = F.col("file_path")
    return (
        files.where(path.rlike(_FOUR_SEGMENTS))
        .withColumns(
            {
                "snap_date": parse_snap_id(
                    template_segment(path, BACKUP_FOLDER, "date")
                ),
                "schema_name": template_segment(path, BACKUP_FOLDER, "schema"),
                "table_name": template_segment(path, BACKUP_FOLDER, "table"),
                "file_name": segment_from_end(path, 1),
            }
        )
        .where(F.col("snap_date").isNotNull())
    )


def scan_files(files: DataFrame, corrupt_files_path: str) -> FileScan:
    """Decode all data files once and list the corrupt ones in a new Parquet table at ``corrupt_files_path``.

    Lines may end with LF, CRLF or CR, and a leading byte order mark is stripped.
    """
    data_files = (
        locate_files(files)
        .where(~is_sidecar("file_name"))
        .select("file_path", "file_bytes")
    )
    blocks = locate_files(data_files.mapInArrow(decode_batches, BLOCKS_SCHEMA))
    line = F.explode_outer(F.split("block", "\n", -1)).alias("line")
    decoded = materialize(
        blocks.select(*SNAPSHOT, "file_name", line, "damage"), "decoded-files"
    )
    corrupt_files = decoded.where(F.col("damage").isNotNull()).drop("line")
    corrupt_files.write.parquet(corrupt_files_path)
    return FileScan(
        decoded.where(F.col("damage").isNull()).drop("damage"), corrupt_files
    )
