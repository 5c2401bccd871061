"""File formats for snapshot folders: line-delimited text and Parquet."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader

from snapsift.runtime.session import get_shuffle_partitions
from snapsift.runtime.storage import literal_path

STREAM_BYTES_PER_TASK = 128 << 20

# By default Spark ignores files over a week older than the newest one, which could drop late-arriving backup files.
UNLIMITED_FILE_AGE = "36500d"


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the input size limit for one micro-batch, in bytes."""
    return STREAM_BYTES_PER_TASK * get_shuffle_partitions(spark)


def create_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a stream reader that processes every file, oldest first, in micro-batches sized to the cluster."""
    return spark.readStream.schema(schema).options(
        maxBytesPerTrigger=get_max_batch_bytes(spark), maxFileAge=UNLIMITED_FILE_AGE
    )


def _create_writer(rows: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    """Create an append-mode writer with the success marker disabled. The caller writes it after the header."""
    return (
        rows.write.mode("append")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        .partitionBy(*partition_by)
    )


@dataclass(frozen=True)
class TextLines:
    """Text format with one ``line`` per row and one file per task and folder. Reads infer the codec from the extension.

    ``skip_damaged`` ignores corrupt files and is meant for callers that validate line counts themselves.
    """

    compression: str
    skip_damaged: bool = False
    schema: ClassVar[str] = "line string"

    def read(self, spark: SparkSession, folders: Sequence[str]) -> DataFrame:
        reader = spark.read.schema(self.schema).option(
            "ignoreCorruptFiles", self.skip_damaged
        )
        return reader.text([literal_path(folder) for folder in folders])

    def write(
        self, rows: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        _create_writer(rows, partition_by).option("maxRecordsPerFile", 0).text(
            path, compression=self.compression
        )


@dataclass(frozen=True)
class Parquet:
    """Parquet format with an explicit schema, so that empty folders can be read too.

    Dictionary encoding is disabled for lines and digests: they rarely repeat, so attempting it wastes time.
    """

    schema: str

    def read(self, spark: SparkSession, folders: Sequence[str]) -> DataFrame:
        return spark.read.schema(self.schema).parquet(
            *(literal_path(folder) for folder in folders)
        )

    def write(
        self, rows: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        options = {
            f"parquet.enable.dictionary#{column}": "false"
            for column in ("line", "digest")
        }
        _create_writer(rows, partition_by).options(**options).parquet(path)


FileFormat = TextLines | Parquet

PLAIN_TEXT = TextLines("none")
GZIP_TEXT = TextLines("gzip")
