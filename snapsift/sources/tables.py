"""Schemas and readers for the Parquet tables describing a backup site. Built-in queries expect them in one folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsift.keys import SNAPSHOT_SCHEMA
from snapsift.runtime.storage import literal_path
from snapsift.sources.formats import get_max_batch_bytes, create_stream_reader

SCHEMAS = {
    "snapshot_lines": f"{SNAPSHOT_SCHEMA}, file_name string, arrived_at timestamp_ntz, line string",
    "snapshot_headers": f"{SNAPSHOT_SCHEMA}, header_line string",
    "backup_prev": "file_name string, line string",
    "backup_curr": "file_name string, line string",
    "backup_files": "file_path string, file_bytes binary",
    "hashed_dumps": f"{SNAPSHOT_SCHEMA}, framed string",
    "mirror_rows": "schema_name string, table_name string, line string, loaded_at timestamp_ntz",
    "ticket_snapshots": (
        "ticket_id bigint, snap_date date, parent_id bigint, ticket_state string, subject string, "
        "body_text string, refund decimal(12,2), tags array<string>, "
        "contact struct<email:string,town:string>, changed_at timestamp_ntz"
    ),
    "store_events": (
        "event_id bigint, event_at timestamp_ntz, event_kind string, object_uri string, size_bytes bigint"
    ),
    "received_lines": f"{SNAPSHOT_SCHEMA}, folder_kind string, file_name string, line string",
    "batch_tables": "table_label string",
    "run_requests": (
        "request_id bigint, submitted_at timestamp_ntz, input_root string, output_root string, "
        "schema_name string, table_name string, prev_id string, curr_id string, dup_root string"
    ),
}


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``, which can be a single file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        literal_path(f"{folder}/{name}.parquet")
    )


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` as a streaming file source."""
    # Streaming sources accept a folder or a glob, but not a single file. This glob matches both table layouts.
    pattern = literal_path(f"{folder}/{name}") + ".{parquet}"
    return create_stream_reader(spark, SCHEMAS[name]).parquet(pattern)


def get_largest_batch_bytes(spark: SparkSession, folder: str, name: str) -> int:
    """Return the maximum size of a ``stream_table`` micro-batch in bytes. Files are never split across batches."""
    files = spark.read.format("binaryFile").load(
        literal_path(f"{folder}/{name}.parquet")
    )
    total_bytes, max_file_bytes = files.agg(
        F.zeroifnull(F.sum("length")), F.zeroifnull(F.max("length"))
    ).first()
    return max(min(total_bytes, get_max_batch_bytes(spark)), max_file_bytes)
