"""Streaming queries. Each job reads a table's files as a stream until the backlog is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from snapsift.runtime.scratch import allocate_scratch_path
from snapsift.sources.tables import get_largest_batch_bytes, load_table, stream_table
from snapsift.streaming.daily_deltas import DailyDeltaStream
from snapsift.streaming.first_seen import FirstSeenLines
from snapsift.streaming.mirror import MirrorStream
from snapsift.streaming.runner import run_backlog
from snapsift.streaming.store_watch import RunTriggers, UploadVolume
from snapsift.streaming.table_delta import TableDeltaStream


def _run_table_stream(
    start: Callable[[DataFrame], StreamingQuery],
    spark: SparkSession,
    sf_dir: str,
    table: str,
) -> None:
    run_backlog(
        start,
        stream_table(spark, sf_dir, table),
        get_largest_batch_bytes(spark, sf_dir, table),
    )


def stream_table_delta(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the ledger's new lines incrementally as the current backup's files arrive, and return them."""
    job = TableDeltaStream(
        load_table(spark, sf_dir, "backup_prev"),
        allocate_scratch_path(spark, "table-delta"),
    )
    _run_table_stream(job.start, spark, sf_dir, "backup_curr")
    job.finish()
    return job.read()


def stream_daily_deltas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily deltas for all tables, updating them when files for either day arrive late."""
    job = DailyDeltaStream(spark, allocate_scratch_path(spark, "daily-deltas"))
    _run_table_stream(job.start, spark, sf_dir, "snapshot_lines")
    return job.read()


def stream_first_seen_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines per table, emitting each distinct line exactly once."""
    job = FirstSeenLines(spark, allocate_scratch_path(spark, "first-seen"))
    _run_table_stream(job.start, spark, sf_dir, "snapshot_lines")
    return job.read()


def stream_mirror_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert all backup files into the consumer's mirror and return it. Files may arrive in any order."""
    job = MirrorStream(spark, allocate_scratch_path(spark, "mirror"))
    job.seed(load_table(spark, sf_dir, "mirror_rows"))
    _run_table_stream(job.start, spark, sf_dir, "snapshot_lines")
    return job.read()


def stream_run_triggers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Emit one trigger per run once both of its backups are marked complete."""
    job = RunTriggers(spark, allocate_scratch_path(spark, "triggers"))
    _run_table_stream(job.start, spark, sf_dir, "store_events")
    return job.read()


def stream_upload_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate backup upload volume by hour and schema."""
    job = UploadVolume(spark, allocate_scratch_path(spark, "upload-volume"))
    _run_table_stream(job.start, spark, sf_dir, "store_events")
    return job.read()
