"""Shared helpers for starting streaming jobs and writing micro-batches to a stored table exactly once."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from snapsift.runtime.session import SHUFFLE_PARTITIONS, get_shuffle_partitions
from snapsift.sources.stored_table import StoredTable

# Late rows are never dropped, so no watermark bounds the state and it must be able to spill to disk.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Each state partition has its own off-heap write buffer, and an executor may hold dozens.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
}

# Compressed input bytes per task. The data expands 10-40x as keys and counters in the task's hash tables.
SCAN_TASK_BYTES = 8 << 20
STATE_TASK_BYTES = 16 << 20


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start_stream(
    updates_df: DataFrame,
    path: str,
    on_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a streaming query checkpointed at ``{path}/_checkpoint``.

    With a ``trigger_interval``, such as '5 minutes', the query runs until stopped. Otherwise it processes all
    available data and terminates.
    """
    spark = updates_df.sparkSession
    writer = updates_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{path}/_checkpoint"
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    defaults = {
        **_STATE_SETTINGS,
        SHUFFLE_PARTITIONS: str(get_shuffle_partitions(spark)),
    }
    with _override_settings(
        spark,
        {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        },
    ):
        return writer.foreachBatch(on_batch).start()


def run_backlog(
    start: Callable[[DataFrame], StreamingQuery],
    stream_df: DataFrame,
    max_batch_bytes: int,
) -> None:
    """Process a stream's backlog in fixed-size tasks, given the size of its largest batch in bytes.

    Adaptive query execution does not resize state partitions, so a larger batch would only produce larger tasks.
    The partition count is derived from the batch size instead. A resumed query keeps its original partition count.
    """
    spark = stream_df.sparkSession
    num_partitions = max(
        get_shuffle_partitions(spark), ceil(max_batch_bytes / STATE_TASK_BYTES)
    )
    with _override_settings(
        spark,
        {
            SHUFFLE_PARTITIONS: str(num_partitions),
            "spark.sql.files.maxPartitionBytes": str(SCAN_TASK_BYTES),
        },
    ):
        start(stream_df).awaitTermination()


def add_batch(table: StoredTable, rows: DataFrame, batch_id: int) -> None:
    """Append a micro-batch idempotently, since Spark may replay an already written batch after a restart."""
    if table.note().get("batch_id", -1) < batch_id:
        table.add(rows, batch_id=batch_id)
    else:
        # Spark commits the state of a replayed batch only if its rows are recomputed.
        rows.write.format("noop").mode("append").save()
