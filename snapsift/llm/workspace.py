"""Scratch storage for multi-step operators whose intermediate results are about as large as the corpus."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from snapsift.runtime.scratch import interim_table

Store = Callable[[DataFrame, str], DataFrame]

_SETTINGS = {
    # Shuffle files from a completed step are never reused, so Spark can clean them up immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process a few megabytes at a time, so larger batches would only waste JVM and Python memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield ``store(df, purpose)``, which writes an intermediate result to shared storage and reads it back.

    If an executor is lost, only the current step is recomputed. On exit, the tables are deleted and the session
    config is restored, so any result needed afterwards must be written with ``materialize``.
    """
    with ExitStack() as stack:
        for key, value in _SETTINGS.items():
            stack.callback(spark.conf.set, key, spark.conf.get(key))
            spark.conf.set(key, value)
        yield lambda df, purpose: stack.enter_context(interim_table(df, purpose))
