"""Deduplicate lines across a table's entire history, emitting each distinct line only once."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapsift.keys import TABLE
from snapsift.sources.stored_table import StoredTable
from snapsift.streaming.runner import add_batch, start_stream
from snapsift.streaming.texts import (
    union_with_lines,
    with_line_identity,
    resolve_line_text,
)


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Emit each key once, in the first micro-batch that contains it. Requires the 'update' output mode.

    On a stream, ``dropDuplicates`` would shuffle every duplicate of a hot key to one task, whereas an aggregation
    combines them map-side first. A key is new if its earliest and latest batch timestamps are equal.
    """
    is_first_batch = F.min("_batch_time") == F.max("_batch_time")
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(is_first_batch.alias("_is_new"), *aggregates)
        .where("_is_new")
        .drop("_is_new")
    )


@dataclass(frozen=True)
class FirstSeenLines:
    """Appends each line once per table, even if it disappears and later returns. The state stores no line text."""

    spark: SparkSession
    path: str

    @property
    def _output(self) -> StoredTable:
        schema = "schema_name string, table_name string, line string, seen_date date"
        return StoredTable(self.spark, self.path, schema)

    def start(
        self, lines: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        new_keys = deduplicate_stream(
            with_line_identity(lines),
            ["identity", *TABLE],
            F.min("snap_date").alias("seen_date"),
        )
        return start_stream(
            union_with_lines(new_keys, lines), self.path, self._append, trigger_interval
        )

    def _append(self, batch_df: DataFrame, batch_id: int) -> None:
        add_batch(self._output, resolve_line_text(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self._output.read()
