"""Incrementally maintain a receiver's mirror table from a stream of backup lines."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapsift.keys import RECORD
from snapsift.operators.compare import with_record_key
from snapsift.operators.mirror import (
    RECORDS_SCHEMA,
    get_latest_per_key,
    deduplicate_by_key,
)
from snapsift.sources.stored_table import StoredTable
from snapsift.streaming.runner import add_batch, start_stream


def _get_latest_records(records: DataFrame) -> DataFrame:
    return get_latest_per_key(records, "last_seen")


@dataclass(frozen=True)
class MirrorStream:
    """Upserts each micro-batch by record key, keeping the latest ``snap_date`` regardless of arrival order."""

    spark: SparkSession
    path: str

    @property
    def _mirror(self) -> StoredTable:
        return StoredTable(
            self.spark,
            self.path,
            f"{RECORDS_SCHEMA}, last_seen date",
            _get_latest_records,
            keys=RECORD,
        )

    def seed(self, lines: DataFrame) -> None:
        """Initialize the mirror with lines treated as older than any backup. No-op if the mirror already exists."""
        if not self._mirror.exists():
            self._mirror.replace(
                deduplicate_by_key(lines).withColumn(
                    "last_seen", F.lit(None).cast("date")
                )
            )

    def start(
        self, lines: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        records = with_record_key(lines).withColumnRenamed("snap_date", "last_seen")
        return start_stream(
            records,
            self.path,
            lambda batch_df, batch_id: add_batch(
                self._mirror, _get_latest_records(batch_df), batch_id
            ),
            trigger_interval,
        )

    def read(self) -> DataFrame:
        return self._mirror.read()
