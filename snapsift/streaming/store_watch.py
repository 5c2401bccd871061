"""Streaming jobs that derive run triggers and upload volume from object store notifications."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapsift.functions.dates import hour_start, snap_id
from snapsift.keys import TABLE
from snapsift.operators.compare import aggregate_adjacent_days
from snapsift.operators.objects import BACKUP, is_data, is_marker, get_put_events
from snapsift.sources.stored_table import StoredTable
from snapsift.streaming.first_seen import deduplicate_stream
from snapsift.streaming.runner import add_batch, start_stream


def _get_earliest_triggers(triggers: DataFrame) -> DataFrame:
    return triggers.groupBy(*TABLE, "curr_id", "prev_id").agg(
        F.min("ready_at").alias("ready_at")
    )


@dataclass(frozen=True)
class RunTriggers:
    """Stores one trigger per table and day once that day's and the previous day's backups have markers.

    Markers are held in streaming state to be matched with the adjacent day's marker. A late event can only move
    ``ready_at`` earlier.
    """

    spark: SparkSession
    path: str

    @property
    def _triggers(self) -> StoredTable:
        schema = "schema_name string, table_name string, curr_id string, prev_id string, ready_at timestamp_ntz"
        return StoredTable(
            self.spark, self.path, schema, _get_earliest_triggers, max_parts=1
        )

    def start(
        self, events_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        markers_df = get_put_events(events_df, BACKUP).where(is_marker())
        triggers_df = (
            aggregate_adjacent_days(
                markers_df, TABLE, complete_at=(F.min, F.col("event_at"))
            )
            .dropna()
            .select(
                *TABLE,
                snap_id(F.col("snap_date")).alias("curr_id"),
                snap_id(F.date_sub("snap_date", 1)).alias("prev_id"),
                F.greatest("prev_complete_at", "curr_complete_at").alias("ready_at"),
            )
        )
        return start_stream(
            triggers_df,
            self.path,
            lambda rows, batch_id: add_batch(self._triggers, rows, batch_id),
            trigger_interval,
        )

    def read(self) -> DataFrame:
        return self._triggers.read()


def _aggregate_hourly_totals(rows: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in ("n_uploads", "n_bytes", "n_late"))
    return rows.groupBy("schema_name", "hour_start").agg(*sum_exprs)


@dataclass(frozen=True)
class UploadVolume:
    """Maintains hourly totals of uploaded backup files per schema, deduplicating redelivered events.

    ``n_late`` counts the files that arrived after their snapshot date.
    """

    spark: SparkSession
    path: str

    @property
    def _totals(self) -> StoredTable:
        schema = "schema_name string, hour_start timestamp_ntz, n_uploads bigint, n_bytes bigint, n_late bigint"
        return StoredTable(
            self.spark, self.path, schema, _aggregate_hourly_totals, max_parts=1
        )

    def start(
        self, events_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        event_at = F.col("event_at")
        uploads_df = (
            get_put_events(events_df, BACKUP)
            .where(is_data())
            .select(
                "event_id",
                "schema_name",
                hour_start(event_at).alias("hour_start"),
                F.lit(1).alias("n_uploads"),
                F.coalesce("size_bytes", F.lit(0)).alias("n_bytes"),
                (event_at.cast("date") > F.col("snap_date"))
                .cast("int")
                .alias("n_late"),
            )
        )
        return start_stream(
            deduplicate_stream(uploads_df, uploads_df.columns),
            self.path,
            self._add_up,
            trigger_interval,
        )

    def _add_up(self, uploads_df: DataFrame, batch_id: int) -> None:
        add_batch(self._totals, _aggregate_hourly_totals(uploads_df), batch_id)

    def read(self) -> DataFrame:
        return self._totals.read()
