"""Incrementally maintain daily deltas for all tables, handling late and out-of-order files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapsift.keys import SNAPSHOT, SNAPSHOT_SCHEMA, TABLE
from snapsift.operators.compare import aggregate_adjacent_days, is_new
from snapsift.operators.timeline import filter_consecutive_days, build_snapshot_calendar
from snapsift.sources.stored_table import StoredTable
from snapsift.streaming.runner import add_batch, start_stream
from snapsift.streaming.texts import (
    union_with_lines,
    with_line_identity,
    resolve_line_text,
)


def _merge_candidates(candidates: DataFrame) -> DataFrame:
    """Merge updates per snapshot and line. Order does not matter, as counts only increase and retractions are final."""
    return candidates.groupBy(*SNAPSHOT, "line").agg(
        F.max("copies").alias("copies"), F.bool_or("withdrawn").alias("withdrawn")
    )


def _compute_candidate_updates(lines: DataFrame) -> DataFrame:
    """Emit each micro-batch's updates: lines that are new so far, and retractions for those found on the previous day.

    Every row is also counted under a null line, a sentinel recording that its snapshot has started arriving. Only
    lines stored by an earlier batch need a retraction, so the many lines that were never new are never written.
    """
    batch_time = F.current_timestamp()
    identity_with_sentinel = F.explode(F.array("identity", F.lit(None))).alias(
        "identity"
    )
    daily_counts = aggregate_adjacent_days(
        with_line_identity(lines).select(
            *SNAPSHOT, identity_with_sentinel, batch_time.alias("batch_time")
        ),
        ["identity", *TABLE],
        copies=(F.count, F.lit(1)),
        first_batch=(F.min, F.col("batch_time")),
    )
    has_line = F.col("identity").isNotNull()
    was_stored = F.col("curr_first_batch") != batch_time
    is_retracted = F.coalesce(
        has_line & was_stored & (F.col("prev_first_batch") == batch_time), F.lit(False)
    )
    return daily_counts.where(
        (F.col("curr_copies") > 0) & (is_new() | is_retracted | ~has_line)
    ).select(
        *SNAPSHOT,
        "identity",
        F.col("curr_copies").alias("copies"),
        is_retracted.alias("withdrawn"),
    )


@dataclass(frozen=True)
class DailyDeltaStream:
    """Stores a line as new on arrival, and retracts it if it later appears in the previous day's snapshot.

    The streaming state holds daily counts keyed by line identity, without the line text, and the cost of a
    micro-batch depends only on its own lines.
    """

    spark: SparkSession
    path: str

    @property
    def _candidates(self) -> StoredTable:
        schema = f"{SNAPSHOT_SCHEMA}, line string, copies bigint, withdrawn boolean"
        return StoredTable(self.spark, self.path, schema, _merge_candidates)

    def start(
        self, lines: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start_stream(
            union_with_lines(_compute_candidate_updates(lines), lines),
            self.path,
            self._store,
            trigger_interval,
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        add_batch(self._candidates, resolve_line_text(batch_df), batch_id)

    def read(self) -> DataFrame:
        """Return the current delta counts for snapshots whose table also has lines on the previous day."""
        candidates = self._candidates.read()
        has_line = F.col("line").isNotNull()
        active_candidates = candidates.where(has_line & ~F.col("withdrawn"))
        calendar = build_snapshot_calendar(candidates.where(~has_line))
        return filter_consecutive_days(active_candidates, calendar).select(
            *SNAPSHOT, "line", "copies"
        )
