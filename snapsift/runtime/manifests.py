"""Manifests: lists with one entry per folder or table. These are the only rows that jobs hold on the driver."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from snapsift.errors import ManifestTooLargeError
from snapsift.keys import SNAPSHOT, Run, Snapshot

MAX_ENTRIES = 1_000_000
# Full-history jobs run in batches of about this many snapshots to stay well below MAX_ENTRIES.
PASS_SNAPSHOTS = 50_000


def create_manifest_df(
    spark: SparkSession, entries: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from manifest entries, using Arrow so that Spark has size statistics for join planning."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    entries = list(entries)
    columns = {
        name: [entry[i] for entry in entries] for i, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)


def collect_manifest(entries: DataFrame) -> list[Row]:
    """Collect a manifest to the driver. Raise instead of truncating if it exceeds ``MAX_ENTRIES``."""
    rows = entries.take(MAX_ENTRIES + 1)
    if len(rows) > MAX_ENTRIES:
        raise ManifestTooLargeError(
            f"over {MAX_ENTRIES} entries; split the launch by date or table"
        )
    return rows


def collect_snapshots(rows: DataFrame) -> list[Snapshot]:
    """Return the distinct snapshots in ``rows``, oldest first."""
    return sorted(
        Snapshot(*row) for row in collect_manifest(rows.select(*SNAPSHOT).distinct())
    )


def count_by_snapshot(rows: DataFrame) -> dict[Snapshot, int]:
    """Return the row count of each non-empty snapshot."""
    return {
        Snapshot(*row[:3]): row["count"]
        for row in collect_manifest(rows.groupBy(*SNAPSHOT).count())
    }


def collect_runs(rows: DataFrame) -> list[Run]:
    """Return the distinct comparison runs in ``rows``, oldest first."""
    return sorted(
        Run(*row) for row in collect_manifest(rows.select(*Run._fields).distinct())
    )


def collect_dates(rows: DataFrame) -> list[date]:
    """Return the distinct ``snap_date`` values in ``rows``, oldest first."""
    return sorted(
        row.snap_date for row in collect_manifest(rows.select("snap_date").distinct())
    )


def snapshots_per_day(rows: DataFrame) -> dict[date, int]:
    """Count the distinct snapshots in ``rows`` by date."""
    return dict(
        collect_manifest(rows.select(*SNAPSHOT).distinct().groupBy("snap_date").count())
    )


def iter_date_batches(
    daily_counts: Mapping[date, int], max_days: int | None = None
) -> Iterator[list[date]]:
    """Yield sorted dates in batches of up to ``PASS_SNAPSHOTS`` snapshots. A day is never split, even if larger."""
    batch, n_snapshots = [], 0
    for day in sorted(daily_counts):
        if batch and (
            n_snapshots + daily_counts[day] > PASS_SNAPSHOTS or len(batch) == max_days
        ):
            yield batch
            batch, n_snapshots = [], 0
        batch.append(day)
        n_snapshots += daily_counts[day]
    if batch:
        yield batch
