"""Correct published deltas when backup files arrive too late for the nightly run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsift.functions.dates import is_snap_date_in
from snapsift.keys import SNAPSHOT, SNAPSHOT_SCHEMA, Run, required_snapshots
from snapsift.layout import Layout
from snapsift.plans.runs import DeltaJob, raise_failures
from snapsift.runtime.scratch import materialize
from snapsift.runtime.storage import Storage, literal_path, generate_unique_name
from snapsift.sources.backups import Backups, BackupTable, aggregate_line_stats
from snapsift.sources.deltas import Delivery, read_deltas
from snapsift.sources.folders import unsealed

CORRECTIONS_SCHEMA = (
    f"{SNAPSHOT_SCHEMA}, line string, first_copies bigint, final_copies bigint"
)


def aggregate_arrival_stats(arrivals: DataFrame) -> DataFrame:
    """Materialize line stats per backup and ``arrived_at`` date, used to derive its signature as of any night."""
    daily_arrivals = arrivals.withColumn("arrived_at", F.col("arrived_at").cast("date"))
    return materialize(aggregate_line_stats(daily_arrivals, "arrived_at"), "arrivals")


def publish_as_of_each_night(
    arrivals: DataFrame,
    layout: Layout,
    runs: Sequence[Run],
    stats: DataFrame | None = None,
) -> None:
    """Publish each nightly run using only the lines whose ``arrived_at`` is on or before the run date.

    A backup is used by two consecutive runs and may grow between them. Runs two days apart share no backup,
    so two passes over alternating days give each run its own point-in-time view. A backup with no arrivals
    yet is treated as empty. Pass precomputed ``stats`` from ``aggregate_arrival_stats`` to avoid a scan.
    """
    if stats is None:
        stats = aggregate_arrival_stats(
            arrivals.where(
                is_snap_date_in(
                    snapshot.snap_date for snapshot in required_snapshots(runs)
                )
            )
        )
    for parity in (0, 1):
        batch_runs = [run for run in runs if run.snap_date.toordinal() % 2 == parity]
        is_curr_snapshot = is_snap_date_in(run.snap_date for run in batch_runs)
        run_date = F.when(is_curr_snapshot, F.col("snap_date")).otherwise(
            F.date_add("snap_date", 1)
        )
        has_arrived = F.col("arrived_at").cast("date") <= run_date
        arrived_lines = arrivals.where(has_arrived)
        backups = BackupTable.announcing(
            arrived_lines, dict.fromkeys(required_snapshots(runs))
        )
        raise_failures(
            DeltaJob(backups.with_tallies(stats.where(has_arrived)), layout).publish(
                batch_runs
            )
        )


def _compute_corrections(delivery: Delivery) -> DataFrame:
    """Diff a delivery against the committed folders it is about to overwrite."""
    spark = delivery.counted.sparkSession
    area = delivery.sinks[0]
    committed = delivery.volumes.keys() - unsealed(spark, area, delivery.volumes)
    published_df = read_deltas(spark, area, committed).withColumn(
        "was_sent", F.lit(True)
    )
    return (
        delivery.counted.unionByName(published_df, allowMissingColumns=True)
        .groupBy(*SNAPSHOT, "line")
        .agg(
            F.count("was_sent").alias("first_copies"),
            F.coalesce(F.sum("copies"), F.lit(0)).alias("final_copies"),
        )
        .where(F.col("first_copies") != F.col("final_copies"))
    )


def read_corrections(spark: SparkSession, path: str) -> DataFrame:
    """Read the corrections at ``path``, deduplicated across rerun attempts."""
    corrections = spark.read.schema(CORRECTIONS_SCHEMA).parquet(literal_path(path))
    return corrections.drop("attempt").distinct()


def rerun_stale(
    backups: Backups, layout: Layout, runs: Sequence[Run], corrections_path: str
) -> DataFrame:
    """Reprocess the runs whose input has changed and return the corrections for downstream consumers.

    Only changed backups are dumped again, and only the deltas that depend on them are replaced. Each line whose
    count changed gets a correction with ``first_copies`` and ``final_copies``. Corrections are appended to
    ``corrections_path`` before their delta is modified, so none are lost if an interrupted call is retried with that path.
    """

    def write_corrections(delivery: Delivery) -> None:
        _compute_corrections(delivery).write.parquet(
            f"{corrections_path}/attempt={generate_unique_name()}"
        )

    Storage(backups.spark, corrections_path).make_folder(corrections_path)
    job = DeltaJob(
        backups, layout, allow_initial=True, before_publishing=write_corrections
    )
    raise_failures(job.publish(job.stale(runs)))
    return read_corrections(backups.spark, corrections_path)
