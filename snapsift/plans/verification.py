"""Verify published folders against their source backups, regardless of which job wrote them."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsift.keys import SNAPSHOT, SNAPSHOT_SCHEMA, Run, Snapshot, required_snapshots
from snapsift.layout import HEADER_FILE, MARKER_FILE, Area
from snapsift.operators.compare import compare_runs
from snapsift.operators.delta import get_delta_counts
from snapsift.runtime.manifests import collect_manifest, create_manifest_df
from snapsift.sources.backups import Backups
from snapsift.sources.deltas import encode_count_marker, read_deltas
from snapsift.sources.folders import find_existing_folders, read_sidecars

VERDICT_OK = "ok"


class _VerificationStats(NamedTuple):
    n_missing: int = 0
    n_extra: int = 0
    n_distinct: int = 0


def verify_deltas(
    backups: Backups,
    area: Area,
    runs: Collection[Run],
    initial: Collection[Snapshot] = (),
) -> DataFrame:
    """Recompute each run's delta from the backups (never from a dump) and compare it with the published folder.

    ``n_missing`` and ``n_extra`` count missing and unexpected rows, including duplicates. ``verdict`` is the
    first match among 'no_backup' (the counts are null), 'no_marker', 'wrong_lines', 'wrong_count' (in the
    marker), 'wrong_header' and 'ok'. The ``initial`` loads need no previous backup. No two runs may share a folder.
    This check is read-only.
    """
    spark = backups.spark
    stored = backups.inventory(required_snapshots(runs))
    verifiable = {
        run.curr: run
        for run in runs
        if run.curr in stored and (run.prev in stored or run.curr in initial)
    }
    expected_df = get_delta_counts(
        compare_runs(backups.lines(stored), verifiable.values())
    )
    stats_by_snapshot = _tally(
        expected_df,
        read_deltas(spark, area, find_existing_folders(spark, area, verifiable)),
    )
    markers, headers = (
        read_sidecars(spark, area, verifiable, name)
        for name in (MARKER_FILE, HEADER_FILE)
    )
    expected_headers = backups.headers(verifiable)

    def build_report_row(snapshot: Snapshot) -> tuple:
        if snapshot not in verifiable:
            return *snapshot, None, None, "no_backup"
        stats = stats_by_snapshot.get(snapshot, _VerificationStats())
        failures = {
            "no_marker": snapshot not in markers,
            "wrong_lines": stats.n_missing + stats.n_extra > 0,
            "wrong_count": markers.get(snapshot)
            != encode_count_marker(stats.n_distinct),
            "wrong_header": headers.get(snapshot) != expected_headers.get(snapshot),
        }
        verdict = next(
            (reason for reason, failed in failures.items() if failed), VERDICT_OK
        )
        return *snapshot, stats.n_missing, stats.n_extra, verdict

    schema = f"{SNAPSHOT_SCHEMA}, n_missing bigint, n_extra bigint, verdict string"
    return create_manifest_df(
        spark, [build_report_row(run.curr) for run in runs], schema
    )


def _tally(
    expected_df: DataFrame, published_df: DataFrame
) -> dict[Snapshot, _VerificationStats]:
    """Count missing, extra and distinct published lines per snapshot, given the expected delta counts."""
    combined_df = expected_df.unionByName(
        published_df.withColumn("found", F.lit(True)), allowMissingColumns=True
    )
    count_diff = F.col("n_found") - F.col("n_due")
    zero = F.lit(0)
    totals_df = (
        combined_df.groupBy("line", *SNAPSHOT)
        .agg(
            F.coalesce(F.sum("copies"), zero).alias("n_due"),
            F.count("found").alias("n_found"),
        )
        .groupBy(*SNAPSHOT)
        .agg(
            F.sum(F.greatest(-count_diff, zero)),
            F.sum(F.greatest(count_diff, zero)),
            F.count_if(F.col("n_found") > 0),
        )
    )
    return {
        Snapshot(*row[:3]): _VerificationStats(*row[3:])
        for row in collect_manifest(totals_df)
    }
