"""Jobs that publish a full backup history: backfills, catch-ups, replayable feeds and weekly deltas."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsift.errors import MissingBackupError
from snapsift.keys import ONE_DAY, TABLE, Run, Snapshot
from snapsift.layout import Area, Kind, Layout
from snapsift.operators.changes import week_start, weekly_deltas
from snapsift.operators.timeline import build_snapshot_calendar
from snapsift.plans.runs import DeltaJob, RunOutcome, raise_failures
from snapsift.runtime.manifests import collect_snapshots
from snapsift.runtime.scratch import materialize
from snapsift.sources.backups import (
    Backups,
    collect_header_files,
    iter_snapshot_batches,
)
from snapsift.sources.deltas import publish_deltas


def _require_predecessors(backups: Backups, since: date) -> None:
    for snapshots in iter_snapshot_batches(backups, since):
        required = {Run.nightly(snapshot).prev for snapshot in snapshots}
        if missing := required.difference(
            backups.snapshots({snapshot.snap_date for snapshot in required})
        ):
            raise MissingBackupError(
                f"earlier backups are missing, first of all {min(missing)}"
            )


def backfill(
    backups: Backups, layout: Layout, since: date = date.min, strict: bool = False
) -> list[Snapshot]:
    """Publish the delta for every table and day, starting at ``since`` if given, and return the snapshots.

    The history is processed in batches, and all days in a batch are compared in one shuffle. Each delta gets its own
    folder, which can be read or replaced independently. A snapshot with no backup on the previous day is published
    in full as an initial load; with ``strict``, an error is raised instead, before anything is written.
    """
    if strict:
        _require_predecessors(backups, since)
    job = DeltaJob(backups, layout, keep_dumps=False, allow_initial=True)
    published = []
    for snapshots in iter_snapshot_batches(backups, since):
        raise_failures(job.publish([Run.nightly(snapshot) for snapshot in snapshots]))
        published += snapshots
    return published


def iter_base_date_batches(backups: Backups) -> Iterator[dict[Snapshot, date | None]]:
    """Yield batches mapping each snapshot to its table's previous snapshot date, across gaps, or None for the first."""
    latest_dates: dict[tuple[str, str], date] = {}
    for snapshots in iter_snapshot_batches(backups):
        base_dates = {}
        for snapshot in snapshots:
            base_dates[snapshot], latest_dates[snapshot.table] = (
                latest_dates.get(snapshot.table),
                snapshot.snap_date,
            )
        yield base_dates


def catch_up(backups: Backups, layout: Layout) -> list[Run]:
    """After each gap in a table's backups, publish the delta against the last backup before the gap."""
    job = DeltaJob(backups, layout, keep_dumps=False)
    published = []
    for base_dates in iter_base_date_batches(backups):
        runs = [
            Run(*curr, base)
            for curr, base in base_dates.items()
            if base and curr.snap_date > base + ONE_DAY
        ]
        raise_failures(job.publish(runs))
        published += runs
    return published


def publish_feed(
    backups: Backups, layout: Layout, resume: bool = False
) -> dict[Snapshot, RunOutcome]:
    """For every snapshot, publish the lines added and removed since its table's previous snapshot.

    A table's first delta is a full load, so a consumer can rebuild the distinct lines of every snapshot from either
    sink alone. A table stops at its first failure, which is also reported for its later days; other tables continue.
    """
    job = DeltaJob(
        backups, layout, resume, keep_dumps=False, allow_initial=True, kinds=tuple(Kind)
    )
    outcomes: dict[Snapshot, RunOutcome] = {}
    for base_dates in iter_base_date_batches(backups):
        failures_by_table = {
            snapshot.table: outcome
            for snapshot, outcome in outcomes.items()
            if outcome.error
        }
        runs = [
            Run(*snapshot, base) if base else Run.nightly(snapshot)
            for snapshot, base in base_dates.items()
        ]
        batch_outcomes = job.publish(
            [run for run in runs if run.curr.table not in failures_by_table]
        )
        outcomes |= {
            run.curr: batch_outcomes.get(run) or failures_by_table[run.curr.table]
            for run in runs
        }
    return outcomes


def compact_weeks(lines_df: DataFrame, headers_df: DataFrame, area: Area) -> DataFrame:
    """Publish one delta per table and week, dated that week's Monday, and return the rows of ``weekly_deltas``.

    Each delta contains the week's new lines as of the week's last snapshot and uses that snapshot's header.
    """
    calendar_df = build_snapshot_calendar(lines_df, headers_df)
    report_df = materialize(weekly_deltas(lines_df, calendar_df), "weekly-deltas")
    week_start_col = week_start(F.col("snap_date")).alias("snap_date")
    weekly_snapshots = collect_snapshots(
        calendar_df.where("consecutive").select(week_start_col, *TABLE)
    )
    last_header = F.max_by("header_line", "snap_date").alias("header_line")
    deltas_df = report_df.withColumnsRenamed(
        {"week_start": "snap_date", "final_copies": "copies"}
    )
    sidecars = collect_header_files(
        headers_df.groupBy(week_start_col, *TABLE).agg(last_header)
    )
    publish_deltas(
        deltas_df.where(F.col("copies") > 0), area, weekly_snapshots, sidecars
    )
    return report_df
