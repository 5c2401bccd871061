"""The nightly batch job, run for a list of tables or across a full backup history."""

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from snapsift.keys import ONE_DAY, SNAPSHOT_SCHEMA, Run, Snapshot, today
from snapsift.layout import HEADER_FILE, Layout
from snapsift.plans.cutover import publish_from_dumps
from snapsift.plans.runs import DeltaJob, RunOutcome, RunStatus
from snapsift.runtime.manifests import count_by_snapshot, create_manifest_df
from snapsift.sources.backups import (
    BackupFolders,
    Backups,
    header_line,
    iter_snapshot_batches,
)
from snapsift.sources.dumps import ensure_dumps, read_dumps
from snapsift.sources.folders import read_sidecars, unsealed

_COUNTS_SCHEMA = "status string, n_new_rows bigint, n_new_keys bigint"


def _get_outcome_counts(outcome: RunOutcome) -> tuple[str, int | None, int | None]:
    return outcome.status.value, outcome.n_new_rows, outcome.n_new_keys


def parse_label(label: str) -> tuple[str, str] | None:
    """Split ``schema.table`` into its two names without normalizing them. Return None if it is malformed."""
    names = tuple(label.split("."))
    return names if len(names) == 2 and all(names) else None


def publish_batch(
    spark: SparkSession,
    labels: Iterable[str],
    layout: Layout,
    run_date: date | None = None,
    resume: bool = False,
    held: Collection[Snapshot] = (),
    from_dumps: bool = False,
) -> DataFrame:
    """Publish the delta for the day before ``run_date`` (default: today, UTC) for every listed table.

    Failures are isolated per table. With ``resume``, an interrupted batch uses the commit markers to skip
    completed work and reruns the rest. Runs that involve a snapshot in ``held`` are skipped.
    With ``from_dumps``, a table whose previous backup is missing is compared against that backup's dump.

    Returns one row per distinct label with its ``status`` and, if 'published', the delta's size and
    ``header_line``. ``error`` gives the reason for a 'failed' status.
    """
    snap_date = (run_date or today()) - ONE_DAY
    tables = {label: parse_label(label) for label in labels}
    runs = {
        label: Run.nightly(Snapshot(snap_date, *names))
        for label, names in tables.items()
        if names
    }
    eligible_runs = [
        run for run in runs.values() if run.prev not in held and run.curr not in held
    ]
    job = DeltaJob(BackupFolders(spark, layout.backups), layout, resume)
    outcomes = (
        publish_from_dumps(job, eligible_runs)
        if from_dumps
        else job.publish(eligible_runs)
    )
    published = [
        run.curr
        for run, outcome in outcomes.items()
        if outcome.status == RunStatus.PUBLISHED
    ]
    sidecars = read_sidecars(spark, layout.deltas, published, HEADER_FILE)
    headers = {snapshot: header_line(content) for snapshot, content in sidecars.items()}

    def build_report_row(label: str) -> tuple:
        if label not in runs:
            return (
                label,
                *_get_outcome_counts(RunOutcome(RunStatus.BAD_LABEL)),
                None,
                None,
            )
        outcome = outcomes.get(runs[label], RunOutcome(RunStatus.HELD))
        return (
            label,
            *_get_outcome_counts(outcome),
            headers.get(runs[label].curr),
            str(outcome.error) if outcome.error else None,
        )

    schema = f"table_label string, {_COUNTS_SCHEMA}, header_line string, error string"
    return create_manifest_df(spark, map(build_report_row, tables), schema)


def publish_history(
    backups: Backups, layout: Layout, days_per_pass: int = 7
) -> DataFrame:
    """Publish every backup's delta against the previous day, in date order.

    Each batch processes ``days_per_pass`` days in the same Spark jobs, and a table's commit markers are written in
    date order. Each backup is read once to create its dump, which is reused for both that day's comparison and
    the next day's. Returns one row per snapshot with ``status``, ``n_dump_rows`` and the delta's size.
    """
    spark, entries = backups.spark, []
    for snapshots in iter_snapshot_batches(backups, max_days=days_per_pass):
        outcomes = DeltaJob(backups, layout).publish(
            [Run.nightly(snapshot) for snapshot in snapshots]
        )
        # A backup with a gap on both sides was never compared. Dump it anyway, as the next day's may still arrive.
        compared = {
            run.prev
            for run, outcome in outcomes.items()
            if outcome.status != RunStatus.MISSING_PREV
        }
        missing_prev = {
            run.curr
            for run, outcome in outcomes.items()
            if outcome.status == RunStatus.MISSING_PREV
        }
        ensure_dumps(backups, layout.dumps, missing_prev - compared)

        dumped = set(snapshots) - set(unsealed(spark, layout.dumps, snapshots))
        row_counts = count_by_snapshot(read_dumps(spark, layout.dumps, dumped))
        entries += [
            (*run.curr, row_counts.get(run.curr, 0), *_get_outcome_counts(outcome))
            for run, outcome in outcomes.items()
        ]
    manifest_df = create_manifest_df(
        spark, entries, f"{SNAPSHOT_SCHEMA}, n_dump_rows bigint, {_COUNTS_SCHEMA}"
    )
    return manifest_df.select(
        *Snapshot._fields, "status", "n_dump_rows", "n_new_rows", "n_new_keys"
    )
