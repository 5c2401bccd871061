"""Single-table job: compare two backups of a table and publish the delta."""

from datetime import date

from pyspark.sql import SparkSession

from snapsift.errors import MissingBackupError
from snapsift.keys import ONE_DAY, Run, today
from snapsift.layout import Kind, Layout
from snapsift.plans.cutover import publish_from_dumps
from snapsift.plans.runs import DeltaJob, RunOutcome, RunStatus
from snapsift.sources.backups import BackupFolders, Backups
from snapsift.sources.deltas import DeltaSize


def _get_published_size(run: Run, outcome: RunOutcome, layout: Layout) -> DeltaSize:
    if outcome.error:
        raise outcome.error
    if outcome.status != RunStatus.PUBLISHED:
        missing = run.curr if outcome.status == RunStatus.MISSING_CURR else run.prev
        raise MissingBackupError(f"no backup at {layout.backups.folder(missing)}")
    return DeltaSize(outcome.n_new_rows, outcome.n_new_keys)


def publish_table(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    schema_name: str,
    table_name: str,
    prev: date | None = None,
    curr: date | None = None,
    dup_root: str | None = None,
    allow_initial: bool = False,
    from_dump: bool = False,
) -> DeltaSize:
    """Publish the lines that are in the ``curr`` backup but not in the ``prev`` backup.

    ``curr`` and ``prev`` default independently to today and yesterday (UTC). The delta overwrites
    ``{output_root}/{curr}T/{schema}/{table}/`` and, if ``dup_root`` is set, ``{dup_root}/{schema}/{table}/{curr}``.
    Raises ``MissingBackupError`` and publishes nothing if either backup is missing. Two options allow a missing
    previous backup: ``from_dump`` uses its dump instead, and ``allow_initial`` publishes the full table.
    """
    current_date = today()
    run = Run(
        curr or current_date, schema_name, table_name, prev or current_date - ONE_DAY
    )
    layout = Layout(input_root, output_root, dup_root)
    job = DeltaJob(
        BackupFolders(spark, layout.backups), layout, allow_initial=allow_initial
    )
    outcomes = publish_from_dumps(job, [run]) if from_dump else job.publish([run])
    return _get_published_size(run, outcomes[run], layout)


def publish_removed(backups: Backups, layout: Layout, run: Run) -> DeltaSize:
    """Publish the removed lines, which the regular delta omits, with the previous backup's header.

    This is the reverse delta, computed from the same dumps as the regular run. It is written to
    ``{output_root}/{curr}R/{schema}/{table}/`` and, if ``dup_root`` is set, ``{dup_root}/{schema}/{table}/{curr}R``.
    """
    return _get_published_size(
        run, DeltaJob(backups, layout, kinds=[Kind.REMOVED]).publish([run])[run], layout
    )
