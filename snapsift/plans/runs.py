"""The delta job for any number of runs, and the common code path all jobs use to publish comparison results.

Small tables are batched into shared Spark jobs, so thousands of them cost little more than one. Large tables get
dedicated jobs. If a batched comparison fails, its runs are bisected and retried until the failing run is isolated.
Retries only happen before anything is published; failures during publishing are not retried.
"""

import logging
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field
from datetime import date
from enum import StrEnum
from functools import reduce
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsift.keys import RUN_SCHEMA, Run, Snapshot, group_by_key, required_snapshots
from snapsift.layout import Area, Kind, Layout
from snapsift.operators.compare import compare_history, compare_runs, is_new, is_removed
from snapsift.operators.delta import get_delta_counts
from snapsift.operators.skew import join_lookup
from snapsift.runtime.manifests import create_manifest_df
from snapsift.runtime.scratch import interim_table, get_shared_root
from snapsift.runtime.storage import check_writable, map_concurrently
from snapsift.sources.backups import Backups, Inventory
from snapsift.sources.deltas import Delivery, deliver
from snapsift.sources.dumps import diff_dumps, read_dumps, refresh_dumps
from snapsift.sources.file_sizing import measure_volumes
from snapsift.sources.folders import list_folders, unsealed
from snapsift.sources.input_records import (
    InputRecord,
    find_initial_loads,
    read_input_records,
    write_input_records,
)

log = logging.getLogger(__name__)

OWN_JOB_BYTES = 4 << 30
CONCURRENT_JOBS = 8


class RunStatus(StrEnum):
    PUBLISHED = "published"
    KEPT = "kept"
    MISSING_CURR = "missing_curr"
    MISSING_PREV = "missing_prev"
    FAILED = "failed"
    BAD_LABEL = "bad_label"
    HELD = "held"


@dataclass(frozen=True)
class RunOutcome:
    """The result of a run. The counts are set if it was published, and ``error`` is set if it failed."""

    status: RunStatus
    n_new_rows: int | None = None
    n_new_keys: int | None = None
    error: Exception | None = None


class BackupFallback(NamedTuple):
    """The location and signature of the stored digests for a backup that no longer exists."""

    area: Area
    signature: str


def _group_by_size(
    runs: Sequence[Run], inventory: Mapping[Snapshot, Inventory]
) -> Iterable[list[Run]]:
    """Split runs into one group per large table and one for all other tables. No two groups share a folder."""
    table_bytes: Counter[tuple[str, str]] = Counter()
    for snapshot, entry in inventory.items():
        table_bytes[snapshot.table] += entry.n_bytes
    return group_by_key(
        runs,
        lambda run: (
            run.curr.table if table_bytes[run.curr.table] > OWN_JOB_BYTES else None
        ),
    ).values()


def _filter_by_runs(rows: DataFrame, runs: Iterable[Run]) -> DataFrame:
    return join_lookup(
        rows,
        create_manifest_df(rows.sparkSession, runs, RUN_SCHEMA),
        Run._fields,
        "left_semi",
    )


def failed(runs: Collection[Run], error: Exception) -> dict[Run, RunOutcome]:
    """Log the error and return a failed outcome for each run."""
    log.error(
        "giving up on %d runs, first %s",
        len(runs),
        min(runs, default=None),
        exc_info=error,
    )
    return dict.fromkeys(runs, RunOutcome(RunStatus.FAILED, error=error))


@dataclass(frozen=True)
class DeltaJob:
    """Publishes deltas of ``backups`` to the sinks of ``layout`` and records the input lineage of each.

    - ``resume``: skip folders that already have a commit marker.
    - ``keep_dumps``: if false, compare the backups directly, which suits one-off runs.
    - ``allow_initial``: if the previous backup is missing, publish a full initial load instead of rejecting the run.
    - ``kinds``: the output folders for each run; outcome counts refer to the first. With both kinds the runs form
      a change feed, which must have no gaps, so a table stops at its first failure.
    - ``stand_ins``: stored digests used as fallbacks for missing previous backups. Requires ``keep_dumps``.
    - ``before_publishing``: a hook called with each delivery before its target folders are overwritten.
    """

    backups: Backups
    layout: Layout
    resume: bool = False
    keep_dumps: bool = True
    allow_initial: bool = False
    kinds: Sequence[Kind] = (Kind.DELTA,)
    stand_ins: Mapping[Snapshot, BackupFallback] = field(default_factory=dict)
    before_publishing: Callable[[Delivery], None] | None = None

    def __post_init__(self) -> None:
        """Fail fast if the cluster has no shared folder configured, rather than failing once per table."""
        get_shared_root(self.backups.spark)
        if self.stand_ins and (not self.keep_dumps or Kind.REMOVED in self.kinds):
            raise ValueError(
                "digests can stand in only for the earlier side of deltas that are made from dumps"
            )

    @property
    def _is_feed(self) -> bool:
        return len(self.kinds) > 1

    def publish(self, runs: Sequence[Run]) -> dict[Run, RunOutcome]:
        """Execute the runs and return their outcomes. If several target one folder, the last run's output is kept."""
        try:
            inventory = self.backups.inventory(required_snapshots(runs))
        except Exception as error:
            return self._isolate_failure(runs, error)
        outcomes = self._settled_without_work(runs, inventory)
        pending = [run for run in runs if run not in outcomes]
        if pending and (error := self._unwritable_root()):
            return outcomes | failed(pending, error)
        groups = _group_by_size(pending, inventory)
        for group_outcomes in map_concurrently(
            lambda group: self._attempt(group, inventory), groups, CONCURRENT_JOBS
        ):
            outcomes |= group_outcomes
        return outcomes

    def stale(self, runs: Collection[Run]) -> list[Run]:
        """Return the runs that can be recomputed and whose delta is missing or was built from different input."""
        spark = self.backups.spark
        deltas = self.layout.deltas
        signatures = self._signatures(self.backups.inventory(required_snapshots(runs)))
        initial_loads = find_initial_loads(
            spark, deltas, {run.curr for run in runs if run.prev not in signatures}
        )
        runnable = [
            run
            for run in runs
            if run.curr in signatures
            and (run.prev in signatures or run.curr in initial_loads)
        ]
        records = read_input_records(
            spark, deltas, {run.curr for run in runnable} - self._unfinished(runnable)
        )
        return [
            run
            for run in runnable
            if records.get(run.curr) != InputRecord.of(run, signatures)
        ]

    def published_since(self, day: date) -> list[Run]:
        """Return the run for each delta folder dated ``day`` or later, assuming a nightly run if it has no input record."""
        spark = self.backups.spark
        deltas = self.layout.deltas
        published = [
            folder for folder in list_folders(spark, deltas) if folder.snap_date >= day
        ]
        records = read_input_records(spark, deltas, published)
        return [
            (
                Run(*curr, records[curr].prev_date)
                if curr in records
                else Run.nightly(curr)
            )
            for curr in published
        ]

    def _signatures(
        self, inventory: Mapping[Snapshot, Inventory]
    ) -> dict[Snapshot, str]:
        return {
            snapshot: source.signature
            for snapshot, source in {**self.stand_ins, **inventory}.items()
        }

    def _settled_without_work(
        self, runs: Sequence[Run], inventory: Mapping[Snapshot, Inventory]
    ) -> dict[Run, RunOutcome]:
        baselines = self._signatures(inventory)
        skipped = {
            run: RunOutcome(RunStatus.MISSING_PREV)
            for run in runs
            if not (run.prev in baselines or self.allow_initial)
        }
        skipped |= {
            run: RunOutcome(RunStatus.MISSING_CURR)
            for run in runs
            if run.curr not in inventory
        }
        if self.resume:
            runnable = [run for run in runs if run not in skipped]
            uncommitted = self._unfinished(runnable)
            skipped |= {
                run: RunOutcome(RunStatus.KEPT)
                for run in runnable
                if run.curr not in uncommitted
            }
        return skipped

    def _unfinished(self, runs: Collection[Run]) -> set[Snapshot]:
        targets = {run.curr for run in runs}
        sinks = chain.from_iterable(map(self.layout.sinks_of, self.kinds))
        return set().union(
            *(unsealed(self.backups.spark, sink, targets) for sink in sinks)
        )

    def _unwritable_root(self) -> Exception | None:
        """Return the error for the first unwritable root, if any, so bisection does not hit it again for every table."""
        areas = (
            [*self.layout.sinks, self.layout.dumps]
            if self.keep_dumps
            else self.layout.sinks
        )
        try:
            for root in (
                get_shared_root(self.backups.spark),
                *(area.root for area in areas),
            ):
                check_writable(self.backups.spark, root)
        except Exception as error:
            return error
        return None

    def _attempt(
        self, runs: Sequence[Run], inventory: Mapping[Snapshot, Inventory]
    ) -> dict[Run, RunOutcome]:
        inventory = {
            snapshot: inventory[snapshot]
            for snapshot in required_snapshots(runs)
            if snapshot in inventory
        }
        with ExitStack() as stack:
            try:
                changes = stack.enter_context(
                    interim_table(self._changes(runs, inventory), "deltas")
                )
            except Exception as error:
                return self._isolate_failure(runs, error)
            try:
                return self._publish_changes(changes, runs, inventory)
            except Exception as error:
                return failed(runs, error)

    def _isolate_failure(
        self, runs: Sequence[Run], error: Exception
    ) -> dict[Run, RunOutcome]:
        groups = (
            list(group_by_key(runs, lambda run: run.curr.table).values())
            if self._is_feed
            else [[run] for run in runs]
        )
        if len(groups) <= 1:
            return failed(runs, error)
        log.warning("a job of %d runs failed; retrying them in halves", len(runs))
        midpoint = len(groups) // 2
        return self.publish(list(chain(*groups[:midpoint]))) | self.publish(
            list(chain(*groups[midpoint:]))
        )

    def _changes(
        self, runs: Sequence[Run], inventory: Mapping[Snapshot, Inventory]
    ) -> DataFrame:
        """Compute the changes to publish, returning the run columns, ``kind``, ``line`` and ``copies``."""
        if self.keep_dumps:
            refresh_dumps(self.backups, self.layout.dumps, inventory)
            diff_funcs = {
                Kind.DELTA: self._new_in_dumps,
                Kind.REMOVED: self._removed_in_dumps,
            }
            diffs = (
                diff_funcs[kind](runs, inventory).withColumn("kind", F.lit(kind.value))
                for kind in self.kinds
            )
            return reduce(DataFrame.unionByName, diffs)
        kind = F.when(is_new(), Kind.DELTA.value).when(is_removed(), Kind.REMOVED.value)
        copies = F.col("prev_copies") + F.col("curr_copies")
        return (
            compare_history(self.backups.lines(inventory), runs)
            .select(*Run._fields, kind.alias("kind"), "line", copies.alias("copies"))
            .where(
                F.col("kind").isin([output_kind.value for output_kind in self.kinds])
            )
        )

    def _new_in_dumps(
        self, runs: Sequence[Run], inventory: Mapping[Snapshot, Inventory]
    ) -> DataFrame:
        spark = self.backups.spark
        dumps = self.layout.dumps
        areas = {
            snapshot: fallback.area for snapshot, fallback in self.stand_ins.items()
        } | dict.fromkeys(inventory, dumps)

        def find_new_lines(prev_area: Area | None, area_runs: list[Run]) -> DataFrame:
            if prev_area:
                return diff_dumps(spark, dumps, area_runs, prev_area)
            return get_delta_counts(
                compare_runs(
                    read_dumps(spark, dumps, [run.curr for run in area_runs]), area_runs
                )
            )

        runs_by_area = group_by_key(runs, lambda run: areas.get(run.prev))
        return reduce(
            DataFrame.unionByName,
            (
                find_new_lines(area, area_runs)
                for area, area_runs in runs_by_area.items()
            ),
        )

    def _removed_in_dumps(
        self, runs: Sequence[Run], inventory: Mapping[Snapshot, Inventory]
    ) -> DataFrame:
        swapped_runs = [
            Run(*run.prev, run.snap_date) for run in runs if run.prev in inventory
        ]
        removed = diff_dumps(self.backups.spark, self.layout.dumps, swapped_runs)
        return removed.withColumns(
            {"snap_date": F.col("prev_date"), "prev_date": F.col("snap_date")}
        )

    def _headers(self, kind: Kind, runs: Iterable[Run]) -> dict[Snapshot, bytes]:
        """Return the header for each output folder, taken from the snapshot its lines come from."""
        sources = {
            run.curr: run.curr if kind == Kind.DELTA else run.prev for run in runs
        }
        headers = self.backups.headers(set(sources.values()))
        return {
            target: headers[source]
            for target, source in sources.items()
            if source in headers
        }

    def _publish_changes(
        self,
        changes: DataFrame,
        runs: Sequence[Run],
        inventory: Mapping[Snapshot, Inventory],
    ) -> dict[Run, RunOutcome]:
        last_runs = {run.curr: run for run in runs}
        deliveries = []
        sizes = {}
        for kind in self.kinds:
            kind_changes = changes.where(F.col("kind") == kind.value)
            sizes[kind] = measure_volumes(kind_changes, Run, runs)
            output_df = (
                kind_changes
                if len(last_runs) == len(sizes[kind])
                else _filter_by_runs(kind_changes, last_runs.values())
            )
            volumes = {target: sizes[kind][run] for target, run in last_runs.items()}
            headers = self._headers(kind, last_runs.values())
            deliveries.append(
                Delivery(output_df, self.layout.sinks_of(kind), volumes, headers)
            )
            if self.before_publishing:
                self.before_publishing(deliveries[-1])

        rewritten = self._deltas_to_rewrite(last_runs)
        signatures = self._signatures(inventory)
        errors = deliver(deliveries, self.resume, chained=self._is_feed)
        if records := {
            target: InputRecord.of(last_runs[target], signatures)
            for target in rewritten - errors.keys()
        }:
            write_input_records(self.backups.spark, self.layout.deltas, records)

        counts = sizes[self.kinds[0]]
        outcomes = {
            run: RunOutcome(RunStatus.PUBLISHED, size.n_rows, size.n_entries)
            for run, size in counts.items()
        }
        for target, failed_runs in group_by_key(
            (run for run in runs if run.curr in errors), lambda run: run.curr
        ).items():
            outcomes |= failed(failed_runs, errors[target])
        return outcomes

    def _deltas_to_rewrite(self, targets: Collection[Snapshot]) -> set[Snapshot]:
        """Return the folders under the output root whose input records this job will invalidate."""
        if Kind.DELTA not in self.kinds or not self.layout.output_root:
            return set()
        return set(
            unsealed(self.backups.spark, self.layout.deltas, targets)
            if self.resume
            else targets
        )


def raise_failures(outcomes: Mapping[Run | Snapshot, RunOutcome]) -> None:
    """Raise the first failed run's error, for callers that cannot continue after a failure."""
    for outcome in outcomes.values():
        if outcome.error:
            raise outcome.error
