"""Route each launch to the input and output roots specified in its request."""

import logging
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from snapsift.keys import Run, group_by_key
from snapsift.layout import Area, Layout, is_storable
from snapsift.operators.launches import with_default_ids
from snapsift.plans.requests import with_dates
from snapsift.plans.runs import CONCURRENT_JOBS, DeltaJob, RunStatus
from snapsift.runtime.manifests import collect_manifest, create_manifest_df
from snapsift.runtime.storage import map_concurrently
from snapsift.sources.backups import BackupFolders
from snapsift.sources.deltas import describe_folders
from snapsift.sources.folders import find_existing_folders

log = logging.getLogger(__name__)

ROOTS = ("input_root", "output_root", "dup_root")

_STORE_PATTERN = re.compile(r"(?:[^:/]+://[^/]*)?")
_REPORT_SCHEMA = "folder string, request_id bigint, n_rows bigint, n_bytes bigint, marker bigint, header_line string"


class _Launch(NamedTuple):
    request_id: int
    run: Run
    layout: Layout

    def folders(self) -> list[str]:
        return [sink.folder(self.run.curr) for sink in self.layout.sinks]


def get_store_uri(root: str) -> str:
    """Return the ``scheme://bucket`` of a root, or an empty string for a plain path."""
    return _STORE_PATTERN.match(root).group()


def _collect_launches(requests: DataFrame) -> list[_Launch]:
    """Collect the requests with valid dates, valid names and the required roots, sorted by ``request_id``."""
    parsed_requests = with_dates(with_default_ids(requests)).dropna(
        subset=["prev_date", "snap_date"]
    )
    launches = []
    for request_id, *arguments in collect_manifest(
        parsed_requests.select("request_id", *ROOTS, *Run._fields)
    ):
        roots = (
            root.rstrip("/") + "/" if root else None for root in arguments[: len(ROOTS)]
        )
        launches.append(
            _Launch(request_id, Run(*arguments[len(ROOTS) :]), Layout(*roots))
        )
    valid = (
        launch
        for launch in launches
        if launch.layout.input_root
        and launch.layout.output_root
        and is_storable(launch.run.curr)
    )
    return sorted(valid, key=lambda launch: launch.request_id)


@dataclass(frozen=True)
class RoutedRuns:
    """Reads and publishes at each request's own roots. ``stores`` maps a ``scheme://bucket`` to another location."""

    spark: SparkSession
    stores: Mapping[str, str] = field(default_factory=dict)

    def serve(self, requests: DataFrame) -> DataFrame:
        """Publish as if the requests ran in ascending ``request_id`` order, then read back and report on each folder.

        Only the latest request per folder is executed. If it fails, it writes nothing and the previous one is tried.
        Each row has the ``folder`` path as requested, the ``request_id`` that wrote it, and a summary of its contents.
        """
        input_groups = group_by_key(
            _collect_launches(requests), lambda launch: launch.layout.input_root
        ).values()
        candidates = {
            launch
            for group in map_concurrently(self._with_backups, input_groups)
            for launch in group
        }
        writers: dict[str, _Launch] = {}
        while True:
            sorted_launches = sorted(candidates, key=lambda launch: launch.request_id)
            latest_by_folder = {
                folder: launch
                for launch in sorted_launches
                for folder in launch.folders()
            }
            pending = group_by_key(
                latest_by_folder.keys() - writers.keys(), latest_by_folder.get
            )
            if not pending:
                return self._report(writers)
            batches = group_by_key(
                pending,
                lambda launch, pending=pending: _restrict_sinks(
                    launch, pending[launch]
                ),
            )
            succeeded = set().union(
                *map_concurrently(
                    lambda batch: self._publish(*batch),
                    batches.items(),
                    CONCURRENT_JOBS,
                )
            )
            writers |= {
                folder: launch for launch in succeeded for folder in pending[launch]
            }
            candidates -= pending.keys() - succeeded

    def _locate(self, root: str | None) -> str | None:
        if root is None or get_store_uri(root) not in self.stores:
            return root
        prefix = root.removeprefix(get_store_uri(root))
        if ".." in prefix.split("/"):
            raise ValueError(f"{root} leaves its store")
        return f"{self.stores[get_store_uri(root)]}/{prefix.lstrip('/')}"

    def _located(self, layout: Layout) -> Layout:
        return Layout(*(self._locate(getattr(layout, name)) for name in ROOTS))

    def _with_backups(self, launches: Sequence[_Launch]) -> list[_Launch]:
        """Return the launches for which both backups exist. All launches must share an input root."""
        required = {launch: {launch.run.prev, launch.run.curr} for launch in launches}
        try:
            backups = Layout(self._locate(launches[0].layout.input_root), None).backups
            existing = find_existing_folders(
                self.spark, backups, set().union(*required.values())
            )
        except Exception:
            log.exception("cannot read %s", launches[0].layout.input_root)
            return []
        return [launch for launch in launches if required[launch] <= existing]

    def _publish(self, layout: Layout, launches: Sequence[_Launch]) -> set[_Launch]:
        """Execute launches that share the same roots and return those that succeeded."""
        try:
            resolved_layout = self._located(layout)
        except ValueError:
            log.exception("refusing %d requests", len(launches))
            return set()
        job = DeltaJob(
            BackupFolders(self.spark, resolved_layout.backups),
            resolved_layout,
            keep_dumps=False,
        )
        outcomes = job.publish([launch.run for launch in launches])
        return {
            launch
            for launch in launches
            if outcomes[launch.run].status == RunStatus.PUBLISHED
        }

    def _report(self, writers: Mapping[str, _Launch]) -> DataFrame:
        written = {
            (sink, launch)
            for launch in writers.values()
            for sink in launch.layout.sinks
            if writers.get(sink.folder(launch.run.curr)) == launch
        }
        rows = []
        for sink, pairs in group_by_key(written, lambda pair: pair[0]).items():
            request_ids = {launch.run.curr: launch.request_id for _, launch in pairs}
            summaries = describe_folders(
                self.spark, Area(self._locate(sink.root), sink.template), request_ids
            )
            rows += [
                (sink.folder(snapshot), request_ids[snapshot], *summary)
                for snapshot, summary in summaries.items()
            ]
        return create_manifest_df(self.spark, rows, _REPORT_SCHEMA)


def _restrict_sinks(launch: _Launch, folders: Sequence[str]) -> Layout:
    """Return the launch's layout with only the sinks whose output folder is in ``folders``."""
    use_primary, *use_duplicate = (folder in folders for folder in launch.folders())
    output_root = launch.layout.output_root if use_primary else None
    return Layout(
        launch.layout.input_root,
        output_root,
        launch.layout.dup_root if any(use_duplicate) else None,
    )
