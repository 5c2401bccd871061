"""Command-line interface to publish a table, batch or backfill, rerun or verify published deltas, or run a query."""

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession

from snapsift.errors import SnapsiftError
from snapsift.keys import Run, Snapshot
from snapsift.layout import Layout
from snapsift.plans.backfill import backfill, catch_up, publish_feed
from snapsift.plans.daily_batch import publish_batch
from snapsift.plans.guarded_publish import find_suspect_backups
from snapsift.plans.late_files import rerun_stale
from snapsift.plans.runs import DeltaJob, RunStatus
from snapsift.plans.table_job import publish_table
from snapsift.plans.verification import VERDICT_OK, verify_deltas
from snapsift.queries import get_all_queries
from snapsift.runtime.manifests import collect_manifest
from snapsift.runtime.scratch import cleanup_scratch
from snapsift.runtime.session import build_session
from snapsift.sources.backups import BackupFolders
from snapsift.sources.input_records import find_initial_loads

log = logging.getLogger("snapsift")


def yyyymmdd(text: str) -> date:
    if len(text) != 8 or not text.isdigit():
        raise ValueError(text)
    return date.fromisoformat(text)


def backup_folder(text: str) -> Snapshot:
    date_str, schema_name, table_name = text.split("/")
    return Snapshot(yyyymmdd(date_str), schema_name, table_name)


def _build_layout(args: argparse.Namespace) -> Layout:
    return Layout(args.input_root, args.output_root, args.dup)


def _find_published_runs(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[BackupFolders, list[Run]]:
    backups = BackupFolders(spark, _build_layout(args).backups)
    return backups, DeltaJob(backups, _build_layout(args)).published_since(args.since)


def _print_report(report: DataFrame, **context: str) -> list[Row]:
    rows = collect_manifest(report)
    for row in rows:
        print(json.dumps(context | row.asDict(), default=str))
    return rows


def _run_table(spark: SparkSession, args: argparse.Namespace) -> bool:
    table_args = args.input_root, args.output_root, args.schema, args.table
    size = publish_table(
        spark,
        *table_args,
        args.prev,
        args.curr,
        args.dup,
        args.allow_initial,
        args.from_dump
    )
    print(json.dumps(size._asdict()))
    return True


def _run_batch(spark: SparkSession, args: argparse.Namespace) -> bool:
    layout = _build_layout(args)
    backups = BackupFolders(spark, layout.backups)
    suspect = set(
        find_suspect_backups(backups, args.screen_since, args.vouch)
        if args.screen_since
        else ()
    )
    rows = _print_report(
        publish_batch(
            spark,
            args.labels,
            layout,
            args.run_date,
            args.resume,
            suspect,
            args.from_dump,
        )
    )
    return all(row.status in (RunStatus.PUBLISHED, RunStatus.KEPT) for row in rows)


def _print_status(snapshot: Snapshot, status: RunStatus = RunStatus.PUBLISHED) -> None:
    print(json.dumps(snapshot._asdict() | {"status": status}, default=str))


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> bool:
    for snapshot in backfill(
        BackupFolders(spark, _build_layout(args).backups),
        _build_layout(args),
        args.since,
        args.strict,
    ):
        _print_status(snapshot)
    return True


def _run_catch_up(spark: SparkSession, args: argparse.Namespace) -> bool:
    for run in catch_up(
        BackupFolders(spark, _build_layout(args).backups), _build_layout(args)
    ):
        _print_status(run.curr)
    return True


def _run_feed(spark: SparkSession, args: argparse.Namespace) -> bool:
    outcomes = publish_feed(
        BackupFolders(spark, _build_layout(args).backups),
        _build_layout(args),
        args.resume,
    )
    for snapshot, outcome in outcomes.items():
        _print_status(snapshot, outcome.status)
    return not any(outcome.error for outcome in outcomes.values())


def _run_rerun(spark: SparkSession, args: argparse.Namespace) -> bool:
    backups, runs = _find_published_runs(spark, args)
    rerun_stale(backups, _build_layout(args), runs, args.corrections)
    return True


def _run_verify(spark: SparkSession, args: argparse.Namespace) -> bool:
    backups, runs = _find_published_runs(spark, args)
    layout = _build_layout(args)
    initial = find_initial_loads(spark, layout.deltas, [run.curr for run in runs])
    reports = [
        _print_report(verify_deltas(backups, sink, runs, initial), root=sink.root)
        for sink in layout.sinks
    ]
    return all(row.verdict == VERDICT_OK for report in reports for row in report)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> bool:
    get_all_queries()[args.name](spark, args.tables).write.parquet(args.output)
    return True


def build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "input_root",
        help="holds the backups as {date}/{schema}/{table}/, and the dumps",
    )
    common.add_argument(
        "output_root", help="receives the deltas as {date}T/{schema}/{table}/"
    )
    common.add_argument(
        "--dup",
        metavar="ROOT",
        help="a second destination, as ROOT/{schema}/{table}/{date}",
    )
    dump_opts = argparse.ArgumentParser(add_help=False, parents=[common])
    dump_opts.add_argument(
        "--from-dump",
        action="store_true",
        help="let its dump stand in for a missing earlier backup",
    )
    since_opts = argparse.ArgumentParser(add_help=False, parents=[common])
    since_opts.add_argument(
        "--since", type=yyyymmdd, required=True, help="the first day to take"
    )

    parser = argparse.ArgumentParser(
        prog="snapsift", description="Publish what is new in full backups."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    table_cmd = commands.add_parser(
        "table", parents=[dump_opts], help="publish one table's delta"
    )
    table_cmd.add_argument("schema")
    table_cmd.add_argument("table")
    table_cmd.add_argument(
        "--prev", type=yyyymmdd, help="the earlier backup (default: yesterday, UTC)"
    )
    table_cmd.add_argument(
        "--curr", type=yyyymmdd, help="the later backup (default: today, UTC)"
    )
    table_cmd.add_argument(
        "--allow-initial",
        action="store_true",
        help="without an earlier backup, publish everything",
    )
    table_cmd.set_defaults(command=_run_table)

    batch_cmd = commands.add_parser(
        "batch", parents=[dump_opts], help="publish yesterday's delta of many tables"
    )
    batch_cmd.add_argument("labels", nargs="+", metavar="schema.table")
    batch_cmd.add_argument(
        "--run-date",
        type=yyyymmdd,
        help="the day after the later backup (default: today, UTC)",
    )
    batch_cmd.add_argument(
        "--resume", action="store_true", help="leave finished folders untouched"
    )
    batch_cmd.add_argument(
        "--screen-since",
        type=yyyymmdd,
        help="hold back backups that look spoiled beside those from this day on",
    )
    batch_cmd.add_argument(
        "--vouch",
        type=backup_folder,
        action="append",
        default=[],
        help="accept date/schema/table as the new normal",
    )
    batch_cmd.set_defaults(command=_run_batch)

    backfill_cmd = commands.add_parser(
        "backfill",
        parents=[since_opts],
        help="publish the deltas of all tables and many days",
    )
    backfill_cmd.add_argument(
        "--strict",
        action="store_true",
        help="fail on a backup without one on the day before",
    )
    backfill_cmd.set_defaults(command=_run_backfill)

    catch_up_cmd = commands.add_parser(
        "catch-up", parents=[common], help="publish the deltas across missed backups"
    )
    catch_up_cmd.set_defaults(command=_run_catch_up)

    feed_cmd = commands.add_parser(
        "feed",
        parents=[common],
        help="publish all new and removed lines as a replayable feed",
    )
    feed_cmd.add_argument(
        "--resume", action="store_true", help="leave finished folders untouched"
    )
    feed_cmd.set_defaults(command=_run_feed)

    rerun_cmd = commands.add_parser(
        "rerun",
        parents=[since_opts],
        help="redo deltas whose backups have changed since",
    )
    rerun_cmd.add_argument(
        "--corrections",
        metavar="PATH",
        required=True,
        help="folder that collects the changed lines",
    )
    rerun_cmd.set_defaults(command=_run_rerun)

    verify_cmd = commands.add_parser(
        "verify",
        parents=[since_opts],
        help="check published deltas against the backups",
    )
    verify_cmd.set_defaults(command=_run_verify)

    query_cmd = commands.add_parser(
        "query", help="run a ready-made query and store its result as Parquet"
    )
    query_cmd.add_argument(
        "name",
        choices=sorted(get_all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_cmd.add_argument("tables", help="the folder of the site's Parquet tables")
    query_cmd.add_argument("output", help="new folder for the result")
    query_cmd.set_defaults(command=_run_query)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 if any table fails to publish or any folder fails verification."""
    args = build_parser().parse_args(argv)
    try:
        return 0 if args.command(build_session(), args) else 1
    except SnapsiftError as error:
        log.error("%s", error)
        return 1
    finally:
        cleanup_scratch()
