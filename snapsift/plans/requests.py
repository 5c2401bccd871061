"""Process manually requested and event-triggered launches, each comparing two dates of one table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsift.functions.dates import parse_snap_id
from snapsift.keys import RUN_SCHEMA, Run
from snapsift.layout import Layout
from snapsift.operators.launches import with_default_ids
from snapsift.operators.skew import join_lookup
from snapsift.plans.runs import DeltaJob, RunOutcome, RunStatus
from snapsift.runtime.manifests import (
    collect_manifest,
    collect_runs,
    create_manifest_df,
)
from snapsift.sources.backups import Backups


def with_dates(launches: DataFrame) -> DataFrame:
    """Parse ``prev_id`` and ``curr_id`` into ``prev_date`` and ``snap_date``. Invalid dates become null."""
    date_columns = {
        "prev_date": parse_snap_id(F.col("prev_id")),
        "snap_date": parse_snap_id(F.col("curr_id")),
    }
    return launches.withColumns(date_columns)


def process_requests(
    requests: DataFrame, backups: Backups, layout: Layout
) -> DataFrame:
    """Execute the requests and return a result for each. ``backups`` and ``layout`` override the requested roots.

    Duplicate requests are computed once. If several succeed for the same table and current date, the delta
    with the highest ``request_id`` is kept. ``status`` is 'done', 'bad_date', 'missing_curr', 'missing_prev'
    or 'failed'; ``n_new_rows`` and ``n_new_keys`` are only set for 'done'.
    """
    spark = requests.sparkSession
    parsed_requests = with_dates(with_default_ids(requests))
    latest_requests = (
        parsed_requests.dropna(subset=["prev_date", "snap_date"])
        .groupBy(*Run._fields)
        .agg(F.max("request_id").alias("request_id"))
    )
    runs = [
        Run(*row[:4])
        for row in sorted(
            collect_manifest(latest_requests), key=lambda row: row.request_id
        )
    ]
    outcomes = DeltaJob(backups, layout, keep_dumps=False).publish(runs)

    rows = [
        (*run, outcome.status.value, outcome.n_new_rows, outcome.n_new_keys)
        for run, outcome in outcomes.items()
    ]
    schema = f"{RUN_SCHEMA}, status string, n_new_rows bigint, n_new_keys bigint"
    results_df = create_manifest_df(spark, rows, schema).replace(
        RunStatus.PUBLISHED.value, "done", "status"
    )
    return (
        join_lookup(parsed_requests, results_df, Run._fields, "left")
        .fillna({"status": "bad_date"})
        .select(
            "request_id", "prev_id", "curr_id", "status", "n_new_rows", "n_new_keys"
        )
    )


def process_triggers(
    triggers: DataFrame, backups: Backups, layout: Layout
) -> dict[Run, RunOutcome]:
    """Execute the runs stored by ``RunTriggers``. Completed runs are skipped, so this is safe to call on a schedule."""
    return DeltaJob(backups, layout, resume=True).publish(
        collect_runs(with_dates(triggers))
    )
