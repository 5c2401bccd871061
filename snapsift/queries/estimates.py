"""Approximate queries over sketches, and predictions from trained models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from snapsift.models.growth import forecast_growth
from snapsift.models.line_change import backtest_change_scores
from snapsift.models.run_duration import predict_durations
from snapsift.operators.similarity import find_similar_pairs
from snapsift.plans import previews
from snapsift.plans.guarded_publish import publish_trusted
from snapsift.queries import site
from snapsift.runtime.scratch import allocate_scratch_path
from snapsift.sources.tables import load_table

FIRST_HELD_OUT_DAY = date(2024, 3, 2)

# Reference SQL for the model labels: each run's duration, and which lines were removed on the last day.
RUN_SECONDS_SQL = """
WITH puts AS (
    SELECT event_at, string_split(object_uri, '/') AS p, try_strptime(p[5][:8], '%Y%m%d')::DATE AS day
    FROM store_events WHERE event_kind = 'put' AND object_uri SIMILAR TO '[^/]+:/(/[^/]+){6}'
)
SELECT day, p[6], p[7],
       epoch(min(event_at) FILTER (p[4] = 'outbound' AND p[5] SIMILAR TO '[0-9]{8}T' AND p[8] = '_SUCCESS')
           - min(event_at) FILTER (p[4] = 'inbound' AND p[5] SIMILAR TO '[0-9]{8}H')) AS seconds
FROM puts WHERE day IS NOT NULL GROUP BY ALL HAVING seconds > 0
"""

LINES_GONE_SQL = """
WITH later AS (SELECT DISTINCT schema_name, table_name, line FROM snapshot_lines WHERE snap_date = '2024-03-05')
SELECT DISTINCT schema_name, table_name, line, (schema_name, table_name, line) NOT IN (FROM later)
FROM snapshot_lines SEMI JOIN later USING (schema_name, table_name) WHERE snap_date = '2024-03-04'
"""


def approx_delta_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate daily new and removed line counts from one small stored sketch per backup."""
    path = allocate_scratch_path(spark, "sketches")
    previews.store_sketches(load_table(spark, sf_dir, "snapshot_lines"), path)
    return previews.estimate_from_sketches(spark, path)


def approx_filtered_delta(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate the ledger delta using a compact membership summary of the previous backup. May miss a few lines."""
    prev, curr = site.load_ledger_lines(spark, sf_dir)
    path = allocate_scratch_path(spark, "membership")
    previews.store_membership_summary(prev, path)
    return previews.preview_delta(curr, path)


def similar_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each backup to similar earlier backups of any table, to find a baseline after a gap or a renamed table."""
    return find_similar_pairs(load_table(spark, sf_dir, "snapshot_lines"))


def table_growth_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each table's daily growth and forecast its backup size in 30 days."""
    return forecast_growth(load_table(spark, sf_dir, "store_events"))


def run_duration_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on earlier runs and return the actual and predicted durations of the held-out runs."""
    return predict_durations(
        load_table(spark, sf_dir, "store_events"), FIRST_HELD_OUT_DAY
    )


def line_change_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each line's predicted probability of being absent from the last backup, with the actual outcome."""
    return backtest_change_scores(
        load_table(spark, sf_dir, "snapshot_lines"), site.DAY_BEFORE_LAST
    )


def suspect_snapshot_detection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run per-table anomaly detection, publish deltas for the backups that pass, and report on every backup."""
    return publish_trusted(
        *site.load_lines_and_headers(spark, sf_dir), site.create_scratch_layout(spark)
    )
