"""Tests that approximate results match exact results within their error bounds."""

from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from snapsift.errors import IncompleteStoreError
from snapsift.keys import Run, Snapshot
from snapsift.operators import similarity
from snapsift.plans import previews
from snapsift.queries import estimates, get_reference_sql
from tests.support import (
    create_history_df,
    create_lines_df,
    march,
    snap,
    fetch_sql_rows,
)


def get_distinct_line_counts(tables_dir):
    lines_by_snapshot = defaultdict(set)
    for *snapshot, line in fetch_sql_rows(
        tables_dir,
        "SELECT snap_date, schema_name, table_name, line FROM snapshot_lines",
    ):
        lines_by_snapshot[Snapshot(*snapshot)].add(line)
    return dict(lines_by_snapshot)


def create_range_snapshot(spark, day, start, end, table="t"):
    """Create a snapshot DataFrame with one line per integer in ``[start, end)``."""
    key_cols = (
        F.lit(value).alias(name) for name, value in snap(day, table)._asdict().items()
    )
    return spark.range(start, end).select(
        *key_cols, F.col("id").cast("string").alias("line")
    )


def test_delta_size_estimates_are_within_two_percent(spark, tables):
    lines_by_snapshot = get_distinct_line_counts(tables)
    actual = {
        Snapshot(*row[:3]): row[3:]
        for row in estimates.approx_delta_size(spark, tables).collect()
    }
    assert actual.keys() == {
        snapshot
        for snapshot in lines_by_snapshot
        if Run.nightly(snapshot).prev in lines_by_snapshot
    }
    for snapshot, estimated in actual.items():
        prev = lines_by_snapshot[Run.nightly(snapshot).prev]
        curr = lines_by_snapshot[snapshot]
        exact = (len(curr), len(curr - prev), len(prev - curr))
        assert estimated == pytest.approx(exact, abs=2 + 0.02 * len(prev | curr))


def test_sketches_stay_small_and_accurate_for_large_snapshots(spark, tmp_path):
    paths = [f"{tmp_path}/1", f"{tmp_path}/2"]
    previews.store_sketches(create_range_snapshot(spark, 1, 0, 1_000_000), paths[0])
    previews.store_sketches(
        create_range_snapshot(spark, 2, 50_000, 1_200_000), paths[1]
    )
    (row,) = previews.estimate_from_sketches(spark, *paths).collect()
    assert row[3:] == pytest.approx((1_150_000, 200_000, 50_000), abs=0.02 * 1_200_000)
    assert (
        spark.read.parquet(*paths).agg(F.max(F.length("sketch"))).first()[0] < 1_000_000
    )


def test_membership_summary_uses_under_three_bytes_per_line(spark, tmp_path):
    path = f"{tmp_path}/summary"
    previews.store_membership_summary(
        create_range_snapshot(spark, 1, 0, 1_000_000).select("line"), path
    )
    assert sum(file.stat().st_size for file in Path(path).iterdir()) < 3_000_000
    preview_df = previews.preview_delta(
        create_range_snapshot(spark, 2, 900_000, 1_100_000).select("line"), path
    )
    count, min_value = preview_df.agg(
        F.count("*"), F.min(F.col("line").cast("int"))
    ).first()
    assert min_value >= 1_000_000 and count >= 99_900


def test_preview_requires_complete_summary(spark, tmp_path):
    with pytest.raises(IncompleteStoreError):
        previews.preview_delta(create_lines_df(spark, ["a"]), str(tmp_path))


@pytest.mark.parametrize(
    "site", ["sample_tables", "large_tables", "awkward_tables", "empty_tables"]
)
def test_similar_snapshots_match_exact_jaccard_within_tolerance(spark, request, site):
    tables_dir = request.getfixturevalue(site)
    lines_by_snapshot = get_distinct_line_counts(tables_dir)
    rows = estimates.similar_snapshots(spark, tables_dir).collect()
    estimated = {row[:6]: row.similarity for row in rows}
    exact = {}
    for later, later_lines in lines_by_snapshot.items():
        for base, base_lines in lines_by_snapshot.items():
            if base.snap_date < later.snap_date:
                n_shared = len(later_lines & base_lines)
                exact[(*later, *base)] = n_shared / (
                    len(later_lines) + len(base_lines) - n_shared
                )

    assert len(estimated) == len(rows)
    assert {pair for pair, value in exact.items() if value >= 0.6} <= estimated.keys()
    assert all(
        exact[pair] >= 0.4 and abs(exact[pair] - value) <= 0.1
        for pair, value in estimated.items()
    )


def test_similarity_is_accurate_for_large_snapshots_of_different_sizes(spark):
    base_df = create_range_snapshot(spark, 1, 0, 300_000)
    superset_df = create_range_snapshot(spark, 2, 0, 500_000, "renamed")
    (row,) = similarity.find_similar_pairs(
        base_df.union(superset_df).union(create_range_snapshot(spark, 3, 0, 100_000))
    ).collect()
    assert (row.table_name, row.base_date) == ("renamed", march(1))
    assert row.similarity == pytest.approx(0.6, abs=0.05)


def test_line_shared_by_all_tables_produces_no_candidate_pairs(spark):
    history = {
        snap(n % 9, f"t{n}"): ["", *(f"{n}|{k}" for k in range(5))] for n in range(200)
    }
    signatures_df = similarity.signatures(create_history_df(spark, history))
    assert similarity.find_candidate_pairs(signatures_df, min_shared=0.3).isEmpty()
