"""Tests that evaluate the trained models on holdout data."""

import statistics
from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql import functions as F

from snapsift.models.line_change import backtest_change_scores, score_lines
from snapsift.models.run_duration import predict_durations
from snapsift.models.suspects import classify_snapshots
from snapsift.plans.guarded_publish import publish_trusted
from snapsift.queries import estimates, site
from snapsift.queries.estimates import LINES_GONE_SQL, RUN_SECONDS_SQL
from snapsift.sources.folders import list_folders
from snapsift.sources.tables import load_table
from tests.support import (
    to_multiset,
    create_headers_df,
    create_history_df,
    march,
    read_published_lines,
    snap,
    fetch_sql_rows,
)


def test_every_holdout_run_has_actual_duration_and_positive_prediction(spark, tables):
    expected = {
        row[:3]: row[3]
        for row in fetch_sql_rows(tables, RUN_SECONDS_SQL)
        if row[0] >= march(2)
    }
    rows = estimates.run_duration_model(spark, tables).collect()
    assert {row[:3]: row.seconds for row in rows} == pytest.approx(expected)
    assert len(rows) == len(expected) and all(row.predicted_seconds > 0 for row in rows)


def test_duration_error_is_under_half_of_median_baseline_error(spark, large_tables):
    median = statistics.median(
        row[3]
        for row in fetch_sql_rows(large_tables, RUN_SECONDS_SQL)
        if row[0] < march(2)
    )
    rows = estimates.run_duration_model(spark, large_tables).collect()
    total_abs_error = sum(abs(row.seconds - row.predicted_seconds) for row in rows)
    assert total_abs_error < 0.5 * sum(abs(row.seconds - median) for row in rows)


def test_predictions_are_null_without_training_data(spark, sample_tables):
    predictions_df = predict_durations(
        load_table(spark, sample_tables, "store_events"), march(-100)
    )
    assert {row.predicted_seconds for row in predictions_df.collect()} == {None}


def test_every_line_has_label_and_probability(spark, tables):
    rows = estimates.line_change_model(spark, tables).collect()
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        fetch_sql_rows(tables, LINES_GONE_SQL)
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_change_scores_exceed_auc_threshold_and_are_calibrated(spark, large_tables):
    rows = estimates.line_change_model(spark, large_tables).collect()
    positive_scores, negative_scores = (
        [row.score for row in rows if row.gone is label] for label in (True, False)
    )
    negative_scores.sort()
    u_statistic = (
        sum(
            bisect_left(negative_scores, score) + bisect_right(negative_scores, score)
            for score in positive_scores
        )
        / 2
    )
    assert u_statistic / (len(positive_scores) * len(negative_scores)) > 0.82
    assert sum(positive_scores + negative_scores) == pytest.approx(
        len(positive_scores), rel=0.2
    )


def test_scores_have_no_leakage_from_target_day(spark, sample_tables):
    lines_df = load_table(spark, sample_tables, "snapshot_lines")
    point_in_time_scores_df = score_lines(
        lines_df.where(F.col("snap_date") <= march(4)).repartition(3), march(4)
    )
    assert to_multiset(
        backtest_change_scores(lines_df, march(4)).drop("gone")
    ) <= to_multiset(point_in_time_scores_df)


def test_200_day_old_snapshot_affects_scores(spark):
    recent_history = {
        snap(day): [f"{n}|x" for n in range(50)] + [f"volatile|{day}"]
        for day in range(1, 5)
    }
    old_history = {
        snap(day): [f"{n}|x" for n in range(40)] + [f"{n}|{day}" for n in range(40, 50)]
        for day in (-200, -199)
    }
    recent_scores, full_history_scores = (
        {
            row.line: row.score
            for row in score_lines(
                create_history_df(spark, history), march(4)
            ).collect()
        }
        for history in (recent_history, old_history | recent_history)
    )
    assert recent_scores["0|x"] == recent_scores["49|x"]
    assert full_history_scores["0|x"] != full_history_scores["49|x"]


def test_scores_are_independent_of_day_bitset_word_boundaries(spark):
    def compute_scores(start_day):
        days = [*range(start_day, start_day + 6), 3, 4]
        history = {
            snap(day): [f"{n}|{index // (n % 5 + 1)}" for n in range(40)]
            for index, day in enumerate(days)
        }
        return to_multiset(score_lines(create_history_df(spark, history), march(4)))

    assert compute_scores(-62) == compute_scores(-20)


def get_held_days(spark, history, vouched=()):
    headers_df = create_headers_df(spark, dict.fromkeys(history, "id|value"))
    classified_df = classify_snapshots(
        create_history_df(spark, history), headers_df, vouched
    )
    return sorted(row.snap_date.day for row in classified_df.collect() if row.hold)


def test_holds_consecutive_corrupt_snapshots_regardless_of_later_data_and_allows_fast_growth(
    spark,
):
    history = {
        snap(day): [f"{n}|x" for n in range(int(50 * 1.2**day))] for day in range(1, 20)
    }
    # Simulate corruption by changing the delimiter for five consecutive days.
    history |= {
        snap(day): [line.replace("|", ",") for line in history[snap(day)]]
        for day in range(11, 16)
    }
    assert get_held_days(spark, history) == [11, 12, 13, 14, 15]
    assert get_held_days(
        spark, {snapshot: history[snapshot] for snapshot in map(snap, range(1, 14))}
    ) == [11, 12, 13]


def test_row_count_drop_holds_table_until_manually_approved(spark):
    history = {
        snap(day): [f"{n}|x" for n in range(300 if day < 5 else 100)]
        for day in range(1, 10)
    }
    assert get_held_days(spark, history) == [5, 6, 7, 8, 9]
    assert get_held_days(spark, history, vouched=[snap(7)]) == [5, 6]


def test_holds_exactly_the_corrupt_backups_in_sample_data(spark, large_tables):
    held_rows = (
        classify_snapshots(*site.load_lines_and_headers(spark, large_tables))
        .where("hold")
        .collect()
    )
    assert {(row.table_name, row.snap_date, row.verdict) for row in held_rows} == {
        ("payments", date(2024, 2, 25), "cut_short"),
        ("import_queue", date(2024, 2, 27), "empty"),
        ("refunds", date(2024, 2, 28), "reformatted"),
        ("shipments", date(2024, 3, 2), "doubled"),
        ("import_queue", date(2024, 3, 5), "empty"),
    }


def test_corrupt_backups_are_held_and_not_used_as_baselines(spark, layout):
    history = {
        snap(day): [f"{n}|x" for n in range(200 + 4 * day)] for day in range(1, 25)
    }
    headers = dict.fromkeys(history, "id|value")
    # Simulate truncated, duplicated, reformatted and empty backups.
    history[snap(4)] = history[snap(4)][:60]
    history[snap(8)] = history[snap(8)] * 2
    history[snap(12)] = [line.replace("|", ",") for line in history[snap(12)]]
    history[snap(16)] = []
    for day in range(20, 25):
        history[snap(day)], headers[snap(day)] = [
            f"{line}|y" for line in history[snap(day)]
        ], "id|value|more"
    history[snap(24)] = history[snap(24)][:100]

    report = publish_trusted(
        create_history_df(spark, history), create_headers_df(spark, headers), layout
    ).collect()
    expected_held = {
        4: "cut_short",
        8: "doubled",
        12: "reformatted",
        16: "empty",
        24: "cut_short",
    }
    assert {
        row.snap_date.day: row.verdict for row in report if row.verdict != "ok"
    } == expected_held | {20: "new_layout"}
    assert list_folders(spark, layout.deltas) == [
        snap(day) for day in range(2, 25) if day not in expected_held
    ]
    assert read_published_lines(layout.deltas, snap(5)) == [
        f"{n}|x" for n in range(212, 220)
    ]


def test_every_snapshot_is_classified_and_few_are_held(spark, tables):
    snapshots_sql = """SELECT snap_date, schema_name, table_name FROM snapshot_lines
                   UNION SELECT snap_date, schema_name, table_name FROM snapshot_headers"""
    rows = estimates.suspect_snapshot_detection(spark, tables).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        fetch_sql_rows(tables, snapshots_sql)
    )
    assert all(row.n_new_rows is None for row in rows if row.hold)
    field_count_mismatch_sql = """SELECT snap_date, schema_name, table_name FROM snapshot_lines NATURAL JOIN snapshot_headers
                    GROUP BY ALL HAVING mode(len(split(line, '|'))) <> mode(len(split(header_line, '|')))"""
    assert {row[:3] for row in rows if row.verdict == "reformatted"} <= set(
        fetch_sql_rows(tables, field_count_mismatch_sql)
    )
    assert sum(row.verdict in ("cut_short", "doubled") for row in rows) <= 0.01 * len(
        rows
    )
