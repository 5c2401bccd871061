"""Check that physical plans are scalable and that skewed keys are distributed across tasks."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from snapsift.errors import SnapsiftError
from snapsift.keys import Run
from snapsift.operators.compare import compare, compare_daily_lines
from snapsift.operators.skew import COPIES_PER_CHUNK, expand_copies, join_lookup
from snapsift.plans.runs import DeltaJob
from snapsift.queries import (
    get_all_queries,
    audits,
    comparisons,
    old_dumps,
    get_reference_sql,
    receivers,
    site,
    typed,
)
from snapsift.runtime.manifests import create_manifest_df
from snapsift.runtime.scratch import CHECKPOINT_DIR, get_shared_root
from snapsift.sources import dumps, file_sizing
from snapsift.sources.backups import BackupFolders
from snapsift.sources.deltas import publish_deltas
from snapsift.sources.dumps import diff_dumps, ensure_dumps
from snapsift.sources.folders import snapshot_literals
from snapsift.sources.tables import load_table
from tests.support import (
    assert_matches_sql,
    to_multiset,
    read_published_lines,
    write_backup_file,
    settings,
    snap,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_comparison_uses_partial_aggregation_one_shuffle_and_no_join(
    spark, sample_tables, plan_of
):
    lines_df = load_table(spark, sample_tables, "snapshot_lines")
    for comparison_df in (
        compare(*site.load_ledger_lines(spark, sample_tables)),
        compare_daily_lines(lines_df),
    ):
        plan = plan_of(comparison_df)
        assert plan.count("Exchange") == 1 and "partial_count" in plan
        assert "Join" not in plan and "arrived_at" not in plan


@pytest.mark.parametrize(
    ("name", "n_shuffles_of_the_delta"),
    [
        ("delta_rows", 1),
        ("multi_table_delta", 1),
        ("typed_snapshot_delta", 1),
        ("delta_rows_by_fingerprint", 0),
        ("new_fingerprints", 0),
    ],
)
def test_delta_query_shuffles_input_once(
    spark, sample_tables, plan_of, name, n_shuffles_of_the_delta
):
    plan = plan_of(get_all_queries()[name](spark, sample_tables))
    downstream_plan, comparison_plan = plan.split("Filter", 1)
    assert downstream_plan.count("Exchange") == n_shuffles_of_the_delta
    assert comparison_plan.count("Exchange") == 1 and "Join" not in plan


@pytest.mark.parametrize(
    "query",
    [
        comparisons.delta_rows,
        comparisons.keyed_change_feed,
        comparisons.moved_lines,
        comparisons.header_aware_delta,
        comparisons.column_change_counts,
        typed.typed_snapshot_delta,
        typed.column_type_inference,
        old_dumps.hash_diff_errors,
        old_dumps.stale_dump_audit,
        receivers.append_replay_drift,
        audits.snapshot_validation,
        audits.delta_orphan_references,
        audits.publish_order_audit,
    ],
)
def test_plan_has_no_python_udf_cartesian_product_or_forced_broadcast(
    spark, sample_tables, plan_of, query
):
    with settings(spark, NO_BROADCAST_CONF):
        plan = plan_of(query(spark, sample_tables))
    assert not [
        keyword
        for keyword in ("Python", "Cartesian", "Broadcast", "SinglePartition")
        if keyword in plan
    ]


def test_previous_dump_scan_prunes_line_column(spark, layout, plan_of):
    run = site.LEDGER_RUN
    for snapshot in (run.prev, run.curr):
        write_backup_file(layout.backups, snapshot, ["a"])
    ensure_dumps(
        BackupFolders(spark, layout.backups), layout.dumps, [run.prev, run.curr]
    )
    assert "ReadSchema: struct<digest:binary>" in plan_of(
        diff_dumps(spark, layout.dumps, [run])
    )


def test_dump_history_compares_only_long_lines_by_digest(spark, layout, monkeypatch):
    history = {
        snap(day): ["", "old", "o" * 65, *[f"{day % 3:064}", f"{day % 3:065}"] * 2]
        for day in range(1, 10)
    }
    for snapshot, lines in history.items():
        write_backup_file(layout.backups, snapshot, lines)
    ensure_dumps(BackupFolders(spark, layout.backups), layout.dumps, history)
    runs = [
        *(Run.nightly(snap(day)) for day in range(2, 10)),
        Run(*snap(9), snap(2).snap_date),
    ]
    original_delta_by_digest = dumps.counted_delta_by_digest
    captured_dfs = []
    monkeypatch.setattr(
        dumps,
        "counted_delta_by_digest",
        lambda *dfs: captured_dfs.extend(dfs) or original_delta_by_digest(*dfs),
    )

    delta_df = diff_dumps(spark, layout.dumps, runs).select(
        *Run._fields, "line", "copies"
    )
    assert to_multiset(delta_df) == to_multiset(
        (*run, line, 2) for run in runs for line in history[run.curr][-2:]
    )
    assert [df.count() for df in captured_dfs] == [3 * len(runs)] * 2


def test_most_repeated_lines_applies_partial_limit_before_shuffle(
    spark, sample_tables, plan_of
):
    assert "10, Partial" in plan_of(audits.most_repeated_lines(spark, sample_tables))


def test_expand_copies_is_exact_at_chunk_boundaries(spark):
    counts = [
        0,
        1,
        COPIES_PER_CHUNK - 1,
        COPIES_PER_CHUNK,
        COPIES_PER_CHUNK + 1,
        3 * COPIES_PER_CHUNK,
    ]
    counts_df = create_manifest_df(
        spark, [(n, n) for n in counts], "id bigint, copies bigint"
    )
    assert to_multiset(expand_copies(counts_df).groupBy("id").count()) == to_multiset(
        (n, n) for n in counts if n
    )


def test_expand_copies_distributes_hot_line_across_tasks(spark):
    total = 200 * COPIES_PER_CHUNK
    expanded_df = expand_copies(
        create_manifest_df(spark, [("hot", total)], "line string, copies bigint")
    )
    rows_per_task = [
        row["count"]
        for row in expanded_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == total and max(rows_per_task) < total / 4


def test_hot_line_is_written_to_multiple_files_and_small_delta_to_one(spark, layout):
    rows = [
        (*snap(1, "hot"), "x" * 99, 300_000),
        *((*snap(1, "small"), str(n), 1) for n in range(100)),
    ]
    schema = "snap_date date, schema_name string, table_name string, line string, copies bigint"
    publish_deltas(create_manifest_df(spark, rows, schema), layout.deltas, [])

    def count_part_files(table):
        return len(list(Path(layout.deltas.folder(snap(1, table))).glob("part-*")))

    assert count_part_files("hot") >= 4 and count_part_files("small") == 1
    assert len(read_published_lines(layout.deltas, snap(1, "hot"))) == 300_000


@pytest.mark.parametrize(
    ("day_of_row", "is_shuffled"), [("id DIV 1000", False), ("id % 8", True)]
)
def test_write_repartitions_only_when_rows_are_not_clustered(
    spark, plan_of, monkeypatch, day_of_row, is_shuffled
):
    monkeypatch.setattr(file_sizing, "MIN_FILE_BYTES", 2000)
    df = spark.range(8000, numPartitions=8).selectExpr(
        f"DATE'2024-03-01' + int({day_of_row}) AS snap_date",
        "'s' AS schema_name",
        "'t' AS table_name",
        "id",
    )
    partitioned_df = file_sizing.spread_over_tasks(
        df, {snap(day): 5000 for day in range(1, 8)}
    )
    assert ("REPARTITION" in plan_of(partitioned_df)) == is_shuffled
    assert partitioned_df.count() == 7000


@pytest.mark.parametrize(
    "name", ["daily_runs_dump_reuse", "rolling_delta_backfill", "typed_table_unload"]
)
def test_write_without_shuffle_matches_reference_sql(
    spark, awkward_tables, monkeypatch, name
):
    monkeypatch.setattr(file_sizing, "MIN_FILE_BYTES", 1)
    assert_matches_sql(
        get_all_queries()[name](spark, awkward_tables),
        awkward_tables,
        get_reference_sql(name),
    )


def test_partitioning_on_task_retry_is_independent_of_row_order(spark):
    df = spark.range(2000, numPartitions=4).select(
        *snapshot_literals(snap(1)), (F.col("id") % 50).alias("id")
    )
    first_assignments, retry_assignments = (
        to_multiset(
            file_sizing.spread_over_tasks(attempt_df, {snap(1): 20 << 20}).select(
                "id", F.spark_partition_id()
            )
        )
        for attempt_df in (df, df.sortWithinPartitions(F.desc("id")))
    )
    assert (
        first_assignments == retry_assignments
        and len({partition_id for _, partition_id in first_assignments}) == 8
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_with_aggregate_splits_skewed_partition(spark, plan_of, how):
    skewed_df = spark.range(400_000, numPartitions=8).select(
        "id", F.least("id", F.lit(20_000)).alias("key")
    )
    lookup_df = spark.range(40_000).groupBy((F.col("id") % 30_000).alias("key")).count()
    with settings(spark, NO_BROADCAST_CONF | SMALL_PARTITION_CONF):
        total_df = join_lookup(skewed_df, lookup_df, ["key"], how).agg(
            F.sum(F.hash("*"))
        )
        total_df.collect()
        assert "skew=true" in plan_of(total_df)


def make_fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_shared_checkpoint_dir(layout):
    assert (
        get_shared_root(make_fake_cluster_session({CHECKPOINT_DIR: "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(SnapsiftError):
        get_shared_root(make_fake_cluster_session({}))
    with pytest.raises(SnapsiftError):
        DeltaJob(BackupFolders(make_fake_cluster_session({}), layout.backups), layout)
