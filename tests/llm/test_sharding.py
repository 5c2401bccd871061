from collections import Counter

import pytest

from snapsift.llm.queries import document_shards
from snapsift.llm.sharding import (
    assign_shards,
    build_lookup_table,
    make_shard_names,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_executed_plan,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset


def test_lookup_table_is_balanced_and_independent_of_shard_order():
    shard_names = make_shard_names(7)
    lookup_table = build_lookup_table(shard_names, 1009)
    assert set(Counter(lookup_table).values()) == {144, 145}
    assert build_lookup_table(shard_names[::-1] + shard_names, 1009) == lookup_table


def test_adding_shard_rebalances_with_few_extra_reassignments():
    before = build_lookup_table(make_shard_names(50))
    after = build_lookup_table(make_shard_names(51))
    moved_to_new_shard = Counter(
        new == "shard-00050"
        for old, new in zip(before, after, strict=True)
        if old != new
    )
    assert moved_to_new_shard[True] == len(after) // 51
    assert moved_to_new_shard[False] < 0.01 * len(after)


@pytest.mark.parametrize(
    ("shards", "size"), [(0, 7), (3, 9), (8, 7), (3, (1 << 31) - 1)]
)
def test_lookup_table_rejects_invalid_size_or_shard_count(shards, size):
    with pytest.raises(ValueError, match="prime"):
        build_lookup_table(make_shard_names(shards), size)


def test_every_document_is_written_to_its_assigned_shard(spark, sample_tables):
    rows = document_shards(spark, sample_tables).collect()
    lookup_table = build_lookup_table(make_shard_names(64))
    expected_sizes = [
        (doc_id, len(text.encode()))
        for doc_id, text in read_table_rows(
            sample_tables, "documents", "doc_id", "text"
        )
    ]
    assert to_multiset((row.doc_id, row.n_bytes) for row in rows) == to_multiset(
        expected_sizes
    )
    assert all(row.shard == lookup_table[row.slot] for row in rows)
    assert len({row.shard for row in rows}) == 64


def test_sharding_preserves_edge_case_rows_and_colocates_equal_keys(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (1, "again"),
        (1, "again"),
        (None, "no id"),
        (None, None),
    ]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, rows), "slot", "shard"
    )
    sharded_df = write_shards(
        documents_df, f"{tmp_path}/shards", ["0", "b", "c"], size=101
    )
    assert to_multiset(sharded_df.select("doc_id", "text")) == to_multiset(rows)
    assert sharded_df.select("doc_id", "shard").distinct().count() == len(
        {doc_id for doc_id, _ in rows}
    )
    assert "hashpartitioning" not in get_executed_plan(
        assign_shards(documents_df, ["a"], size=101)
    )


def test_write_shards_handles_empty_input(spark, tmp_path):
    assert write_shards(
        create_documents_df(spark, []), f"{tmp_path}/shards", ["a"], size=101
    ).isEmpty()
