"""Property-based tests for the core operators."""

from collections import Counter

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snapsift.functions.fingerprints import digest, line_shuffle_key
from snapsift.operators.chains import resolve_chain_roots
from snapsift.operators.compare import compare_days
from snapsift.operators.delta import (
    counted_delta_by_digest,
    new_fingerprints,
    get_new_rows,
)
from snapsift.operators.quality import compute_checksums
from snapsift.runtime.manifests import create_manifest_df
from tests.awkward_site import EDGE_CASE_LINES
from tests.support import (
    to_multiset,
    create_headers_df,
    create_history_df,
    create_lines_df,
    march,
    snap,
)

spark_property_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)
backups = st.lists(st.sampled_from(EDGE_CASE_LINES), max_size=12)


@spark_property_settings
@given(prev=backups, curr=backups)
@example(prev=[], curr=["a", "a"])
@example(prev=["a"], curr=["a", "a", "a"])
def test_delta_by_line_matches_delta_by_fingerprint(spark, prev, curr):
    expected = Counter(line for line in curr if line not in prev)
    snapshot_dfs = [create_lines_df(spark, lines) for lines in (prev, curr)]
    assert (
        Counter(row.line for row in get_new_rows(*snapshot_dfs).collect()) == expected
    )
    assert new_fingerprints(*snapshot_dfs).count() == len(expected)
    digest_delta_df = counted_delta_by_digest(
        *(df.withColumn("digest", digest("line")) for df in snapshot_dfs)
    )
    assert dict(digest_delta_df.collect()) == expected


@spark_property_settings
@given(
    rows=st.lists(
        st.tuples(st.integers(0, 16), st.sampled_from(["a", "b", None])), max_size=30
    )
)
@example(rows=[(day, "a") for day in range(-19_795, -19_775)])
def test_blockwise_day_comparison_matches_pairwise_comparison(spark, rows):
    counts = Counter(rows)
    expected = [
        (line, march(day), counts[day - 1, line], counts[day, line])
        for day, line in {
            (day + offset, line) for day, line in counts for offset in (0, 1)
        }
    ]
    history_df = create_manifest_df(
        spark, [(march(day), line) for day, line in rows], "snap_date date, line string"
    )
    assert to_multiset(compare_days(history_df)) == to_multiset(expected)


@settings(spark_property_settings, max_examples=4)
@given(
    parents=st.lists(st.none() | st.integers(0, 11), min_size=12, max_size=12),
    marks=st.sets(st.integers(0, 11)),
)
@example(parents=[None, *range(69)], marks={64})
@example(parents=[*range(1, 40), 20], marks={3})
def test_chain_resolution_matches_iterative_parent_traversal(spark, parents, marks):
    def get_ancestor_path(node):
        path = [node]
        while parents[path[-1]] is not None and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        return path

    marked = {ancestor for node in marks for ancestor in get_ancestor_path(node)}
    expected = [
        (
            path[0],
            path[0] in marked,
            *((path[-1], len(path) - 1) if parents[path[-1]] is None else (None, None)),
        )
        for path in map(get_ancestor_path, range(len(parents)))
    ]
    rows = [(node, parent, node in marks) for node, parent in enumerate(parents)]
    nodes_df = create_manifest_df(
        spark, rows, "node bigint, parent bigint, marked boolean"
    )
    assert to_multiset(
        resolve_chain_roots(nodes_df).select("node", "marked", "root", "depth")
    ) == to_multiset(expected)


def test_line_shuffle_keys_are_unique_and_bounded_in_length(spark):
    lines = [
        *EDGE_CASE_LINES,
        *("x" * size + suffix for size in (63, 64, 100_000) for suffix in "ab"),
    ]
    shuffle_keys = {
        row[0]
        for row in create_lines_df(spark, lines)
        .select(line_shuffle_key(F.col("line")))
        .collect()
    }
    assert len(shuffle_keys) == len(lines) and max(map(len, shuffle_keys)) <= 64


def test_checksums_match_only_for_same_multiset_of_lines(spark):
    contents = ["aab", "aba", "abb", "aa", "bb", "b", ""]
    history = {
        snap(1, f"t{n}"): list(content) for n, content in enumerate(contents)
    } | {snap(1, "u"): [""]}
    rows = compute_checksums(
        create_history_df(spark, history),
        create_headers_df(spark, dict.fromkeys(history, "h")),
    ).collect()
    checksum_by_table = {row.table_name: row.checksum for row in rows}
    assert checksum_by_table["t0"] == checksum_by_table["t1"]
    assert len(set(checksum_by_table.values())) == len(history) - 1
