import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from snapsift.llm.arrays import Ragged, lengths_to_offsets
from snapsift.llm.bitmap_tiles import (
    build_bitmaps,
    diff_from_majority,
    overlap_bounds,
    count_overlaps,
)
from snapsift.llm.components import find_component_roots
from snapsift.llm.jaccard_join import drop_near_duplicates, similarity_groups
from snapsift.llm.queries import reference_sql, similar_documents
from snapsift.llm.size_bands import SizeBands
from snapsift.llm.workspace import workspace
from snapsift.runtime.manifests import create_manifest_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    create_documents_df,
    apply_random_edits,
    generate_random_words,
    with_conflicting_columns,
)
from tests.support import to_multiset


def reference_clusters(texts, shingle_size, threshold_percent):
    def get_shingles(text):
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        return {
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets = list(map(get_shingles, texts))
    adjacency = [
        [
            n
            for n, right in enumerate(shingle_sets)
            if left and 100 * len(left & right) >= threshold_percent * len(left | right)
        ]
        for left in shingle_sets
    ]
    labels, prev_labels = list(range(len(shingle_sets))), None
    while labels != prev_labels:
        prev_labels, labels = labels, [
            min(labels[n] for n in [node, *neighbors])
            for node, neighbors in enumerate(adjacency)
        ]
    return [
        (n, len(shingle_sets[n]), labels[n], len(set(adjacency[n]) - {n}))
        for n in range(len(shingle_sets))
    ]


def make_edge_case_texts():
    rng = random.Random(7)
    frequent_text, shared_prefix, sliding_window_words = (
        generate_random_words(rng, size) for size in (120, 60, 400)
    )
    texts = [
        apply_random_edits(rng, frequent_text, rng.randint(0, 4)) for _ in range(120)
    ] + [frequent_text] * 60
    texts += [
        shared_prefix + generate_random_words(rng, rng.randint(0, 25))
        for _ in range(60)
    ]
    texts += [sliding_window_words[start : start + 100] for start in range(0, 200, 4)]
    texts += [sliding_window_words[300 : 300 + size] for size in range(1, 45)]
    texts += [rng.choices("ab", k=rng.randint(1, 30)) for _ in range(40)]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "É b",
        "é b",
        "É B\v",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_groups_and_link_counts_match_brute_force(spark, width, percent):
    texts = make_edge_case_texts()
    groups_df = similarity_groups(
        create_documents_df(spark, enumerate(texts)),
        width,
        percent,
        block_shingles=20_000,
    )
    assert to_multiset(groups_df) == to_multiset(
        reference_clusters(texts, width, percent)
    )


def test_groups_are_unchanged_when_link_counting_is_disabled(spark):
    rng = random.Random(3)
    shared_prefix = generate_random_words(rng, 100)
    # Each suffix pair occurs in only a few texts but its first half in many, so all these texts share one skewed band.
    suffixes = [generate_random_words(rng, 8) for _ in range(6)]
    texts = [
        shared_prefix + first + second + generate_random_words(rng, 9)
        for first in suffixes
        for second in suffixes
        for _ in range(2)
    ]
    texts = [*map(" ".join, texts), *make_edge_case_texts()]
    groups_df = similarity_groups(
        create_documents_df(spark, enumerate(texts)),
        block_shingles=1500,
        count_links=False,
    )
    assert to_multiset(groups_df) == to_multiset(
        row[:3] for row in reference_clusters(texts, 5, 80)
    )


def test_large_known_component_is_compared_only_with_non_members(spark):
    anchored_df = spark.range(1000).selectExpr(
        "id AS set_id", "488 AS n_shingles", "array(0L) AS anchors"
    )
    roots_df = spark.range(1, 999).selectExpr("id AS node", "0L AS root")
    with workspace(spark) as store:
        bands = SizeBands(anchored_df, 80, 10_000, store)
        assert bands.all_tiles().where("native").count() == 100 * 1000
        assert bands.chained_tiles().where("native").count() <= 3 * 1000
        assignments_df = (
            bands.remaining_tiles(roots_df).where("native").select("set_id", "facing")
        )
        assert to_multiset(assignments_df) == to_multiset(
            [
                *((member_id, 0) for member_id in range(999)),
                *((999, block) for block in range(101)),
            ]
        )


def test_sample_documents_match_reference_sql(spark, sample_tables):
    assert_matches_sql(
        similar_documents(spark, sample_tables),
        sample_tables,
        reference_sql("similar_documents"),
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    long_document_words = generate_random_words(random.Random(8), 100_000)
    expected_rows = [
        (1, "same text"),
        (3, None),
        (4, None),
        (5, "second version"),
        (7, " ".join(long_document_words)),
        (9, "first version"),
    ]
    dropped_rows = [
        (1, "same text"),
        (2, "SAME\ttext"),
        (5, "first version"),
        (None, "no id"),
        (8, " ".join(long_document_words[5000:])),
    ]
    dropped_rows += [(6, "second version")]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, dropped_rows + expected_rows),
        "component_id",
        "place",
        "row",
    )
    assert to_multiset(drop_near_duplicates(documents_df)) == to_multiset(
        (*row, *["theirs"] * 3) for row in expected_rows
    )


def test_empty_input_produces_no_groups(spark):
    assert similarity_groups(create_documents_df(spark, [])).isEmpty()


@given(st.lists(st.sets(st.integers(-300, 300), min_size=1), min_size=2, max_size=5))
def test_bitmap_bounds_never_underestimate_overlap(input_sets):
    ragged = Ragged(
        np.concatenate([sorted(values) for values in input_sets]),
        lengths_to_offsets([len(values) for values in input_sets]),
    )
    other_indices = np.arange(1, len(input_sets))
    assert count_overlaps(ragged, 0, other_indices).tolist() == [
        len(input_sets[0] & other) for other in input_sets[1:]
    ]
    assert (
        overlap_bounds(build_bitmaps(ragged), ragged.lengths(), 0, other_indices)
        >= count_overlaps(ragged, 0, other_indices)
    ).all()


@given(st.lists(st.sets(st.integers(-9, 9), min_size=1), min_size=1, max_size=7))
def test_diff_from_majority_preserves_symmetric_difference(input_sets):
    ragged = Ragged(
        np.concatenate([sorted(values) for values in input_sets]),
        lengths_to_offsets([len(values) for values in input_sets]),
    )
    diffs = diff_from_majority(ragged)
    assert len(diffs.values) <= len(ragged.values)
    for row_index, other in enumerate(input_sets):
        assert set(diffs.row(0)) ^ set(diffs.row(row_index)) == input_sets[0] ^ other


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(9).sample(range(60), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:], strict=False),
        *((999, leaf) for leaf in range(100, 400)),
        (7, 7),
        (70, 70),
    ]
    with workspace(spark) as store:
        roots = dict(
            find_component_roots(
                create_manifest_df(spark, edges, "a bigint, b bigint"), store
            ).collect()
        )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )
