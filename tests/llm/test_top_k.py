import math
import random

import numpy as np
from pyspark.sql import functions as F

from snapsift.llm.queries import best_inner_products, reference_sql
from snapsift.llm.top_k import NormSortedBlock, quantize, top_inner_products
from snapsift.runtime.manifests import create_manifest_df
from tests.llm.support import assert_matches_sql, with_conflicting_columns
from tests.support import to_multiset


def create_vectors_df(spark, rows):
    return create_manifest_df(spark, rows, "vec_id bigint, vector array<bigint>")


def reference_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, candidate)), vec_id)
            for vec_id, candidate in candidates
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def test_top_k_matches_reference_sql_on_sample_embeddings(spark, sample_tables):
    assert_matches_sql(
        best_inner_products(spark, sample_tables),
        sample_tables,
        reference_sql("best_inner_products"),
    )


def test_top_k_handles_ties_duplicates_and_edge_cases_across_blocks(spark):
    rng = random.Random(9)
    vectors = [
        [rng.randint(-3, 3) * rng.choice([1, 1, 9]) for _ in range(4)]
        for _ in range(2000)
    ]
    vectors += [[27, 27, 0, 0]] * 1000 + [[0, 0, 0, 0], [], [5], [1, 1, 1, 1, 99]] * 40
    rng.shuffle(vectors)
    valid_rows = list(enumerate(vectors))
    vectors_df = create_vectors_df(
        spark,
        [
            *valid_rows,
            *valid_rows[:50],
            (None, [99] * 4),
            (-40, None),
            (-80, [99, None]),
        ],
    )
    result_df = top_inner_products(
        vectors_df.where("vec_id % 40 = 0"),
        with_conflicting_columns(vectors_df, "score", "rank"),
        25,
        5000,
    )
    assert to_multiset(result_df) == to_multiset(
        reference_top_k(valid_rows[::40], valid_rows, 25)
    )


def test_top_k_handles_few_candidates_large_scores_and_empty_inputs(spark):
    rows = [
        (0, [3_000_000_000, 1]),
        (1, [3_000_000_000, 2]),
        (2, [3_000_000_000, 3]),
        (3, [-1, 0]),
    ]
    vectors_df = create_vectors_df(spark, rows)
    empty_df = create_vectors_df(spark, [])
    assert to_multiset(top_inner_products(vectors_df, vectors_df, 20)) == to_multiset(
        reference_top_k(rows, rows, 20)
    )
    assert top_inner_products(vectors_df, empty_df, 20).isEmpty()
    assert top_inner_products(empty_df, vectors_df, 20).isEmpty()


def test_bounds_prune_most_exact_inner_products():
    rng = np.random.default_rng(9)
    scales = 0.7 ** np.arange(16) * rng.lognormal(4, 1, (20_000, 1))
    vectors = rng.normal(0, scales).astype(int)
    block = NormSortedBlock(np.arange(len(vectors)), vectors)
    _, _, scores = block.search(np.arange(-50, 0), vectors[:50], 5)
    assert (
        scores.tolist() == np.sort(vectors[:50] @ vectors.T)[:, :-6:-1].ravel().tolist()
    )
    assert block.exact_products < 0.05 * 50 * len(vectors)


def test_quantize_rounds_down_and_returns_null_for_null_or_non_finite_values(spark):
    rows = [
        ([0.5, -0.001],),
        ([],),
        (None,),
        ([1.0, None],),
        ([math.nan],),
        ([-math.inf],),
    ]
    quantized_df = create_manifest_df(spark, rows, "v array<double>").select(
        quantize(F.col("v"), 64)
    )
    assert [vector for (vector,) in quantized_df.collect()] == [
        [32, -1],
        [],
        None,
        None,
        None,
        None,
    ]
