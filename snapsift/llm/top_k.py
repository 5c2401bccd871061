"""Exact top-k inner product search over integer vectors (based on Li et al., "FEXIPRO", SIGMOD 2017).

Candidates are scanned in descending norm order, and a query terminates early once the norms are too small to beat its
k-th score. Scanned candidates are scored on the leading SVD axes, with a Cauchy-Schwarz bound on the contribution of
the remaining axes. Exact products are computed only for pairs that this bound does not prune.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapsift.llm.arrays import Ragged, ranges, run_start_mask, run_starts_and_lengths

# Approximate number of values per block. Each task holds one candidate block and one query block.
BLOCK_CELLS = 1 << 20

_LEADING_ENERGY = 0.8
_CANDIDATES_PER_STEP = 512
_QUERIES_PER_STEP = 512
_ROUNDING_SLACK = 1e-9
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1


def quantize(vector: Column, scale: int) -> Column:
    """Apply ``floor(scale * x)`` element-wise. Return null if the vector is null or has a null or non-finite value."""
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(
        is_valid, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.linalg.norm(vectors, axis=1)


class _TopKAccumulator:
    """Tracks each query's current top-k candidates and the minimum score needed to enter its top k."""

    def __init__(self, n_queries: int, k: int):
        self._k = k
        self.entries = np.empty((3, 0), np.int64)
        self.needed = np.full(n_queries, -np.inf)

    def offer(
        self, query_indices: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        new_entries = np.stack([query_indices, vec_ids, scores])[
            :, scores >= self.needed[query_indices]
        ]
        query_indices, vec_ids, scores = entries = np.concatenate(
            [self.entries, new_entries], axis=1
        )
        query_indices, vec_ids, scores = entries = entries[
            :, np.lexsort((vec_ids, ~scores, query_indices))
        ]
        ranks = ranges(1, run_starts_and_lengths(run_start_mask(query_indices))[1])
        self.entries = entries[:, ranks <= self._k]
        is_cutoff = (ranks == self._k) & (scores > _LOWEST)
        self.needed[query_indices[is_cutoff]] = scores[is_cutoff]


class NormSortedBlock:
    """A block of candidates sorted by descending norm, with their projections onto its leading singular axes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.lexsort((ids, -_lengths(vectors)))
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._lengths = _lengths(self._vectors)
        float_vectors = self._vectors.astype(np.float64)
        self._axes, energies, _ = np.linalg.svd(
            float_vectors.T @ float_vectors, hermitian=True
        )
        self._leading = (
            int(np.searchsorted(np.cumsum(energies), _LEADING_ENERGY * energies.sum()))
            + 1
        )
        self._outlines = self._outline(float_vectors)
        self.exact_products = 0

    def _outline(self, vectors: np.ndarray) -> np.ndarray:
        """Reduce vectors to leading coordinates plus residual norm. Their inner products upper-bound the exact ones."""
        rotated = vectors @ self._axes
        return np.column_stack(
            [rotated[:, : self._leading], _lengths(rotated[:, self._leading :])]
        )

    def _products(
        self, queries: np.ndarray, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        self.exact_products += len(rows)
        if _lengths(queries).max() * self._lengths[0] >= _HIGHEST / 2:
            queries = queries.astype(object)
        scores = np.empty(len(rows), np.int64)
        for pairs in np.array_split(
            np.arange(len(rows)), len(rows) * queries.shape[1] // BLOCK_CELLS + 1
        ):
            products = (queries[rows[pairs]] * self._vectors[columns[pairs]]).sum(
                axis=1
            )
            scores[pairs] = products.clip(_LOWEST, _HIGHEST)
        return scores

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Return the top ``k`` candidates per query as an array of three rows: query ids, candidate ids and scores."""
        top_k = _TopKAccumulator(len(queries), k)
        query_norms = _lengths(queries)
        projected = self._outline(queries)
        for start in range(0, len(self._ids), _CANDIDATES_PER_STEP):
            norm_bounds = query_norms * self._lengths[start]
            thresholds = top_k.needed - _ROUNDING_SLACK * norm_bounds
            active = np.flatnonzero(norm_bounds >= thresholds)
            if not len(active):
                break
            upper_bounds = (
                projected[active]
                @ self._outlines[start : start + _CANDIDATES_PER_STEP].T
            )
            rows, columns = np.nonzero(upper_bounds >= thresholds[active, None])
            not_self_match = query_ids[active[rows]] != self._ids[start + columns]
            rows = active[rows[not_self_match]]
            columns = start + columns[not_self_match]
            top_k.offer(
                rows, self._ids[columns], self._products(queries, rows, columns)
            )
        return np.vstack([query_ids[top_k.entries[0]], top_k.entries[1:]])


def _to_matrix(table: pa.Table, n_dims: int) -> tuple[np.ndarray, np.ndarray]:
    vectors = Ragged.from_arrow(table["vector"])
    matrix = np.zeros((len(table), n_dims), np.int64)
    matrix[np.arange(n_dims) < vectors.lengths()[:, None]] = vectors.values
    return table["vec_id"].to_numpy(), matrix


def _filter_valid_vectors(df: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the deduplicated valid rows, an upper bound on their count, and the maximum vector dimension."""
    df = df.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    df = df.where(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    n_rows, n_dims = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    return df.distinct(), n_rows or 1, n_dims or 1


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_cells: int = BLOCK_CELLS
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Ties are broken by the smaller
    ``vec_id``, and a query never matches its own id. Rows with a null id, vector or component are dropped, as are
    duplicate rows. Queries with the same id share one ranking. Shorter vectors are zero-padded, and scores are clamped
    to the int64 range. The result is empty if either input is empty.

    Each pair of query and candidate blocks is searched independently. Rows are hash-partitioned into blocks by id, so
    identical vectors do not cause skew, and neither side is broadcast or collected.
    """
    if k < 1:
        raise ValueError("k must be positive")
    (queries, n_queries, query_dims), (candidates, n_candidates, n_dims) = (
        _filter_valid_vectors(queries),
        _filter_valid_vectors(candidates),
    )
    n_dims = max(n_dims, query_dims)
    block_counts = {
        "query_block": math.ceil(n_queries * (n_dims + 3 * k) / block_cells),
        "candidate_block": math.ceil(n_candidates * n_dims / block_cells),
    }

    def assign_tiles(df: DataFrame, block_col: str, other_block_col: str) -> DataFrame:
        block_id = F.pmod(F.xxhash64("vec_id"), F.lit(block_counts[block_col])).cast(
            "int"
        )
        other_block_id = F.explode(
            F.sequence(F.lit(0), F.lit(block_counts[other_block_col] - 1))
        )
        return df.select(
            "*", block_id.alias(block_col), other_block_id.alias(other_block_col)
        )

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        if len(query_table) and len(candidate_table):
            block = NormSortedBlock(*_to_matrix(candidate_table, n_dims))
            for start in range(0, len(query_table), _QUERIES_PER_STEP):
                results.append(
                    block.search(
                        *_to_matrix(
                            query_table.slice(start, _QUERIES_PER_STEP), n_dims
                        ),
                        k
                    )
                )
        return pa.table(
            list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
        )

    query_tiles = assign_tiles(queries, "query_block", "candidate_block").groupBy(
        *block_counts
    )
    candidate_tiles = assign_tiles(
        candidates, "candidate_block", "query_block"
    ).groupBy(*block_counts)
    matches = query_tiles.cogroup(candidate_tiles).applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )
