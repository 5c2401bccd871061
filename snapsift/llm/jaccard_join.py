"""Cluster documents with an exact self-join on the Jaccard similarity of their word shingles.

1. Prune documents with too many unshared shingles to reach the threshold. This eliminates most of a corpus.
2. Deduplicate identical shingle sets, so any number of copies costs the same as a single document.
3. Apply prefix filtering: with shingles ordered rarest first, two similar sets share a shingle in their prefixes.
   The smallest set id containing such a shingle is an anchor, and only sets with a common anchor and a similar size
   are compared.
4. ``size_bands`` partitions each anchor's sets into tiles of bounded size, which ``bitmap_tiles`` compares.

No step caps, samples or approximates; the only assumption is that a pair's shingles have no 64-bit hash collisions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapsift.llm.bitmap_tiles import LINKS_SCHEMA, link_tile
from snapsift.llm.components import find_component_roots
from snapsift.llm.shingles import count_unshared_shingles, shingle_sets
from snapsift.llm.size_bands import BLOCK_SHINGLES, SizeBands
from snapsift.llm.text import slice_batches
from snapsift.llm.workspace import Store, workspace
from snapsift.runtime.scratch import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80


def _build_shingle_sets(
    documents: DataFrame, unshared_counts: DataFrame, width: int, percent: int
) -> DataFrame:
    """Compute ``n_shingles`` for each document, plus ``shingles`` and ``digest`` for those that could have a match."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], width)
            sizes = sets.lengths()
            is_candidate = (sizes > 0) & (
                100 * (sizes - batch["n_private"].to_numpy()) >= percent * sizes
            )
            digests = [
                xxhash.xxh3_128_digest(sets.row(row)) if keep else None
                for row, keep in enumerate(is_candidate)
            ]
            shingles = sets.where(np.repeat(is_candidate, sizes)).to_lists()
            columns = [batch["doc_id"], sizes, pa.array(digests, pa.binary()), shingles]
            yield pa.record_batch(
                columns, ["doc_id", "n_shingles", "digest", "shingles"]
            )

    texts = documents.groupBy("doc_id").agg(
        F.max("text").alias("text"), F.count("*").alias("n_rows")
    )
    # For a duplicate id, the unshared count covers all of its texts, so it cannot be used to prune the selected one.
    n_unshared = F.coalesce(F.when(F.col("n_rows") == 1, F.col("n_private")), F.lit(0))
    counted = texts.join(unshared_counts, "doc_id", "left").select(
        "doc_id", "text", n_unshared.alias("n_private")
    )
    return counted.mapInArrow(
        shingle_batches,
        "doc_id bigint, n_shingles bigint, digest binary, shingles array<bigint>",
    )


def _select_anchors(distinct_sets: DataFrame, percent: int, store: Store) -> DataFrame:
    """Return each set's sorted ``anchors``: the smallest set id for each shared shingle in its rarest-first prefix."""
    postings = distinct_sets.select(
        "set_id", "n_shingles", F.explode("shingles").alias("shingle")
    )
    frequencies = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("set_id").alias("anchor")
    )
    shared_postings = postings.join(
        store(frequencies.where(F.col("holders") > 1), "holders"), "shingle"
    )
    frequency_window = Window.partitionBy("set_id").orderBy(
        F.desc("holders"), F.desc("anchor")
    )
    return (
        shared_postings.groupBy("set_id", "n_shingles", "holders", "anchor")
        .count()
        .withColumn("no_rarer", F.sum("count").over(frequency_window))
        .where(100 * F.col("no_rarer") >= percent * F.col("n_shingles"))
        .groupBy("set_id", "n_shingles")
        .agg(F.array_sort(F.collect_set("anchor")).alias("anchors"))
    )


def _find_links(
    tile_assignments: DataFrame, distinct_sets: DataFrame, percent: int, store: Store
) -> DataFrame:
    def compare_tile(tile: pa.Table) -> pa.Table:
        return link_tile(tile, percent)

    members = tile_assignments.join(distinct_sets, "set_id")
    tiles = members.groupBy(
        "anchor", "band", F.least("block", "facing"), F.greatest("block", "facing")
    )
    return store(tiles.applyInArrow(compare_tile, LINKS_SCHEMA), "links")


def _cluster_with_link_counts(
    bands: SizeBands, distinct_sets: DataFrame, percent: int, store: Store
) -> DataFrame:
    """Compare all tiles and return the ``root`` and ``n_links`` of each linked ``node``."""
    links = _find_links(bands.all_tiles(), distinct_sets, percent, store)
    counts = links.groupBy(F.col("set_id").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    return counts.join(
        find_component_roots(links.drop("n_links"), store), "node", "left"
    )


def _cluster_sets(
    bands: SizeBands, distinct_sets: DataFrame, percent: int, store: Store
) -> DataFrame:
    """Return the ``root`` of each ``node``, skipping tiles whose sets are already in the same component."""
    roots = find_component_roots(
        _find_links(bands.chained_tiles(), distinct_sets, percent, store).drop(
            "n_links"
        ),
        store,
    )
    if bands.crowded().isEmpty():
        return roots
    links = _find_links(bands.remaining_tiles(roots), distinct_sets, percent, store)
    return find_component_roots(roots.union(links.drop("n_links")), store)


def similarity_groups(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    block_shingles: int = BLOCK_SHINGLES,
    count_links: bool = True,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the component's smallest id) and ``n_links`` for each ``doc_id``.

    Two documents are linked when the Jaccard similarity of their shingles is at least ``percent`` (see
    ``shingle_sets``). Texts that are null or have no words never match. Rows with a null id are dropped, and duplicate
    ids are deduplicated by keeping the maximum text. Other columns are ignored; empty input gives an empty result.

    Counting the links among n near-duplicates takes O(n^2) comparisons. With ``count_links=False``, ``n_links`` is
    omitted, the groups are the same, and such near-duplicates take O(n) work.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive and percent from 1 to 100")
    documents = documents.select(F.col("doc_id").cast("bigint"), "text").where(
        F.col("doc_id").isNotNull()
    )
    with workspace(documents.sparkSession) as store:
        unshared_counts = store(
            count_unshared_shingles(documents, width), "private-shingles"
        )
        sets = store(
            _build_shingle_sets(documents, unshared_counts, width, percent),
            "shingle-sets",
        )
        candidates = sets.where(F.col("digest").isNotNull())
        exact_groups = candidates.groupBy("digest").agg(
            F.min("doc_id").alias("set_id"), F.count("*").alias("copies")
        )
        exact_groups = store(exact_groups, "equal-sets")
        shingles = candidates.select(
            F.col("doc_id").alias("set_id"), "n_shingles", "shingles"
        )
        distinct_sets = store(
            exact_groups.drop("digest").join(shingles, "set_id"), "distinct-sets"
        )

        bands = SizeBands(
            store(_select_anchors(distinct_sets, percent, store), "anchors"),
            percent,
            block_shingles,
            store,
        )
        groups = (_cluster_with_link_counts if count_links else _cluster_sets)(
            bands, distinct_sets, percent, store
        )
        group_cols = {"component_id": F.coalesce("root", "set_id")}
        singleton_cols = {"component_id": F.col("doc_id")}
        if count_links:
            group_cols["n_links"], singleton_cols["n_links"] = F.col(
                "copies"
            ) - 1 + F.zeroifnull("n_links"), F.lit(0)
        assignments = exact_groups.join(
            groups, F.col("set_id") == F.col("node"), "left"
        ).withColumns(group_cols)
        grouped = candidates.join(assignments, "digest").select(
            "doc_id", "n_shingles", *group_cols
        )
        singletons = (
            sets.where(F.col("digest").isNull())
            .select("doc_id", "n_shingles")
            .withColumns(singleton_cols)
        )
        return materialize(grouped.unionByName(singletons), "similarity-groups")


def drop_near_duplicates(
    documents: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Keep one row per ``similarity_groups`` group, the one with the smallest ``doc_id``, preserving all columns."""
    groups = similarity_groups(documents, width, percent, count_links=False)
    representatives = groups.where(F.col("doc_id") == F.col("component_id"))
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("text"))
    )
    rows = documents.select(
        "doc_id", F.struct("*").alias("row"), row_number.alias("place")
    ).where(F.col("place") == 1)
    return rows.join(representatives, "doc_id", "left_semi").select("row.*")
