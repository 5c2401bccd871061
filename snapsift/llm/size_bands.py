"""Partition sets that share an anchor and a size band into tiles of bounded size.

Similar sets fall in the same or adjacent size bands, so each set is assigned to its ``native`` band and replicated to
the band below. Large bands are hash-partitioned into blocks, and a tile pairs a ``block`` with the ``facing`` block
it is compared against.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapsift.llm.workspace import Store

# Target number of shingles per block, including an overhead of 512 per set.
BLOCK_SHINGLES = 1 << 19

_SET_OVERHEAD = 512
_BAND_KEY = ["anchor", "band"]


def _assign_block(num_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("set_id"), F.col(num_blocks_col))


def _assign_tiles(
    entries: DataFrame,
    block: Column,
    first_paired_block: Column,
    last_paired_block: Column,
) -> DataFrame:
    paired_block = F.explode(F.sequence(first_paired_block, last_paired_block))
    return entries.select(
        "set_id",
        *_BAND_KEY,
        "native",
        "lower_anchors",
        block.alias("block"),
        paired_block.alias("facing"),
    )


class SizeBands:
    """Assigns sets (``set_id``, ``n_shingles``, ``anchors``) to tiles, producing one row per set and tile."""

    def __init__(
        self, anchored_sets: DataFrame, percent: int, block_shingles: int, store: Store
    ):
        self._block_shingles = block_shingles
        self._store = store
        native_band = F.floor(F.log("n_shingles") / math.log(101 / percent))
        self._entries = (
            anchored_sets.select("*", F.posexplode("anchors").alias("place", "anchor"))
            .select("*", F.explode(F.array(native_band, native_band - 1)).alias("band"))
            .select(
                "set_id",
                *_BAND_KEY,
                (F.col("band") == native_band).alias("native"),
                F.slice("anchors", 1, F.col("place")).alias("lower_anchors"),
                F.least(
                    F.col("n_shingles") + _SET_OVERHEAD, F.lit(block_shingles)
                ).alias("load"),
            )
        )
        has_pairs = (F.bool_or("native") & (F.count("*") > 1)).alias("has_pairs")
        bands = self._entries.groupBy(_BAND_KEY).agg(
            self._blocks(F.sum("load")).alias("n_blocks"), has_pairs
        )
        self._bands = store(bands.where("has_pairs"), "bands")

    def _blocks(self, load: Column) -> Column:
        return F.ceil(load / self._block_shingles)

    def all_tiles(self) -> DataFrame:
        """Pair each block with every block in its band, covering all candidate pairs."""
        return _assign_tiles(
            self._entries.join(self._bands, _BAND_KEY),
            _assign_block("n_blocks"),
            F.lit(0),
            F.col("n_blocks") - 1,
        )

    def chained_tiles(self) -> DataFrame:
        """Pair each block with itself and its two adjacent blocks, which is enough to connect near-duplicates."""
        block = _assign_block("n_blocks")
        adjacent_range = F.greatest(block - 1, F.lit(0)), F.least(
            block + 1, F.col("n_blocks") - 1
        )
        return _assign_tiles(
            self._entries.join(self._bands, _BAND_KEY), block, *adjacent_range
        )

    def crowded(self) -> DataFrame:
        """Return the bands with too many blocks for ``chained_tiles`` to cover all pairs."""
        return self._bands.where(F.col("n_blocks") > 2)

    def remaining_tiles(self, roots: DataFrame) -> DataFrame:
        """Build tiles covering all pairs in each ``crowded`` band, except those within its largest component.

        The skipped pairs are already connected. ``roots`` holds the connected components found so far, in the format
        returned by ``find_component_roots``.
        """
        members = self._entries.join(self.crowded(), _BAND_KEY, "left_semi")
        members = members.join(
            roots.withColumnRenamed("node", "set_id"), "set_id", "left"
        )
        members = self._store(
            members.withColumn("root", F.coalesce("root", "set_id")), "band-members"
        )
        components = members.groupBy(*_BAND_KEY, "root").agg(
            F.sum("load").alias("load")
        )
        largest = F.max(F.struct("load", "root"))
        layouts = components.groupBy(_BAND_KEY).agg(
            largest.root.alias("largest"),
            self._blocks(largest.load).alias("n_inside"),
            self._blocks(F.sum("load") - largest.load).alias("n_outside"),
        )
        members = members.join(
            self._store(layouts.where(F.col("n_outside") > 0), "band-layouts"),
            _BAND_KEY,
        )
        is_in_largest = F.col("root") == F.col("largest")
        block = F.when(
            is_in_largest, F.col("n_outside") + _assign_block("n_inside")
        ).otherwise(_assign_block("n_outside"))
        num_paired_blocks = F.col("n_outside") + F.when(is_in_largest, 0).otherwise(
            F.col("n_inside")
        )
        return _assign_tiles(members, block, F.lit(0), num_paired_blocks - 1)
