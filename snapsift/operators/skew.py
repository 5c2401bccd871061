"""Skew-tolerant operators for data in which one line, key or table accounts for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsift.runtime.session import get_shuffle_partitions

COPIES_PER_CHUNK = 20_000


def split_into_chunks(counts_df: DataFrame) -> DataFrame:
    """Split each row into chunks of at most ``COPIES_PER_CHUNK`` ``copies``, identified by ``_piece``."""
    remaining = F.sequence("copies", F.lit(1), F.lit(-COPIES_PER_CHUNK))
    return (
        counts_df.where(F.col("copies") > 0)
        .withColumn("_piece", F.explode(remaining))
        .withColumn("copies", F.least("_piece", F.lit(COPIES_PER_CHUNK)).cast("int"))
    )


def explode_chunks(chunks_df: DataFrame) -> DataFrame:
    """Explode each chunk into ``copies`` rows without a shuffle."""
    exploded_df = chunks_df.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(True), "copies"))
    )
    return exploded_df.drop("copies", "_piece", "_copy")


def expand_copies(counts_df: DataFrame, tasks: int | None = None) -> DataFrame:
    """Replicate each row ``copies`` times and drop that column.

    Comparisons represent duplicate lines as one row with a count. To avoid generating all copies in a single
    task, the count is split into chunks that are repartitioned first. The number of ``tasks`` is fixed because
    adaptive query execution (AQE) would otherwise coalesce the partitions based on their small input size.
    """
    chunks_df = split_into_chunks(counts_df)
    return explode_chunks(
        chunks_df.repartition(
            tasks or get_shuffle_partitions(counts_df.sparkSession), *chunks_df.columns
        )
    )


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have hot keys, to ``lookup_df``, which has few rows per key.

    No broadcast hint is used: Spark broadcasts ``lookup_df`` if it is small enough. Otherwise AQE splits the
    skewed partitions of ``df``, which requires both sides to come directly from a shuffle. Adding a hash of
    the keys to the join condition prevents reuse of an upstream aggregate's partitioning and gives the sort
    a cheap leading column. The join keys must have the same types on both sides.
    """
    key_hash = F.xxhash64(*join_keys)
    left_df = df.withColumn("_key_hash", key_hash)
    right_df = lookup_df.withColumn("_key_hash", key_hash)
    return left_df.join(right_df, ["_key_hash", *join_keys], how).drop("_key_hash")
