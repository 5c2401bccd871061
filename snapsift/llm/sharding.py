"""Shard rows using Maglev consistent hashing (Eisenbud et al., "Maglev", NSDI 2016).

Each shard has its own preference order over the slots of a prime-sized lookup table, and shards claim their next
free slot in round-robin order. This balances the shards, and adding or removing one reassigns few slots among the rest.
"""

import math
from collections.abc import Iterable, Iterator

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsift.runtime.manifests import create_manifest_df
from snapsift.runtime.storage import literal_path

TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 1 << 21


def make_shard_names(num_shards: int) -> list[str]:
    """Generate shard names that remain stable when more shards are added."""
    return [f"shard-{index:05d}" for index in range(num_shards)]


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )


def _slot_permutation(shard: str, size: int) -> Iterator[int]:
    """Return a slot permutation determined by the shard name. Any step visits every slot because ``size`` is prime."""
    offset = xxhash.xxh64_intdigest(shard.encode(), seed=0) % size
    step = xxhash.xxh64_intdigest(shard.encode(), seed=1) % (size - 1) + 1
    return ((offset + i * step) % size for i in range(size))


def build_lookup_table(shards: Iterable[str], size: int = TABLE_SIZE) -> list[str]:
    """Return the shard for each slot. Slot counts differ by at most one; name order and duplicates are ignored."""
    names = sorted(set(shards))
    if not (0 < len(names) <= size <= MAX_TABLE_SIZE and _is_prime(size)):
        raise ValueError(
            f"need shards, and a prime table size between their number and {MAX_TABLE_SIZE}"
        )
    preferences = {name: _slot_permutation(name, size) for name in names}
    shard_by_slot: dict[int, str] = {}
    for i in range(size):
        name = names[i % len(names)]
        shard_by_slot[
            next(slot for slot in preferences[name] if slot not in shard_by_slot)
        ] = name
    return [shard_by_slot[slot] for slot in range(size)]


def assign_shards(
    df: DataFrame, shards: Iterable[str], key: str = "doc_id", size: int = TABLE_SIZE
) -> DataFrame:
    """Add or replace the ``slot`` and ``shard`` columns, using a broadcast join to avoid a shuffle.

    The lookup table has ``size`` entries regardless of data volume. Allow about 100 per shard, and keep ``size`` fixed
    when the shards change. Rows with the same key go to the same shard, as do all rows with a null key. Duplicate
    rows are preserved, and empty input produces empty output.
    """
    lookup = create_manifest_df(
        df.sparkSession,
        enumerate(build_lookup_table(shards, size)),
        "slot bigint, shard string",
    )
    with_slot = df.withColumn(
        "slot", F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(size))
    ).drop("shard")
    return with_slot.join(
        F.broadcast(lookup), with_slot["slot"] == lookup["slot"]
    ).drop(lookup["slot"])


def write_shards(
    df: DataFrame,
    path: str,
    shards: Iterable[str],
    key: str = "doc_id",
    size: int = TABLE_SIZE,
) -> DataFrame:
    """Write the result of ``assign_shards`` to ``{path}/shard={name}/`` and read it back as a DataFrame.

    The path must not already exist. A large shard, such as one with a hot key, is written by multiple tasks.
    """
    sharded = assign_shards(df, shards, key, size)
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return df.sparkSession.read.schema(sharded.schema).parquet(literal_path(path))
