"""Find similar snapshots without an all-pairs comparison.

Similarity is the Jaccard index of two snapshots' distinct lines. It is estimated from a signature: the line
hashes below a cutoff chosen to retain about ``SIGNATURE_SIZE`` of them.
Smaller snapshots are not sampled, so similarities between them are exact.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapsift.keys import SNAPSHOT
from snapsift.operators.skew import join_lookup
from snapsift.runtime.scratch import materialize

# Gives a standard error of at most 0.016.
SIGNATURE_SIZE = 1024

# Candidate generation uses the smallest hashes of each signature. The slack is five standard errors at that size.
PROBE_SIZE = 160
PROBE_SLACK = 0.2

_BASE_SNAPSHOT_KEYS = ("base_date", "base_schema", "base_table")
_HASH_SPACE = 1 << 62


def signatures(lines: DataFrame) -> DataFrame:
    """Compute each snapshot's hash cutoff (``cut``) and the sorted, distinct line ``hashes`` below it."""
    line_hashes = lines.select(
        *SNAPSHOT, F.shiftrightunsigned(F.xxhash64("line"), 2).alias("hash")
    )
    fraction = F.least(SIGNATURE_SIZE / F.approx_count_distinct("hash"), F.lit(1.0))
    cutoffs = materialize(
        line_hashes.groupBy(*SNAPSHOT).agg(
            (fraction * _HASH_SPACE).cast("bigint").alias("cut")
        ),
        "cuts",
    )
    return (
        join_lookup(line_hashes, cutoffs, SNAPSHOT)
        .where(F.col("hash") < F.col("cut"))
        .groupBy(*SNAPSHOT, "cut")
        .agg(F.sort_array(F.collect_set("hash")).alias("hashes"))
    )


def find_similar_pairs(lines: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Pair each snapshot with all earlier snapshots, from any table, with ``similarity`` of at least ``threshold``."""
    snapshot_signatures = materialize(signatures(lines), "signatures")
    base_signatures = snapshot_signatures.toDF(
        *_BASE_SNAPSHOT_KEYS, "base_cut", "base_hashes"
    )

    def count_below_min_cutoff(hashes_column: str) -> Column:
        return F.size(
            F.filter(hashes_column, lambda value: value < F.least("cut", "base_cut"))
        )

    intersection_size = F.size(F.array_intersect("hashes", "base_hashes"))
    union_size = (
        count_below_min_cutoff("hashes")
        + count_below_min_cutoff("base_hashes")
        - intersection_size
    )
    return (
        find_candidate_pairs(snapshot_signatures, threshold - PROBE_SLACK)
        .join(snapshot_signatures, list(SNAPSHOT))
        .join(base_signatures, list(_BASE_SNAPSHOT_KEYS))
        .select(
            *SNAPSHOT,
            *_BASE_SNAPSHOT_KEYS,
            F.try_divide(intersection_size, union_size).alias("similarity")
        )
        .where(F.col("similarity") >= threshold)
    )


def find_candidate_pairs(
    snapshot_signatures: DataFrame, min_shared: float
) -> DataFrame:
    """Use prefix filtering to find snapshot pairs that may share a ``min_shared`` fraction of their probe hashes.

    With hashes sorted by ascending frequency, two sets with that overlap must share a hash outside the most
    frequent such fraction of either set. Lines common to all tables, such as the empty line, thus yield no pairs.
    Hashes found in exactly the same snapshots are deduplicated, so a stable table's backups are paired only once.
    """
    probe = F.slice("hashes", 1, PROBE_SIZE)
    prefix_length = F.size(probe) - F.ceil(F.size(probe) * min_shared) + 1
    probe_hashes = snapshot_signatures.select(
        *SNAPSHOT, prefix_length.alias("n_needed"), probe.alias("probe")
    ).select(*SNAPSHOT, "n_needed", F.explode("probe").alias("hash"))
    hash_frequencies = probe_hashes.groupBy("hash").agg(
        F.count("*").alias("n_holders"),
        F.bit_xor(F.xxhash64(*SNAPSHOT)).alias("holder_set"),
    )
    frequency_window = Window.partitionBy(*SNAPSHOT).orderBy(
        "n_holders", "holder_set", "hash"
    )
    prefix_keys = (
        join_lookup(probe_hashes, hash_frequencies, ["hash"])
        .withColumn("place", F.row_number().over(frequency_window))
        .where((F.col("place") <= F.col("n_needed")) & (F.col("n_holders") > 1))
        .select("holder_set", *SNAPSHOT)
        .distinct()
    )
    return (
        join_lookup(
            prefix_keys,
            prefix_keys.toDF("holder_set", *_BASE_SNAPSHOT_KEYS),
            ["holder_set"],
        )
        .where(F.col("base_date") < F.col("snap_date"))
        .select(*SNAPSHOT, *_BASE_SNAPSHOT_KEYS)
        .distinct()
    )
