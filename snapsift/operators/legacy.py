"""Parse legacy ``line^hash`` dumps, compare them by hash, and detect errors in that comparison."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapsift.functions.evaluation import project_once
from snapsift.functions.fingerprints import digest, line_shuffle_key
from snapsift.functions.framing import extract_hash, extract_line
from snapsift.keys import SNAPSHOT
from snapsift.operators.compare import compare, compare_days, count_copies, is_new
from snapsift.operators.delta import get_delta_counts
from snapsift.operators.skew import join_lookup
from snapsift.runtime.manifests import collect_dates


def parse_dumps(dumps: DataFrame) -> DataFrame:
    """Split each ``framed`` row into ``line`` and ``old_hash``. The hash is null for invalid rows."""
    framed = F.col("framed")
    return dumps.select(
        *SNAPSHOT,
        project_once(line=extract_line(framed), old_hash=extract_hash(framed))
    )


def get_valid_rows(dumps: DataFrame) -> DataFrame:
    return parse_dumps(dumps).where(F.col("old_hash").isNotNull())


def get_invalid_rows(dumps: DataFrame) -> DataFrame:
    return dumps.where(extract_hash(F.col("framed")).isNull())


def new_hashes(dumps: DataFrame) -> DataFrame:
    """Return each dump's distinct ``old_hash`` values absent the previous day, plus a null if both days have rows.

    The null is a sentinel that identifies comparable dumps without a second scan.
    """
    hash_with_sentinel = F.explode(F.array("old_hash", F.lit(None))).alias("old_hash")
    comparison = compare_days(parse_dumps(dumps).select(hash_with_sentinel, *SNAPSHOT))
    on_both_days = (F.col("prev_copies") > 0) & (F.col("curr_copies") > 0)
    should_include = F.when(F.col("old_hash").isNull(), on_both_days).otherwise(
        is_new()
    )
    return comparison.where(should_include).select(*SNAPSHOT, "old_hash")


def lookup_lines_by_hash(dumps: DataFrame, hashes: DataFrame) -> DataFrame:
    """Return each ``line`` whose hash is in ``hashes`` for the same dump, with its match count as ``copies``."""
    matched_rows = join_lookup(
        get_valid_rows(dumps), hashes, ["old_hash", *SNAPSHOT], "left_semi"
    )
    return count_copies(matched_rows.drop("old_hash"))


def fingerprint_sets(dumps: DataFrame) -> DataFrame:
    """Return the ``digest`` and ``copies`` of each distinct valid line per dump, ignoring legacy hashes."""
    return count_copies(
        get_valid_rows(dumps).select(*SNAPSHOT, digest("line").alias("digest"))
    )


def find_hash_errors(dumps: DataFrame) -> DataFrame:
    """Find ``(line, old_hash)`` pairs for which hash comparison and line comparison disagree.

    ``error_kind`` is 'lost' if the previous day has the hash but not the line (a hash collision) and 'spurious'
    if it has the line but not the hash (the hash function changed). A pair present on both days cannot
    be either, so only new pairs are looked up.
    """
    valid_rows = get_valid_rows(dumps)
    line_key = line_shuffle_key(F.col("line")).alias("identity")
    new_pairs = get_delta_counts(compare_days(valid_rows)).select("*", line_key)
    prev_rows = valid_rows.withColumn("snap_date", F.date_add("snap_date", 1)).select(
        "*", line_key
    )
    for join_key, flag_column in (
        ("old_hash", "hash_known"),
        ("identity", "line_known"),
    ):
        prev_keys = (
            prev_rows.select(join_key, *SNAPSHOT)
            .distinct()
            .withColumn(flag_column, F.lit(True))
        )
        new_pairs = join_lookup(new_pairs, prev_keys, [join_key, *SNAPSHOT], "left")
    error_kind = F.when(F.col("hash_known"), "lost").otherwise("spurious")
    return new_pairs.where(
        F.col("hash_known").isNull() != F.col("line_known").isNull()
    ).select(*SNAPSHOT, "line", "old_hash", error_kind.alias("error_kind"), "copies")


def audit_dumps(dumps: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile dumps against backups, including duplicate counts, for every date that has a dump.

    ``n_missing`` counts rows only in the backup, ``n_extra`` rows only in the dump and ``n_invalid``
    unparseable rows. ``verdict`` is 'no_dump', 'stale' (extra lines), 'incomplete' or 'ok'.
    """
    line_key = line_shuffle_key(F.col("line"))
    backup_rows = lines.where(F.col("snap_date").isin(collect_dates(dumps))).select(
        line_key.alias("identity"), *SNAPSHOT
    )
    dump_rows = parse_dumps(dumps).select(
        F.when(F.col("old_hash").isNotNull(), line_key).alias("identity"), *SNAPSHOT
    )
    is_valid = F.col("identity").isNotNull()
    count_diff = F.when(
        is_valid, F.col("curr_copies") - F.col("prev_copies")
    ).otherwise(0)
    totals = (
        compare(backup_rows, dump_rows)
        .groupBy(*SNAPSHOT)
        .agg(
            F.sum("curr_copies").alias("n_dumped"),
            F.sum(F.when(is_valid, 0).otherwise(F.col("curr_copies"))).alias(
                "n_invalid"
            ),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("n_missing"),
            F.sum(F.greatest(count_diff, F.lit(0))).alias("n_extra"),
        )
    )
    verdict = (
        F.when(F.col("n_dumped") == 0, "no_dump")
        .when(F.col("n_extra") > 0, "stale")
        .when(F.col("n_missing") + F.col("n_invalid") > 0, "incomplete")
        .otherwise("ok")
    )
    return totals.select(
        *SNAPSHOT, "n_invalid", "n_missing", "n_extra", verdict.alias("verdict")
    )
