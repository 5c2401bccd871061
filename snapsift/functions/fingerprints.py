"""Fingerprints of lines, typed rows and whole snapshots. All are based on SHA-256, so any site can reproduce them."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to this size a line is cheaper to shuffle than its digest, which does not compress.
_SHORT_LINE_BYTES = 64

# JSON options that keep distinct values distinct when serialized, in any session time zone.
_LOSSLESS_JSON = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_LANES = 3
_LANE_BITS = 20


def fingerprint(line: Column | str) -> Column:
    """Return the SHA-256 of a line's UTF-8 bytes as lowercase hex."""
    return F.sha2(line, 256)


def digest(line: Column | str) -> Column:
    """Return the fingerprint as 32 raw bytes, the format used for storage and shuffles."""
    return F.unhex(fingerprint(line))


def digest_to_hex(raw_digest: Column | str) -> Column:
    """Convert a binary digest to a hex fingerprint."""
    return F.lower(F.hex(raw_digest))


def is_short(line: Column | str) -> Column:
    """Check if a line is cheaper to shuffle than its digest. Never returns null."""
    return (F.octet_length(line) <= _SHORT_LINE_BYTES).eqNullSafe(True)


def line_shuffle_key(line: Column) -> Column:
    """Build a key of at most 64 bytes that uniquely identifies a line, for shuffles that do not need the text.

    Short lines are used as is. Longer lines use their digest prefixed with a newline, which no line can contain.
    """
    hashed = F.concat(F.lit(b"\n"), digest(line))
    return F.when(
        F.octet_length(line) <= _SHORT_LINE_BYTES, line.cast("binary")
    ).otherwise(hashed)


def row_fingerprint(columns: Sequence[str]) -> Column:
    """Fingerprint typed columns, distinguishing nulls from empty values and preserving column boundaries."""
    return fingerprint(F.to_json(F.struct(*columns), _LOSSLESS_JSON))


def lane_sums(hashes: Column) -> list[Column]:
    """Return order-independent aggregates that summarize a multiset of 60-bit hashes.

    Sums are combined map-side, so no input rows are shuffled, and duplicates do not cancel out as they would
    with XOR. Each sum covers only 20 bits of a hash, so trillions of rows can be added without overflow.
    """
    lanes = (
        F.shiftrightunsigned(hashes, n * _LANE_BITS).bitwiseAND((1 << _LANE_BITS) - 1)
        for n in range(_LANES)
    )
    return [F.sum(lane) for lane in lanes]


def content_checksum(fingerprints: Column) -> Column:
    """Aggregate fingerprints into a checksum that is order-independent but sensitive to duplicate counts.

    Each half of a fingerprint is hashed to an integer, which is much faster in Spark than parsing hex.
    """
    hashes = (
        F.when(fingerprints.isNotNull(), F.xxhash64(fingerprints.substr(start, 32)))
        for start in (1, 33)
    )
    sums = (lane_sum for half_hash in hashes for lane_sum in lane_sums(half_hash))
    return fingerprint(F.concat_ws(":", F.count(fingerprints), *sums))
