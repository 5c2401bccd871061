"""Tests that checksums identify snapshot content and can be reproduced independently at another site."""

import hashlib

import xxhash

from snapsift.queries import audits
from tests.support import to_multiset, fetch_sql_rows


def reference_checksum(lines):
    fingerprints = [hashlib.sha256(line.encode()).hexdigest() for line in lines]
    hashes_by_half = [
        [
            xxhash.xxh64_intdigest(fp[start : start + 32].encode(), 42)
            for fp in fingerprints
        ]
        for start in (0, 32)
    ]
    sums = [
        sum(value >> shift & 0xFFFFF for value in hashes)
        for hashes in hashes_by_half
        if hashes
        for shift in (0, 20, 40)
    ]
    return hashlib.sha256(":".join(map(str, [len(lines), *sums])).encode()).hexdigest()


def test_checksums_match_reference_and_differ_by_content(spark, tables):
    contents = fetch_sql_rows(tables, audits.SNAPSHOT_CONTENTS_SQL)
    expected = [(*row[:4], reference_checksum(row[4]), *row[5:]) for row in contents]
    assert to_multiset(audits.snapshot_checksums(spark, tables)) == to_multiset(
        expected
    )
    assert len({row[4] for row in expected}) == len({tuple(row[4]) for row in contents})
