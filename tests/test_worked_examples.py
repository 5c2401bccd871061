"""Check queries against small, hand-computed examples that are independent of the reference SQL."""

from datetime import datetime
from decimal import Decimal
from hashlib import sha256

import pytest

from snapsift.keys import Snapshot
from snapsift.queries import get_all_queries
from tests.support import to_multiset, march, snap, write_tables

ONE, TWO, THREE = snap(1), snap(2), snap(3)


def timestamp_at_hour(hour):
    return datetime(2024, 3, 9, hour)


def backups(lines_by_snapshot, headers=()):
    return {
        "snapshot_lines": [
            (*snapshot, "file", timestamp_at_hour(0), line)
            for snapshot, lines in lines_by_snapshot.items()
            for line in lines
        ],
        "snapshot_headers": [
            (*snapshot, header) for snapshot, header in dict(headers).items()
        ],
    }


def dumps(records_by_snapshot):
    return {
        "hashed_dumps": [
            (*snapshot, record)
            for snapshot, records in records_by_snapshot.items()
            for record in records
        ]
    }


def make_storage_events(*events):
    """Build the store_events input from (hour, path, size) tuples. A size of None marks a delete event."""
    rows = (
        (
            event_id,
            timestamp_at_hour(hour),
            "delete" if size is None else "put",
            f"s3://b/{path}",
            size,
        )
        for event_id, (hour, path, size) in enumerate(events)
    )
    return {"store_events": list(rows)}


def ledger(prev_lines, curr_lines):
    return {
        "backup_prev": [("f", line) for line in prev_lines],
        "backup_curr": [("f", line) for line in curr_lines],
    }


def make_ticket_row(ticket_id, day, parent_id, subject=None):
    return ticket_id, march(day), parent_id, None, subject, None, None, None, None, None


def fingerprint(line):
    return sha256(line.encode()).hexdigest()


LAYOUT_CHANGE_BACKUPS = backups(
    {
        ONE: ["1|a|x|mon", "2|b|y|mon", "odd"],
        TWO: ["1|x|a|tue|+", "2|z|b|mon|+", "2|z|b|mon|+", "odd", "odder"],
    },
    {ONE: "id|p|q|updated_at", TWO: "id|q|p|updated_at|more"},
)
ROW_CHANGE_BACKUPS = backups(
    {ONE: ["1|a", "2|b", "2|b", "3|c", "no key"], TWO: ["1|a", "1|a", "2|B", "4|é"]},
    {THREE: "id|v"},
)
STORAGE_EVENTS = make_storage_events(
    (1, "inbound/20240301/s/t/data", 10),
    (1, "inbound/20240302/s/t/data", 12),
    (1, "inbound/20240302/s/t/gone", 99),
    (2, "inbound/20240302/s/t/gone", None),
    (6, "inbound/20240302/s/t/late", 2),
    (2, "inbound/20240301H/s/t/_SUCCESS", 1),
    (2, "inbound/20240302H/s/t/_SUCCESS", 3),
    (3, "outbound/20240302T/s/t/_HEADER_000", 1),
    (4, "outbound/20240302T/s/t/_SUCCESS", 2),
    (5, "outbound/20240302T/s/t/part", 7),
    (5, "drop/s/t/20240302/part", 8),
    (5, "inbound/20240230/s/t/data", 1),
)
ACCOUNTS = {Snapshot(march(day), "core", "accounts"): ["8|"] for day in (1, 3, 4)}
LEDGER = ledger(["a", "gone"], ["a", "a", "A", "A", ""])
REAPPEARING_KEY_BACKUPS = backups(
    {snap(4): ["1|a"], snap(5): ["1|b"], snap(6): ["2|c"], snap(7): ["1|b", "1|b"]}
)
TICKETS = {
    "ticket_snapshots": [
        *(
            make_ticket_row(ticket_id, day, parent_id)
            for day in (4, 5)
            for ticket_id, parent_id in ((1, 99), (2, 1), (5, None))
        ),
        make_ticket_row(3, 4, 2),
        make_ticket_row(3, 5, 2, subject=""),
        make_ticket_row(4, 5, 4),
    ]
}

CASES = {
    "delta_counts": (LEDGER, [(3, 2)]),
    "new_fingerprints": (LEDGER, [(fingerprint("A"),), (fingerprint(""),)]),
    "delta_typed_load": (
        ledger([], ["7||-1.50|EUR|open|2024-03-01|", "8|1|1.5||||", "x|y"]),
        [
            (
                "7||-1.50|EUR|open|2024-03-01|",
                None,
                7,
                None,
                Decimal("-1.50"),
                "EUR",
                "open",
                march(1),
                None,
            ),
            ("8|1|1.5||||", "amount", *[None] * 7),
            ("x|y", "field_count", *[None] * 7),
        ],
    ),
    "delta_load_order": (
        TICKETS,
        [(1, False, 1, 0), (2, False, 1, 1), (3, True, 1, 2), (4, True, None, None)],
    ),
    "typed_snapshot_delta": (
        TICKETS,
        [
            make_ticket_row(1, 4, 99),
            make_ticket_row(2, 4, 1),
            make_ticket_row(3, 4, 2),
            make_ticket_row(5, 4, None),
            make_ticket_row(3, 5, 2, ""),
            make_ticket_row(4, 5, 4),
        ],
    ),
    "gap_catch_up_delta": (
        backups(
            {ONE: ["a"], TWO: ["b"], snap(5): ["a", "a", "b"], snap(5, "new"): ["c"]}
        ),
        [(*snap(5), march(2), "a")] * 2,
    ),
    "mirror_sync_merge": (
        backups({snap(5): ["1|a", "2|B", "2|x", "4|d", "no key"]})
        | {
            "mirror_rows": [
                ("s", *row, None)
                for row in [("t", "1|a"), ("t", "2|b"), ("t", "3|c"), ("u", "9|z")]
            ]
        },
        [
            ("s", "t", "1", "keep", "1|a"),
            ("s", "t", "2", "update", "2|x"),
            ("s", "t", "3", "delete", None),
            ("s", "t", "4", "insert", "4|d"),
            ("s", "u", "9", "keep", "9|z"),
        ],
    ),
    "line_history_archive": (
        backups(
            {ONE: ["a", "b"], THREE: ["a", "b", "b"], snap(5): ["a"]}, {snap(4): "v"}
        ),
        [
            ("s", "t", "a", march(1), march(4), 1),
            ("s", "t", "a", march(5), None, 1),
            ("s", "t", "b", march(1), march(3), 1),
            ("s", "t", "b", march(3), march(4), 2),
        ],
    ),
    "legacy_dump_scan": (
        dumps({ONE: ['"a^b^-07', "bare", "big^9223372036854775808"]}),
        [(*ONE, '"a^b', -7), (*ONE, "bare", None), (*ONE, "big", None)],
    ),
    "legacy_dump_migration": (
        dumps({ONE: ["a^1", "a^2", "b^x"]}),
        [(*ONE, fingerprint("a"), 2)],
    ),
    "weekly_delta_compaction": (
        REAPPEARING_KEY_BACKUPS,
        [
            ("s", "t", march(4), "1|b", march(5), 2, 2),
            ("s", "t", march(4), "2|c", march(6), 1, 0),
        ],
    ),
    "record_version_history": (
        REAPPEARING_KEY_BACKUPS,
        [
            ("s", "t", "1", 1, "1|a", march(4), march(5), "update"),
            ("s", "t", "1", 2, "1|b", march(5), march(6), "delete"),
            ("s", "t", "1", 3, "1|b", march(7), None, None),
            ("s", "t", "2", 1, "2|c", march(6), march(7), "delete"),
        ],
    ),
    "resent_backup_files": (
        {
            "snapshot_lines": [
                (*ONE, name, timestamp_at_hour(hour), "x")
                for name, hour in [("z", 1), ("a", 2), ("b", 3), ("b", 3)]
            ]
        },
        [(*ONE, "a", "z", 1)],
    ),
    "header_aware_delta": (
        LAYOUT_CHANGE_BACKUPS,
        [(*TWO, "2|z|b|mon|+"), (*TWO, "2|z|b|mon|+"), (*TWO, "odder")],
    ),
    "column_change_counts": (
        LAYOUT_CHANGE_BACKUPS,
        [
            ("s", "t", *row)
            for row in [
                ("id", 2, 0, 0),
                ("p", 2, 0, 0),
                ("q", 2, 1, 1),
                ("updated_at", 2, 1, 1),
            ]
        ],
    ),
    "field_change_feed": (
        LAYOUT_CHANGE_BACKUPS,
        [(*TWO, "1", "updated_at", "mon", "tue"), (*TWO, "2", "q", "y", "z")],
    ),
    "header_change_impact": (
        LAYOUT_CHANGE_BACKUPS,
        [(*TWO, march(1), "more", "", True, 5, 4)],
    ),
    "signed_line_changes": (
        ROW_CHANGE_BACKUPS,
        [
            (*TWO, "1|a", "recounted", 1, 2),
            *(
                (*TWO, line, "removed", copies, 0)
                for line, copies in {"2|b": 2, "3|c": 1, "no key": 1}.items()
            ),
            *((*TWO, line, "added", 0, 1) for line in ("2|B", "4|é")),
            *(
                (*THREE, line, "removed", copies, 0)
                for line, copies in {"1|a": 2, "2|B": 1, "4|é": 1}.items()
            ),
        ],
    ),
    "keyed_change_feed": (
        ROW_CHANGE_BACKUPS,
        [
            (*TWO, "2", "update", "2|b", "2|B"),
            (*TWO, "3", "delete", "3|c", None),
            (*TWO, "4", "insert", None, "4|é"),
            *(
                (*THREE, line[0], "delete", line, None)
                for line in ("1|a", "2|B", "4|é")
            ),
        ],
    ),
    "snapshot_churn": (
        ROW_CHANGE_BACKUPS,
        [(*TWO, 4, 5, 2, 4, 17, 9, 9 / 17), (*THREE, 0, 4, 0, 4, 0, 0, None)],
    ),
    "append_replay_drift": (
        ROW_CHANGE_BACKUPS,
        [(*ONE, 5, 5, 0, 0), (*TWO, 4, 7, 4, 1), (*THREE, 0, 7, 7, 0)],
    ),
    "most_repeated_lines": (
        ROW_CHANGE_BACKUPS,
        [(*ONE, 1, "2|b", 2, 0.4), (*TWO, 1, "1|a", 2, 0.5)],
    ),
    "snapshot_validation": (
        backups(
            {ONE: ["1|a", "1|b", "1|b"], TWO: ["1|a"], THREE: ["1"]},
            {TWO: "k|v", THREE: "k|v", snap(4): "k|v"},
        ),
        [
            (*ONE, 3, 1, None, 1, "no_header"),
            (*TWO, 1, 0, 0, 0, "size_jump"),
            (*THREE, 1, 0, 1, 0, "malformed"),
            (*snap(4), 0, 0, 0, 0, "empty"),
        ],
    ),
    "column_type_inference": (
        backups(
            {ONE: ["1|t|2024-02-29|", "-2.5|f|2024-02-30|"]}, {ONE: "n|flag|day|blank"}
        ),
        [
            ("s", "t", "n", "decimal", 2, 0, 0),
            ("s", "t", "flag", "boolean", 2, 0, 0),
            ("s", "t", "day", "text", 2, 0, 0),
            ("s", "t", "blank", "text", 2, 2, 0),
        ],
    ),
    "moved_lines": (
        backups(
            {
                ONE: ["1|a", "2|b", "bare"],
                TWO: ["2|b"],
                snap(2, "archive"): ["1|a", "1|a", "2|b", "bare"],
            }
        ),
        [(march(2), "1|a", "s", "t", "s", "archive")],
    ),
    "rekeyed_record_lineage": (
        backups(
            {
                ONE: ["1|a", "5|twin", "6|twin"],
                TWO: ["2|a", "7|twin"],
                THREE: ["3|a", "7|twin"],
            }
        ),
        [(*TWO, "2", "1", "1", 1), (*THREE, "3", "2", "1", 2)],
    ),
    "delta_orphan_references": (
        backups(
            {ONE: ["1|7"], TWO: ["1|7", "2|8", "2|8", "3|9", "4|"]} | ACCOUNTS,
            {TWO: "id|account_id"},
        ),
        [(*TWO, "8", 2, march(3)), (*TWO, "9", 1, None)],
    ),
    "delta_manifest": (
        backups(
            {
                snap(4): ["a"],
                snap(5): ["a"],
                snap(5, "new"): ["a"],
                snap(3, "old"): ["a"],
            }
        ),
        [
            ("s", "t", "ready", 0, 0),
            ("s", "new", "missing_prev", None, None),
            ("s", "old", "missing_curr", None, None),
        ],
    ),
    "changed_line_pairing": (
        {
            "backup_prev": [
                ("f", "1|a|x"),
                ("f", "2|b|x"),
                ("f", "9|b|y"),
                ("f", "5|z"),
                ("_log", "0|b|x"),
            ],
            "backup_curr": [
                ("f", "1|b|x"),
                ("f", "9|b|y"),
                ("f", "6|z"),
                ("f", "7|c|w"),
            ],
        },
        [("1|b|x", "1|a|x", 2, 2)],
    ),
    "hash_diff_errors": (
        dumps({ONE: ["a^1", "b^2", "c^x"], TWO: ["a^01", "b^3", "z^2", "z^2", "c^4"]}),
        [(*TWO, "b", 3, "spurious", 1), (*TWO, "z", 2, "lost", 2)],
    ),
    "stale_dump_audit": (
        backups({ONE: ["a", "a"], TWO: ["a"], snap(2, "u"): ["a"], THREE: ["a"]})
        | dumps({ONE: ["a^1", "a^"], TWO: ["a^1", "b^2"]}),
        [
            (*ONE, 1, 1, 0, "incomplete"),
            (*TWO, 0, 0, 1, "stale"),
            (*snap(2, "u"), 0, 1, 0, "no_dump"),
        ],
    ),
    "snapshot_catalog": (
        STORAGE_EVENTS,
        [
            ("b", "snapshot", *ONE, 1, 10, False, False),
            ("b", "snapshot", *TWO, 2, 14, False, False),
            ("b", "dump", *ONE, 0, 0, False, True),
            ("b", "dump", *TWO, 0, 0, False, True),
            ("b", "delta", *TWO, 1, 7, True, True),
            ("b", "duplicate", *TWO, 1, 8, False, False),
        ],
    ),
    "snapshot_pairs": (
        STORAGE_EVENTS,
        [
            ("s", "t", "20240301", "20240229", None, "missing_prev"),
            ("s", "t", "20240302", "20240301", "20240301", "published"),
        ],
    ),
    "publish_order_audit": (
        STORAGE_EVENTS,
        [
            ("s3://b/outbound/20240302T/s/t/", timestamp_at_hour(4), 1, "marker_early"),
            ("s3://b/drop/s/t/20240302/", None, None, "no_marker"),
        ],
    ),
    "sink_parity_audit": (STORAGE_EVENTS, [(*TWO, 3, 1, "different")]),
    "dump_retention_plan": (STORAGE_EVENTS, [(*ONE, 1, "keep"), (*TWO, 3, "rebuild")]),
    "outdated_deltas": (STORAGE_EVENTS, [(*TWO, timestamp_at_hour(4), "late_files")]),
    "table_growth_forecast": (STORAGE_EVENTS, [("s", "t", 2, 4.0, march(32), 134.0)]),
}


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_computed_result(spark, tmp_path, name):
    tables, expected = CASES[name]
    assert to_multiset(
        get_all_queries()[name](spark, write_tables(tmp_path, **tables))
    ) == to_multiset(expected)
