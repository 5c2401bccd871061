"""A small dataset in which nearly every row is an edge case. All data, including the corruption, is synthetic.

Values are sampled from small pools so that duplicates, reappearing rows, collisions and ties are frequent.
"""

import gzip
import random
from datetime import datetime, time, timedelta
from decimal import Decimal
from itertools import product

from tests.support import march

BOM = "\N{BYTE ORDER MARK}"
EDGE_CASE_LINES = [
    "",
    " ",
    "|",
    "|no key",
    "NULL",
    "has^caret,2",
    "two^5^x",
    '"unbalanced start,5',
    "back\\slash",
    "tab\there",
    "nul\0byte",
    "trail  ",
    "1|a|b|c|d|e",
    "01|a|x",
    "caf\N{LATIN SMALL LETTER E WITH ACUTE}|1|x",
    "cafe\N{COMBINING ACUTE ACCENT}|1|x",
    "5|\N{GRINNING FACE}|x",
    "5|\N{FULLWIDTH TILDE}|x",
    "6|7\N{LINE SEPARATOR}|next\N{NEXT LINE}",
    f"{BOM}marked|1|x",
    f"{BOM}{BOM}twice",
]
TABLES = [
    ("core", "accounts"),
    ("billing", "a b+c"),
    ("billing", "x*{y}[z]?"),
    ("p=1", "100%2F"),
    ("_hidden", "007"),
    ("s", "gr\N{LATIN SMALL LETTER U WITH DIAERESIS}n:#"),
    ("s", "accounts"),
]
HEADERS = [
    "id|account_id|updated_at",
    "id|updated_at|account_id",
    "id|account_id|note",
    "id|note",
    "id",
    "k|v",
]
FIELDS = [
    "",
    "1",
    "2",
    "7",
    "-3",
    "1.5",
    "t",
    "2024-02-30",
    "2024-03-01",
    "2024-03-10 02:30:00",
]
DAYS = [march(day) for day in (-9, -8, -7, -5, 0, 1, 2, 3, 4, 5, 6)]

# This local time falls in the daylight saving gap of the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)


def tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    lines, headers = _generate_history(rng)
    return {
        "snapshot_lines": lines,
        "snapshot_headers": headers,
        "received_lines": _generate_received(random.Random(seed)),
        "backup_prev": _generate_ledger(rng, ["old|header"]),
        "backup_curr": _generate_ledger(rng, ["first|header", "", "first|header"]),
        "backup_files": _files(),
        "hashed_dumps": _generate_dumps(rng, lines),
        "mirror_rows": [
            (*rng.choice([*TABLES[1:], ("only", "here")]), _line(rng), None)
            for _ in range(160)
        ],
        "ticket_snapshots": _generate_tickets(rng),
        "store_events": _events(rng),
        "batch_tables": [
            (label,)
            for label in [
                *map(".".join, TABLES * 2),
                "",
                ".",
                "s.",
                "a.b.c",
                "s/x.y",
                "s.*",
            ]
        ],
        "run_requests": _generate_requests(rng),
    }


def _line(rng: random.Random) -> str:
    if rng.random() < 0.25:
        return rng.choice(EDGE_CASE_LINES)
    return "|".join(
        [str(rng.randrange(12)), *rng.choices(FIELDS, k=rng.choice([1, 2, 2, 2]))]
    )


def _generate_history(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    lines = []
    headers = []
    shared_lines = [_line(rng) for _ in range(4)]
    for table in TABLES:
        content, header = [_line(rng) for _ in range(14)], HEADERS[0]
        for day_index, day in enumerate(DAYS):
            retained_lines = [
                line
                for line in content
                if rng.random() < 0.7 and not line.endswith("|rekeyed|x")
            ]
            content = [
                *retained_lines,
                *retained_lines[:2],
                _line(rng),
                _line(rng),
                rng.choice(shared_lines),
                f"r{day_index % 3}|rekeyed|x",
            ]
            header = header if rng.random() < 0.7 else rng.choice(HEADERS)
            state = rng.choices(
                ["whole", "no header", "no lines", "missing"], [12, 1, 1, 2]
            )[0]
            if state in ("whole", "no lines"):
                headers.append((day, *table, header))
            if state in ("whole", "no header"):
                delays = {
                    file_name: timedelta(hours=rng.choice([1, 1, 1, 24, 30, 48, 70]))
                    for file_name in "ab"
                }
                for line in content:
                    file_name = rng.choice("ab")
                    lines.append(
                        (
                            day,
                            *table,
                            file_name,
                            datetime.combine(day, time()) + delays[file_name],
                            line,
                        )
                    )
    return lines, headers


def _generate_ledger(rng: random.Random, header_lines: list[str]) -> list[tuple]:
    value_pools = [
        ["1", "2", "007", "9" * 18, "9" * 19, "", "\N{ARABIC-INDIC DIGIT ONE}"],
        ["5", "", "+5"],
        ["1.50", "-0.00", "", "1.5", "12345678901.00", "1.50\N{LINE SEPARATOR}"],
        ["EUR", ""],
        ["open"],
        ["2024-02-29", "", "2023-02-29", "2024-3-01", "1500-01-01"],
        [" memo ", ""],
    ]
    records = [
        "|".join(rng.choice(pool[: rng.choice([1, 2, 9])]) for pool in value_pools)
        for _ in range(70)
    ]
    file_names = ["a.txt", "b.txt.gz", "a.txt", "b.txt.gz", "c", ".log", "_a=b"]
    rows = [
        (rng.choice(file_names), line)
        for line in records + rng.choices(EDGE_CASE_LINES, k=25)
    ]
    return rows + [("_HEADER_000", line) for line in header_lines]


def _files() -> list[tuple]:
    compressed = gzip.compress(b"a\nb\n")
    valid_files = {
        "ends.txt": b"lf\ncrlf\r\ncr\r\rlast",
        "marks.txt": f"{BOM}{BOM}x\n{BOM}y\nsame\N{LINE SEPARATOR}line\x0b\x0c\x1c\n".encode(),
        "only_mark.txt": BOM.encode(),
        "blank.txt": b"\n",
        "zero.txt": b"",
        "zero.gz": b"",
        "nothing.gz": gzip.compress(b""),
        "members.gz": compressed + gzip.compress(b"c"),
        "_HEADER_000": b"id|value\r\n",
    }
    corrupt_files = {
        "cut.gz": compressed[:-3],
        "false.gz": b"plain\n",
        "garbage.gz": compressed + b"tail",
        "latin1.txt": b"fine\n\xe9\n",
        "half_mark.txt": b"\xef\xbb",
        "surrogate.gz": gzip.compress(b"\xed\xa0\x80"),
    }
    files = {
        f"20240305/a b/sound/{name}": content for name, content in valid_files.items()
    }
    files |= {
        f"20240304/s/damaged/{name}": content for name, content in corrupt_files.items()
    }
    invalid_paths = [
        "20240230/s/t/f",
        "2024035/s/t/f",
        "20240305/s/t/x/f",
        "20240305//t/f",
        "20240305/s/t/",
        "f",
    ]
    other_data_paths = [
        "20240304/a b/sound/f",
        "20240305/s/damaged/f",
        "20240304/s/gone/f",
        "20240305/s/new/f",
    ]
    sidecar_paths = [
        "20240304/s/bare/_SUCCESS",
        "20240305/s/bare/.crc",
        "20240301/s/old/f",
    ]
    return [
        *files.items(),
        *(
            (path, b"a\nlf\n")
            for path in invalid_paths + other_data_paths + sidecar_paths
        ),
    ]


def _generate_dumps(rng: random.Random, lines: list[tuple]) -> list[tuple]:
    invalid_suffixes = [
        "",
        "^",
        "^+1",
        "^ 1",
        "^1.0",
        "^-",
        f"^{2**63}",
        "^1\N{LINE SEPARATOR}",
    ]
    edge_case_suffixes = ["^-0", "^000000000000000000000003", f"^{-(2**63)}", "^5"]
    rows = []
    for day, schema_name, table_name, _, _, line in lines:
        if day >= march(2) and rng.random() < 0.9:
            suffix = rng.choices(
                [f"^{sum(line.encode()) % 40}", *invalid_suffixes, *edge_case_suffixes],
                [60, *[1] * 12],
            )[0]
            rows.append((day, schema_name, table_name, line + suffix))
    return [
        *rows,
        (march(3), "all", "invalid", "no caret"),
        (march(4), "all", "invalid", "x^1"),
    ]


def _generate_tickets(rng: random.Random) -> list[tuple]:
    texts = [None, "", "NULL", "\\N", "a|b,c\\d", "two\nlines\r"]
    value_pools = [
        texts,
        texts,
        texts,
        [None, Decimal("0.00"), Decimal("-0.05")],
        [None, [], [None], [""], ["a", "b"], ["b", "a"], ["a,b"]],
        [
            None,
            {"email": None, "town": None},
            {"email": "", "town": None},
            {"email": None, "town": "x)"},
        ],
        [
            None,
            DST_GAP_TIMESTAMP,
            DST_GAP_TIMESTAMP + timedelta(hours=1),
            DST_GAP_TIMESTAMP + timedelta(microseconds=10),
        ],
    ]
    chain_parents = {child_id: child_id - 1 for child_id in range(1, 20)}
    cycle_parents = {20: 21, 21: 22, 22: 20, 23: 22, 24: 23, 25: 25, 26: None, 27: 26}
    rows = []
    for ticket_id, parent_id in (chain_parents | cycle_parents).items():
        values = [rng.choice(pool) for pool in value_pools]
        for day in (march(1), march(3), march(4), march(5)):
            if rng.random() < 0.25:
                column_index = rng.randrange(len(value_pools))
                values[column_index] = rng.choice(value_pools[column_index])
            rows += [(ticket_id, day, parent_id, *values)] * rng.choice([1, 1, 2])
    conflicting_rows = [
        (ticket_id, march(5), 99, *[None] * len(value_pools)) for ticket_id in (17, 24)
    ]
    return rows + conflicting_rows


def _events(rng: random.Random) -> list[tuple]:
    folder_templates = [
        "inbound/{0}/{1}",
        "inbound/{0}H/{1}",
        "outbound/{0}T/{1}",
        "drop/{1}/{0}",
    ]
    invalid_templates = [
        "inbound/{0}T/{1}",
        "Inbound/{0}/{1}",
        "inbound/{0}/{1}/deep",
        "inbound/{0}//t",
    ]
    days = [
        "20240229",
        "20240301",
        "20240302",
        "20240303",
        "20240306",
        "20240307",
        "20240230",
        "2024031",
    ]
    events = []
    for event_id in range(900):
        folder = rng.choice(folder_templates * 6 + invalid_templates).format(
            rng.choice(days), rng.choice(["s/t", "s/u v", "r/t"])
        )
        file_name = rng.choice(
            ["_SUCCESS", "_SUCCESS", "_HEADER_000", "a.gz", "b\n.txt", ".crc", ""]
        )
        uri = f"{rng.choice(['s3://a', 's3://a', 'gs://a', 's3://b'])}/{folder}/{file_name}"
        event_at = rng.choice([datetime(2024, 3, 2), DST_GAP_TIMESTAMP]) + timedelta(
            seconds=900.25 * rng.randint(-4, 4)
        )
        event_type = rng.choice(["put", "put", "put", "delete"])
        events.append(
            (
                event_id,
                event_at,
                event_type,
                uri,
                rng.choice([None, 0, 5, 5]) if event_type == "put" else None,
            )
        )
    return rng.sample(events + events[:80], k=len(events) + 80)


def _generate_requests(rng: random.Random) -> list[tuple]:
    snapshot_ids = [None, "20240301", "20240302", "20240304", "20240305"] * 3 + [
        "",
        "20240230",
        "2024-03-01",
        "00010101",
    ]
    roots = ["s3://a/in/", "s3://a", "s3://a/x://y//", "/local", "s3://", ""]
    return [
        (
            request_id,
            datetime(2024, 3, rng.randint(1, 5), rng.choice([0, 23])),
            *rng.choices(roots, k=2),
            *rng.choice([*TABLES[:4], ("..", "t"), ("core", "Accounts")]),
            *rng.choices(snapshot_ids, k=2),
            rng.choice([None, "/", *roots]),
        )
        for request_id in rng.sample(range(100), k=50)
    ]


def _generate_received(rng: random.Random) -> list[tuple]:
    rows = []
    for day, table, kind in product(DAYS, TABLES, ("delta", "removed")):
        lines = rng.choices(EDGE_CASE_LINES, k=rng.choice([0, 4, 12]))
        distinct_count = str(len(set(lines)))
        marker_lines = rng.choice(
            [[distinct_count]] * 50
            + [["", distinct_count], [f"0{distinct_count}"], ["99"], []]
        )
        file_rows = (
            [("part.gz", line) for line in lines]
            + [("_SUCCESS", line) for line in marker_lines]
            + [(".log", "noise")]
        )
        rows += [(day, *table, kind, *file_row) for file_row in file_rows] * rng.choice(
            [1] * 60 + [2, 2, 0]
        )
    return rows
