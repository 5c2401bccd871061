"""Check raw backup file decoding against a pure-Python reference that decodes each file in one pass."""

import gzip
import re
import zlib
from collections import Counter, defaultdict
from datetime import date

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from snapsift.keys import Snapshot
from snapsift.layout import HEADER_FILE
from snapsift.plans.raw_publish import publish_raw_files
from snapsift.queries.publishing import raw_files_delta_publish, snapshot_file_scan
from snapsift.sources import file_decoding
from snapsift.sources.folders import list_folders
from snapsift.sources.tables import load_table
from tests.awkward_site import BOM
from tests.support import to_multiset, march, fetch_sql_rows


def reference_decode_file(name: str, content: bytes) -> list[str] | None:
    try:
        text = (gzip.decompress(content) if name.endswith(".gz") else content).decode()
    except (OSError, EOFError, zlib.error, UnicodeDecodeError):
        return None
    *terminated_lines, remainder = re.split("\r\n|\r|\n", text.removeprefix(BOM))
    return terminated_lines + [remainder] if remainder else terminated_lines


def reference_decode_site(tables_dir: str) -> dict[tuple, list[str] | None]:
    """Map each file with a valid path to its lines: an empty list for sidecars, None for corrupt files."""
    lines_by_file = {}
    for path, content in fetch_sql_rows(tables_dir, "FROM backup_files"):
        try:
            day, schema_name, table_name, name = re.fullmatch(
                r"([0-9]{8})/([^/]+)/([^/]+)/([^/]+)", path
            ).groups()
            key = (date.fromisoformat(day), schema_name, table_name, name)
        except (AttributeError, ValueError):
            continue
        lines_by_file[key] = (
            [] if name[0] in "_." else reference_decode_file(name, content)
        )
    return lines_by_file


def test_scan_returns_lines_from_all_valid_data_files(spark, tables):
    expected = [
        (*file_key, line)
        for file_key, lines in reference_decode_site(tables).items()
        for line in lines or []
    ]
    assert to_multiset(snapshot_file_scan(spark, tables)) == to_multiset(expected)


def test_publish_job_reports_every_table(spark, tables):
    snapshots_by_table = defaultdict(dict)
    corrupt_counts = Counter()
    for (day, *table, _), lines in reference_decode_site(tables).items():
        if day in (march(4), march(5)):
            snapshots_by_table[tuple(table)].setdefault(day, []).extend(lines or [])
            corrupt_counts[tuple(table)] += lines is None

    def build_expected_row(table, lines_by_day):
        for is_missing, status in (
            (march(5) not in lines_by_day, "missing_curr"),
            (march(4) not in lines_by_day, "missing_prev"),
        ):
            if is_missing:
                return *table, status, corrupt_counts[table], None, None
        if corrupt_counts[table]:
            return *table, "damaged", corrupt_counts[table], None, None
        new_lines = set(lines_by_day[march(5)]) - set(lines_by_day[march(4)])
        return (
            *table,
            "published",
            0,
            sum(line in new_lines for line in lines_by_day[march(5)]),
            len(new_lines),
        )

    assert to_multiset(raw_files_delta_publish(spark, tables)) == to_multiset(
        build_expected_row(*entry) for entry in snapshots_by_table.items()
    )


def test_rejected_tables_are_not_published_and_corrupt_files_are_reported(
    spark, awkward_tables, layout, tmp_path
):
    files_df = load_table(spark, awkward_tables, "backup_files")
    publish_raw_files(files_df, march(4), march(5), layout, f"{tmp_path}/damaged")

    valid_snapshot = Snapshot(march(5), "a b", "sound")
    assert list_folders(spark, layout.deltas) == [
        valid_snapshot,
        Snapshot(march(5), "s", "bare"),
    ]
    with open(layout.deltas.file(valid_snapshot, HEADER_FILE), "rb") as header:
        assert header.read() == b"id|value\r\n"
    assert dict(
        spark.read.parquet(f"{tmp_path}/damaged")
        .select("file_name", "damage")
        .collect()
    ) == {
        **dict.fromkeys(["cut.gz", "false.gz", "garbage.gz"], "broken_gzip"),
        **dict.fromkeys(["latin1.txt", "half_mark.txt", "surrogate.gz"], "not_utf8"),
    }


BYTE_FRAGMENTS = [
    b"a",
    b"\n",
    b"\r",
    b"\r\n",
    BOM.encode(),
    "\N{EURO SIGN}".encode(),
    b"\xff",
]


@given(
    st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=14).map(b"".join),
    st.sampled_from(["f.txt", "f.gz"]),
)
def test_decoding_is_independent_of_block_boundaries(content, name):
    file_bytes = gzip.compress(content) if name.endswith(".gz") else content
    input_batch = pa.record_batch({"file_path": [name], "file_bytes": [file_bytes]})
    batches = file_decoding.decode_batches(
        [input_batch], block_characters=2, held_characters=5
    )
    rows = [row for batch in batches for row in batch.to_pylist()]

    expected = reference_decode_file(name, file_bytes)
    if expected is None:
        assert [(row["block"], row["damage"]) for row in rows] == [(None, "not_utf8")]
    else:
        assert [line for row in rows for line in row["block"].split("\n")] == expected
