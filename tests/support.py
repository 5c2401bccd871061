"""Helpers for building inputs and comparing results."""

import gzip
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snapsift.keys import SNAPSHOT_SCHEMA, Snapshot
from snapsift.layout import HEADER_FILE, MARKER_FILE, Area
from snapsift.runtime.manifests import create_manifest_df
from snapsift.sources.backups import BackupTable
from snapsift.sources.tables import SCHEMAS


def march(day: int) -> date:
    """Return the given day of March 2024. Out-of-range days roll over, so 0 is 29 February."""
    return date(2024, 3, 1) + timedelta(days=day - 1)


def snap(day: int, table: str = "t") -> Snapshot:
    return Snapshot(march(day), "s", table)


def create_lines_df(spark: SparkSession, lines: Iterable[str]) -> DataFrame:
    return create_manifest_df(spark, [(line,) for line in lines], "line string")


def create_history_df(
    spark: SparkSession, history: Mapping[Snapshot, Iterable[str]]
) -> DataFrame:
    rows = [(*snapshot, line) for snapshot, lines in history.items() for line in lines]
    return create_manifest_df(spark, rows, f"{SNAPSHOT_SCHEMA}, line string")


def create_headers_df(
    spark: SparkSession, headers: Mapping[Snapshot, str]
) -> DataFrame:
    rows = [(*snapshot, header) for snapshot, header in headers.items()]
    return create_manifest_df(spark, rows, SCHEMAS["snapshot_headers"])


def create_backup_table(
    spark: SparkSession,
    history: Mapping[Snapshot, Iterable[str]],
    headers: Mapping[Snapshot, str] | None = None,
) -> BackupTable:
    return BackupTable.of(
        create_history_df(spark, history), create_headers_df(spark, headers or {})
    )


def write_parquet(path: Path, rows: Iterable[tuple], schema: str) -> None:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    """Write every source table as Parquet. Tables not given in `rows` are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", rows.get(name, []), schema)
    return str(folder)


def run_sql(folder: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the source tables in `folder` and return the column names and rows."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
    result = connection.sql(statement)
    return list(result.columns), result.fetchall()


def fetch_sql_rows(folder: str, statement: str) -> list[tuple]:
    return run_sql(folder, statement)[1]


def hashable(value: object) -> object:
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(hashable, value)) if isinstance(value, list | tuple) else value


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(
        map(hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_matches_sql(result_df: DataFrame, folder: str, statement: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the SQL result, ignoring row order.

    Floats are compared with a tolerance because summation order can differ.
    """
    columns, expected = run_sql(folder, statement)
    assert result_df.columns == columns
    float_mask = [dtype == "double" for _, dtype in result_df.dtypes]
    if not any(float_mask):
        assert to_multiset(result_df) == to_multiset(expected)
        return

    def get_non_float_key(row: tuple) -> str:
        return repr(
            [
                value
                for value, is_float in zip(row, float_mask, strict=True)
                if not is_float
            ]
        )

    for actual_row, expected_row in zip(
        sorted(result_df.collect(), key=get_non_float_key),
        sorted(expected, key=get_non_float_key),
        strict=True,
    ):
        assert get_non_float_key(actual_row) == get_non_float_key(expected_row)
        for a, b in zip(actual_row, expected_row, strict=True):
            assert a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


def write_backup_file(
    area: Area, snapshot: Snapshot, lines: Iterable[str], file_name: str = "part-0.txt"
) -> Path:
    """Write one data file to the snapshot folder without using Spark."""
    file = Path(area.file(snapshot, file_name))
    file.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    file.write_bytes(gzip.compress(content) if file_name.endswith(".gz") else content)
    return file


def write_header_file(area: Area, snapshot: Snapshot, header: str) -> None:
    write_backup_file(area, snapshot, [header], HEADER_FILE)


def write_backup_with_marker(
    area: Area, snapshot: Snapshot, lines: Iterable[str], *marker_lines: str
) -> None:
    """Write one gzip data file and a marker file containing `marker_lines` to the snapshot folder."""
    write_backup_file(area, snapshot, lines, "part-0.gz")
    write_backup_file(area, snapshot, marker_lines, MARKER_FILE)


def read_published_lines(area: Area, snapshot: Snapshot) -> list[str]:
    """Return the sorted lines of the snapshot's data files without using Spark. All data files must be gzipped."""
    files = [
        file
        for file in Path(area.folder(snapshot)).iterdir()
        if not file.name.startswith(("_", "."))
    ]
    return sorted(
        line.decode()
        for file in files
        for line in gzip.decompress(file.read_bytes()).splitlines()
    )


def read_sidecar(area: Area, snapshot: Snapshot, file_name: str) -> str | None:
    file = Path(area.file(snapshot, file_name))
    return file.read_text() if file.exists() else None


def file_states(root: str | Path) -> dict[Path, tuple[int, int]]:
    """Return the inode and modification time of every file under `root`, so tests can detect writes."""
    files = (file for file in Path(root).rglob("*") if file.is_file())
    return {file: (file.stat().st_ino, file.stat().st_mtime_ns) for file in files}


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
