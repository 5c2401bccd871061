"""Test helpers for the corpus operators. All generated text is synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapsift.llm.tables import SCHEMAS
from snapsift.runtime.manifests import create_manifest_df
from tests.support import to_multiset

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "x",
    "Größe ΟΔΟΣ 漢字 🙂 é",
    "﻿marked",
    "a\x00b",
    "a" * 5000,
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_manifest_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add placeholder columns whose names collide with those an operator uses."""
    return df.withColumns({name: F.lit("theirs") for name in column_names})


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def generate_random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("bdfgklmnprstaeiou", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random substitutions, insertions or deletions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        num_removed, num_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[position : position + num_removed] = generate_random_words(rng, num_added)
    return words


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_nodes(df: DataFrame) -> None:
    assert not any(
        node in get_executed_plan(df)
        for node in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
    expected = connection.sql(query)
    assert result_df.columns == list(expected.columns)
    assert to_multiset(result_df) == to_multiset(expected.fetchall())
