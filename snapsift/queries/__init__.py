"""Predefined queries that run each of the library's jobs on the Parquet tables of one backup site.

Each query takes a SparkSession and the table directory, and returns a DataFrame. Any output is written
under ``spark.checkpoint.dir``. Queries expressible in plain SQL have a reference file of the same name in ``sql/``.
"""

from collections.abc import Callable
from importlib import import_module, resources
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    "publishing",
    "comparisons",
    "typed",
    "old_dumps",
    "receivers",
    "audits",
    "estimates",
    "streams",
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    modules = (import_module(f"{__name__}.{name}") for name in _MODULES)
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL that defines the named query's expected result. It is not designed to scale."""
    return (resources.files(__name__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def list_queries_with_sql() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in (resources.files(__name__) / "sql").iterdir()
    )
