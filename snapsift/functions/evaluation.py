"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def project_once(**columns: Column) -> Column:
    """Project the named columns in a ``select``, evaluating each once per row.

    Predicate pushdown inlines a regular column's expression into every downstream filter on it. Generator output
    is not inlined, so the columns are wrapped in a generator that yields exactly one row.
    """
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it for each element of an array."""
    return F.transform(F.array(value), lambda x: func(x))[0]
