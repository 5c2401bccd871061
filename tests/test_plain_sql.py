"""Check query results against their reference SQL and expected schemas."""

import pytest
from pyspark.sql.types import StructType

from snapsift.queries import get_all_queries, list_queries_with_sql, get_reference_sql
from tests.result_schemas import RESULT_SCHEMAS
from tests.support import assert_matches_sql


def get_expected_columns(name):
    return [
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(RESULT_SCHEMAS[name])
    ]


@pytest.mark.parametrize("name", list_queries_with_sql())
def test_query_matches_reference_sql(spark, tables, name):
    result = get_all_queries()[name](spark, tables)
    assert_matches_sql(result, tables, get_reference_sql(name))
    assert name not in RESULT_SCHEMAS or result.dtypes == get_expected_columns(name)


@pytest.mark.parametrize(
    "name",
    sorted(
        (RESULT_SCHEMAS.keys() & get_all_queries().keys()).difference(
            list_queries_with_sql()
        )
    ),
)
def test_query_without_sql_has_expected_schema(spark, empty_tables, name):
    assert get_all_queries()[name](spark, empty_tables).dtypes == get_expected_columns(
        name
    )
