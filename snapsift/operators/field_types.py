"""Column type inference and typed parsing for delimited text lines."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapsift.functions.dates import is_iso_timestamp, parse_iso_date
from snapsift.functions.lines import fields
from snapsift.keys import SNAPSHOT, TABLE
from snapsift.operators.columns import header_names
from snapsift.operators.skew import join_lookup

MIN_FIT_PERCENT = 95

# Candidate types in order of precedence, mapped to the value classes they accept.
_TYPE_VALUE_CLASSES = {
    "boolean": ("boolean",),
    "integer": ("integer",),
    "decimal": ("integer", "fraction"),
    "date": ("date",),
    "timestamp": ("timestamp",),
}


def _classify_value(value: Column) -> Column:
    """Return a value's most specific class. Cheap first-byte and length checks skip most regex matching."""
    byte_length = F.octet_length(value)
    return (
        F.when(byte_length == 0, "empty")
        .when(value.isin("t", "f"), "boolean")
        .when(~value.between("-", ":"), "text")
        .when(
            value.contains("."),
            F.when(value.rlike(r"\A-?[0-9]+\.[0-9]+\z"), "fraction").otherwise("text"),
        )
        .when(value.rlike(r"\A-?[0-9]+\z"), "integer")
        .when(
            (byte_length == len("yyyy-MM-dd")) & parse_iso_date(value).isNotNull(),
            "date",
        )
        .when(is_iso_timestamp(value), "timestamp")
        .otherwise("text")
    )


def _count_value_classes(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Count values (``n``) in well-formed lines by snapshot, ``column_name`` and value class (``shape``).

    Values are pre-aggregated map-side by field position, so only counts are shuffled and joined to the headers.
    """
    counts = (
        lines.select(*SNAPSHOT, fields("line").alias("values"))
        .withColumn("width", F.size("values"))
        .select(*SNAPSHOT, "width", F.posexplode("values").alias("index", "value"))
        .groupBy(
            *SNAPSHOT, "width", "index", _classify_value(F.col("value")).alias("shape")
        )
        .agg(F.count("*").alias("n"))
    )
    with_headers = join_lookup(counts, header_names(headers), SNAPSHOT).where(
        F.col("width") == F.size("names")
    )
    return with_headers.withColumn("column_name", F.get("names", F.col("index")))


def infer_column_types(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Infer each table column's type: the first to match ``MIN_FIT_PERCENT`` of non-empty values, else 'text'.

    ``n_misfits`` counts the non-empty values that would be rejected when loading with the inferred type.
    """

    def count_in_classes(*value_classes: str) -> Column:
        return F.sum(
            F.when(F.col("shape").isin(*value_classes), F.col("n")).otherwise(0)
        )

    def build_type_result(type_name: str, n_mismatches: Column) -> Column:
        return F.struct(
            F.lit(type_name).alias("inferred_type"), n_mismatches.alias("n_misfits")
        )

    n_non_empty = F.sum("n") - count_in_classes("empty")
    candidate_types = [
        F.when(
            (n_non_empty > 0)
            & (count_in_classes(*value_classes) * 100 >= n_non_empty * MIN_FIT_PERCENT),
            build_type_result(
                type_name, n_non_empty - count_in_classes(*value_classes)
            ),
        )
        for type_name, value_classes in _TYPE_VALUE_CLASSES.items()
    ]
    selected_type = F.coalesce(
        *candidate_types, build_type_result("text", F.lit(0).cast("bigint"))
    )
    return (
        _count_value_classes(lines, headers)
        .groupBy(*TABLE, "column_name")
        .agg(
            selected_type.alias("chosen"),
            F.sum("n").alias("n_values"),
            count_in_classes("empty").alias("n_empty"),
        )
        .select(
            *TABLE,
            "column_name",
            "chosen.inferred_type",
            "n_values",
            "n_empty",
            "chosen.n_misfits",
        )
    )


@dataclass(frozen=True)
class Field:
    """Column definition for a typed table. ``parse`` returns null for invalid input."""

    name: str
    parse: Callable[[Column], Column]
    required: bool = False


def text_field(name: str) -> Field:
    return Field(name, lambda raw: raw)


def id_field(name: str, required: bool = False) -> Field:
    """Define an ID field of 1 to 18 digits, which cannot overflow a ``bigint``."""
    return Field(
        name,
        lambda raw: F.when(raw.rlike(r"\A[0-9]{1,18}\z"), raw.try_cast("bigint")),
        required,
    )


def decimal_field(name: str, precision: int, scale: int) -> Field:
    """Define a decimal field with an optional minus and exactly ``scale`` decimal places, so casts are lossless."""
    pattern = rf"\A-?[0-9]{{1,{precision - scale}}}\.[0-9]{{{scale}}}\z"
    return Field(
        name,
        lambda raw: F.when(
            raw.rlike(pattern), raw.try_cast(f"decimal({precision},{scale})")
        ),
    )


def date_field(name: str) -> Field:
    return Field(name, parse_iso_date)


def parse_lines(lines: DataFrame, columns: Sequence[Field]) -> DataFrame:
    """Parse lines into the typed ``columns`` and add a ``reject_reason``. Rejected lines parse to all nulls.

    The reason is 'field_count' or the name of the first invalid field. Empty fields are parsed as null.
    """
    values = F.col("_values")
    raw_values = [
        F.nullif(F.get(values, index), F.lit("")) for index in range(len(columns))
    ]
    parsed = F.struct(
        *(
            column.parse(raw).alias(column.name)
            for column, raw in zip(columns, raw_values, strict=True)
        )
    )
    reject_reason = F.when(F.size(values) != len(columns), "field_count")
    for column, raw in zip(columns, raw_values, strict=True):
        is_null = F.col("_parsed")[column.name].isNull()
        reject_reason = reject_reason.when(
            is_null if column.required else is_null & raw.isNotNull(), column.name
        )
    return (
        lines.withColumn("_values", fields("line"))
        .withColumn("_parsed", parsed)
        .withColumn("reject_reason", reject_reason)
        .withColumn(
            "_parsed", F.when(F.col("reject_reason").isNull(), F.col("_parsed"))
        )
        .select(*lines.columns, "reject_reason", "_parsed.*")
    )
