"""Encode typed rows as single text lines and decode them. Two lines are equal if and only if their rows are."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from snapsift.functions.lines import DELIMITER

NULL = r"\N"

# Reserved characters and their escape sequences. The backslash must be replaced first.
ESCAPES = (("\\", r"\\"), ("|", r"\p"), (",", r"\c"), ("\n", r"\n"), ("\r", r"\r"))
_BACKSLASH_PLACEHOLDER = r"\b"


def encode_row(columns: Sequence[StructField]) -> Column:
    """Encode the columns as one line. Arrays are written as ``[a,b,]`` and structs as ``(a,b)``."""
    return F.concat_ws(
        DELIMITER, *(_encode(F.col(column.name), column.dataType) for column in columns)
    )


def _encode(value: Column, data_type: DataType) -> Column:
    return F.when(value.isNull(), NULL).otherwise(_encode_non_null(value, data_type))


def _encode_non_null(value: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType():
            return _escape(value)
        case ArrayType(elementType=element_type):
            elements = F.transform(
                value, lambda item: F.concat(_encode(item, element_type), F.lit(","))
            )
            return F.concat(F.lit("["), F.array_join(elements, ""), F.lit("]"))
        case StructType(fields=fields):
            encoded_fields = F.concat_ws(
                ",", *(_encode(value[field.name], field.dataType) for field in fields)
            )
            return F.concat(F.lit("("), encoded_fields, F.lit(")"))
        case MapType(keyType=key_type, valueType=value_type):
            entry_type = StructType().add("key", key_type).add("value", value_type)
            return _encode_non_null(
                F.array_sort(F.map_entries(value)), ArrayType(entry_type)
            )
        case TimestampNTZType():
            return _format_timestamp_micros(value)
        case TimestampType():
            since_epoch = value - F.timestamp_seconds(F.lit(0))
            return _format_timestamp_micros(
                F.lit("1970-01-01").cast("timestamp_ntz") + since_epoch
            )
        case BinaryType():
            return F.hex(value)
        case NumericType() | BooleanType() | DateType():
            return value.cast("string")
    raise TypeError(f"no line encoding for columns of type {data_type.simpleString()}")


def _escape(text: Column) -> Column:
    for character, escape in ESCAPES:
        text = F.replace(text, F.lit(character), F.lit(escape))
    return text


def _format_timestamp_micros(timestamp: Column) -> Column:
    """Cast to string and pad to microseconds. ``date_format`` would convert through the session time zone."""
    text = timestamp.cast("string")
    fraction = F.rpad(F.split_part(text, F.lit("."), F.lit(2)), 6, "0")
    return F.concat(F.substring_index(text, ".", 1), F.lit("."), fraction)


def decode_fields(values: Column, columns: Sequence[StructField]) -> list[Column]:
    """Decode the fields of an ``encode_row`` line into typed columns. Arrays and structs must be flat."""
    return [
        _decode(F.get(values, index), column.dataType).alias(column.name)
        for index, column in enumerate(columns)
    ]


def _decode(text: Column, data_type: DataType) -> Column:
    items = F.split(text.substr(F.lit(2), F.length(text) - 2), ",", -1)
    match data_type:
        case ArrayType(elementType=element_type):
            value = F.transform(
                F.slice(items, 1, F.size(items) - 1),
                lambda item: _decode_scalar(item, element_type),
            )
        case StructType(fields=fields):
            decoded = (
                _decode_scalar(F.get(items, index), field.dataType)
                for index, field in enumerate(fields)
            )
            value = F.struct(
                *(
                    column.alias(field.name)
                    for column, field in zip(decoded, fields, strict=True)
                )
            )
        case _:
            return _decode_scalar(text, data_type)
    return F.when(text != NULL, value)


def _decode_scalar(text: Column, data_type: DataType) -> Column:
    text_or_null = F.when(text != NULL, text)
    match data_type:
        case StringType():
            return _unescape(text_or_null)
        case TimestampType():
            return F.concat(text_or_null, F.lit("Z")).cast(data_type)
        case BinaryType():
            return F.unhex(text_or_null)
        case NumericType() | BooleanType() | DateType() | TimestampNTZType():
            return text_or_null.cast(data_type)
    raise TypeError(f"cannot decode values of type {data_type.simpleString()}")


def _unescape(text: Column) -> Column:
    """Reverse ``_escape``. Escaped backslashes get a placeholder first so they cannot start another escape sequence."""
    (backslash, escaped_backslash), *rest = ESCAPES
    for replacement, escape in (
        (_BACKSLASH_PLACEHOLDER, escaped_backslash),
        *rest,
        (backslash, _BACKSLASH_PLACEHOLDER),
    ):
        text = F.replace(text, F.lit(escape), F.lit(replacement))
    return text
