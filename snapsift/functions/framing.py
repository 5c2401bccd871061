"""Parsing for the legacy dump format: a line, a caret and a signed 64-bit hash in decimal.

Lines may themselves contain carets and quotes, so rows are split on the last caret and never parsed as CSV.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapsift.functions.lines import drop_last_bytes

SEPARATOR = "^"
_HASH = r"\A-?[0-9]+\z"


def _hash_suffix(dump_row: Column) -> Column:
    return F.substring_index(dump_row, SEPARATOR, -1)


def extract_line(dump_row: Column) -> Column:
    """Return the text before the last caret, or the whole row if there is no caret."""
    line = drop_last_bytes(dump_row, F.octet_length(_hash_suffix(dump_row)) + 1)
    return F.when(dump_row.contains(SEPARATOR), line).otherwise(dump_row)


def extract_hash(dump_row: Column) -> Column:
    """Parse the hash after the last caret. Return null if it is missing, malformed or overflows 64 bits."""
    suffix = _hash_suffix(dump_row)
    return F.when(
        dump_row.contains(SEPARATOR) & suffix.rlike(_HASH), suffix.try_cast("bigint")
    )
