"""Column expressions for backup lines: unquoted, pipe-delimited fields with the record key first."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DELIMITER = "|"
SIDECAR_PREFIXES = ("_", ".")


def is_sidecar(file_name: Column | str) -> Column:
    """Check if a file is a sidecar, such as a header, marker or log, rather than a data file."""
    return F.substring(file_name, 1, 1).isin(*SIDECAR_PREFIXES)


def fields(line: Column | str) -> Column:
    """Split a line or header into fields, including empty ones."""
    return F.split(line, "\\" + DELIMITER, -1)


def field_count(line: Column | str) -> Column:
    """Count the fields without splitting the line."""
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(DELIMITER))) + 1


def has_key(line: Column | str) -> Column:
    """Check if the line starts with a non-empty field followed by a delimiter."""
    return F.instr(line, DELIMITER) > 1


def record_key(line: Column | str) -> Column:
    """Return the record key (the first field)."""
    return F.substring_index(line, DELIMITER, 1)


def strip_key(line: Column | str) -> Column:
    """Return everything after the first delimiter."""
    return F.substr(line, F.instr(line, DELIMITER) + 1)


def stored_size(line: Column | str) -> Column:
    """Return the line's size in bytes in a plain text file, including the trailing newline."""
    return F.octet_length(line).cast("bigint") + 1


def drop_last_bytes(text: Column, n_bytes: Column) -> Column:
    """Remove the last ``n_bytes`` bytes. Unlike ``left``, this avoids scanning the string character by character."""
    return F.substring(
        text.cast("binary"), F.lit(1), F.octet_length(text) - n_bytes
    ).cast("string")
