"""Column expressions for building and parsing paths and URIs."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapsift.functions.lines import drop_last_bytes

_SCHEME_END = "://"


def segment_from_end(path: Column, position: int) -> Column:
    """Return a path segment counted from the end: 1 is the file name, 2 its parent folder and so on."""
    return F.substring_index(F.substring_index(path, "/", -position), "/", 1)


def template_position(template: str, field: str) -> int:
    """Return the zero-based index of the path template segment that contains ``field``."""
    return template.count("/", 0, template.index(f"{{{field}}}"))


def template_segment(file_path: Column, template: str, field: str) -> Column:
    """Extract the segment containing ``field`` from the path of a file whose folder matches ``template``."""
    return segment_from_end(
        file_path, template.count("/") + 2 - template_position(template, field)
    )


def fill_template(template: str, **values: Column) -> Column:
    """Substitute column values into a template, like ``str.format``."""
    parts = []
    for literal, field, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if field:
            parts.append(values[field])
    return F.concat(*parts)


def parent_folder(path: Column) -> Column:
    """Return the path up to and including its last slash."""
    return drop_last_bytes(path, F.octet_length(segment_from_end(path, 1)))


def scanned_folder(template: str) -> Column:
    """In a file scan, return the part of each row's source folder that matches ``template``, with a trailing slash.

    This runs once per row, so the long file name is stripped by byte length to avoid searching through it.
    """
    folder = drop_last_bytes(
        F.col("_metadata.file_path"), F.octet_length("_metadata.file_name")
    )
    return percent_decode(F.substring_index(folder, "/", -template.count("/") - 2))


def strip_trailing_slashes(path: Column) -> Column:
    return F.rtrim(path, F.lit("/"))


def percent_decode(segment: Column) -> Column:
    """Percent-decode a URI segment. Unlike form decoding, this preserves plus signs."""
    decoded = F.url_decode(F.replace(segment, F.lit("+"), F.lit("%2B")))
    return F.coalesce(F.when(segment.contains("%"), decoded), segment)


def bucket_and_prefix(uri: Column) -> tuple[Column, Column]:
    """Split ``scheme://bucket/prefix`` into bucket and prefix. Both are null if the URI has no scheme."""
    location = F.when(
        uri.contains(_SCHEME_END),
        F.substr(uri, F.instr(uri, _SCHEME_END) + len(_SCHEME_END)),
    )
    bucket = F.substring_index(location, "/", 1)
    return bucket, F.substr(location, F.length(bucket) + 2)
