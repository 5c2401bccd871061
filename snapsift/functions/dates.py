"""Strict date handling, independent of the session time zone and parser policy."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR = "(?!0000)[0-9]{4}"
SNAP_ID_PATTERN = f"{_YEAR}[0-9]{{4}}"
_ISO_DATE = rf"\A{_YEAR}-[0-9]{{2}}-[0-9]{{2}}\z"
_TIMESTAMP_SHAPE_PATTERN = r"\A.{10} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def is_snap_date_in(dates: Iterable[date]) -> Column:
    """Check if ``snap_date`` is in ``dates``. Uses strings because PySpark cannot pass dates before the year 1000."""
    return F.col("snap_date").isin(
        [F.lit(day.isoformat()).cast("date") for day in sorted(set(dates))]
    )


def snap_id(snap_date: Column) -> Column:
    """Format a date as ``yyyyMMdd``."""
    return F.replace(snap_date.cast("string"), F.lit("-"))


def parse_date_prefix(text: Column) -> Column:
    """Parse the first eight characters, which must be digits, as ``yyyyMMdd``. Return null for an invalid date."""
    return F.concat_ws(
        "-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)
    ).try_cast("date")


def parse_snap_id(text: Column) -> Column:
    """Parse a ``yyyyMMdd`` id. Return null unless it is eight ASCII digits that form a valid date."""
    return F.when(text.rlike(rf"\A{SNAP_ID_PATTERN}\z"), parse_date_prefix(text))


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date. Return null for anything else."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def is_iso_timestamp(text: Column) -> Column:
    """Check if the text is a valid timestamp in strict ``yyyy-MM-dd HH:mm:ss`` format."""
    return (
        text.rlike(_TIMESTAMP_SHAPE_PATTERN)
        & parse_iso_date(text.substr(1, 10)).isNotNull()
    )


def hour_start(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour.

    ``date_trunc`` would convert through the session time zone and shift values that fall in a DST gap.
    """
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds, including fractions, between two ``timestamp_ntz`` values."""
    return (end - start).cast("decimal(20,6)").cast("double")
