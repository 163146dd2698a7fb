"""Parsing and formatting of dates stored as ``dd.MM.yyyy`` strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabloom.functions.columns import ColumnLike, column

DATE_FORMAT = "dd.MM.yyyy"
DATE_PATTERN = r"^([0-9]{2})\.([0-9]{2})\.((?!0000)[0-9]{4})\z"


def parse_date(text: ColumnLike) -> Column:
    """Parse a strict ``dd.MM.yyyy`` date; invalid values such as ``5.3.2024`` and ``31.02.2024`` become null."""
    text = column(text)
    return F.when(
        text.rlike(DATE_PATTERN),
        F.regexp_replace(text, DATE_PATTERN, "$3-$2-$1").try_cast("date"),
    )


def format_day(day: ColumnLike) -> Column:
    """Format a date as ``dd.MM.yyyy``."""
    return F.date_format(day, DATE_FORMAT)


def day_of_month(text: ColumnLike) -> Column:
    """Extract the day of the month from a ``dd.MM.yyyy`` string."""
    return F.dayofmonth(parse_date(text))


def format_timestamp(timestamp: ColumnLike) -> Column:
    """Format a timestamp to second precision for logs, without shifting wall-clock times for DST."""
    return F.substring_index(column(timestamp).cast("string"), ".", 1)
