"""Helpers for timezone-naive timestamps, independent of the session time zone and the system clock."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import datediff, floor, lit, substring_index, trunc

from zonesift.functions.values import ColumnOrName, as_column

_EPOCH = datetime(1970, 1, 1)


def timestamp_literal(value: date | datetime | str) -> Column:
    """Create a ``timestamp_ntz`` literal from a date, datetime or ISO string. Dates map to midnight."""
    return lit(str(value)).cast("timestamp_ntz")


def day_of(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def month_of(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(day_of(timestamp), "month")


def days_before(as_of: date, timestamp: ColumnOrName) -> Column:
    """Return the number of calendar days from ``timestamp`` to ``as_of``. Negative for dates after ``as_of``."""
    return datediff(day_of(timestamp_literal(as_of)), day_of(timestamp))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("long")


def time_bucket(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the timestamp's fixed-width bucket. Indices are monotonically non-decreasing in time."""
    return floor(
        seconds_between(timestamp_literal(_EPOCH), timestamp)
        / int(width.total_seconds())
    )


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """The stamp as ``2024-01-05 17:03:09``, without fractions of a second."""
    return substring_index(as_column(timestamp).cast("string"), ".", 1)
