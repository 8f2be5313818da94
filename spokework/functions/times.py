"""Calendar arithmetic on wall-clock (``timestamp_ntz``) timestamps.

Spark's ``date_trunc``, ``date_format`` and ``lit(datetime)`` convert through a time zone, which
shifts a timestamp in a daylight-saving gap into the next hour. These functions are independent of
the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or naive datetime to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def hour_start(time: Column) -> Column:
    """Truncate ``time`` to the hour."""
    return F.timestamp_add(
        "HOUR", F.hour(time), time.cast("date").cast("timestamp_ntz")
    )


def month_start(time: Column) -> Column:
    """Truncate ``time`` to the first day of its month, as a date."""
    return F.trunc(time.cast("date"), "month")


def in_month(time: Column, month: date) -> Column:
    """Return whether ``time`` is in the calendar month of ``month``.

    Uses a range filter to allow predicate pushdown.
    """
    start = date(month.year, month.month, 1)
    next_month_start = date(month.year + month.month // 12, month.month % 12 + 1, 1)
    return (time >= timestamp_ntz_literal(start)) & (
        time < timestamp_ntz_literal(next_month_start)
    )
