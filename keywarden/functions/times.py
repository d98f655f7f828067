"""Arithmetic on wall-clock timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hour, make_dt_interval, trunc


def to_calendar_date(timestamp: Column) -> Column:
    """Return the calendar date of a timestamp."""
    return timestamp.cast("date")


def truncate_to_month(timestamp: Column) -> Column:
    """Return the first day of a timestamp's month."""
    return trunc(to_calendar_date(timestamp), "month")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its hour.

    ``date_trunc`` would convert through the session time zone and shift hours in a DST gap.
    """
    return to_calendar_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating any fractional part."""
    return (end - start).cast("bigint")
