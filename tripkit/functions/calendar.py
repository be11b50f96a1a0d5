"""Calendar parts of a timestamp, as JVM-side expressions.

Timestamps are wall-clock values without a zone (``timestamp_ntz``), so none of these
depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English weekday names in the order the weekly reports use: Sunday first.
WEEKDAYS_SUNDAY_FIRST = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def date_of(ts: Column) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(ts)


def hour_of(ts: Column) -> Column:
    """Hour of the day, 0 to 23."""
    return F.hour(ts)


def month_start(ts: Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(ts), "month")


def month_start_timestamp(ts: Column) -> Column:
    """Midnight of the first day of the month, as a zone-free timestamp."""
    return month_start(ts).cast("timestamp_ntz")


def weekday_name(ts_or_date: Column) -> Column:
    """Full English weekday name ('Monday' ... 'Sunday')."""
    return F.date_format(ts_or_date, "EEEE")


def weekday_order(ts_or_date: Column) -> Column:
    """0 for Sunday up to 6 for Saturday."""
    return F.dayofweek(ts_or_date) - 1


def day_start(day: dt.date) -> Column:
    """A typed timestamp literal for midnight of ``day``.

    Comparing the raw timestamp with such bounds, instead of comparing its derived date,
    keeps the predicate on the stored column so Parquet can skip row groups. The literal is
    cast from text, so it is the same wall-clock value whatever the session time zone.
    """
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def in_date_range(ts: Column, lo: dt.date, hi_exclusive: dt.date) -> Column:
    """True when the calendar date of ``ts`` lies in ``[lo, hi_exclusive)``; null for a null ts."""
    return (ts >= day_start(lo)) & (ts < day_start(hi_exclusive))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when ``end`` is earlier).

    Subtracting two zone-free timestamps gives a wall-clock interval, so the result does
    not change with the session time zone (``timestampdiff`` applies the zone's daylight
    saving rules even to zone-free values).
    """
    return (end - start).cast("interval second").cast("long")
