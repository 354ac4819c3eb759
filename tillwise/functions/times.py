"""Time zone independent arithmetic on date and `timestamp_ntz` columns.

Spark's `date_trunc`, `date_format` and `timestamp_diff` convert through the session time zone,
which can shift a timestamp at a daylight saving transition. These functions avoid that conversion.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.columns import ColumnOrName, array_literal, as_column
from tillwise.functions.numbers import integer_divide

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
WEEKDAY_WIDTH = 9


def truncate_to_day(time: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(time).cast("date")


def truncate_to_hour(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return truncate_to_day(time).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time)
    )


def truncate_to_month(time: ColumnOrName) -> Column:
    """Return the first day of the month for a date or timestamp."""
    return F.trunc(truncate_to_day(time), "month")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def weekday_name(time: ColumnOrName) -> Column:
    """Return the lowercase English weekday name, right-padded with spaces to `WEEKDAY_WIDTH`."""
    names = array_literal([name.ljust(WEEKDAY_WIDTH) for name in WEEKDAYS], "string")
    return F.get(names, F.weekday(truncate_to_day(time)))


def week_from_jan1(date: ColumnOrName) -> Column:
    """Return the week number as '01' to '53'. Unlike ISO weeks, week 1 is always 1-7 January."""
    week = integer_divide(F.dayofyear(date) + 6, F.lit(7))
    return F.lpad(week.cast("string"), 2, "0")


def truncate_to_week(time: ColumnOrName, anchor: datetime.date) -> Column:
    """Return the week start date, with weeks starting on the same weekday as `anchor`."""
    day = truncate_to_day(time)
    return F.date_sub(day, F.pmod(F.datediff(day, date_literal(anchor)), F.lit(7)))


def date_literal(date: datetime.date) -> Column:
    """Create a date literal, bypassing the JVM's default time zone and legacy calendar."""
    return F.lit(date.isoformat()).cast("date")


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds between two timestamps, with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)")


def elapsed_minutes(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole minutes between two timestamps, truncated toward zero."""
    return integer_divide((as_column(end) - as_column(start)).cast("bigint"), F.lit(60))


def minute_component(minutes: ColumnOrName) -> Column:
    """Return the signed minute component of a duration: 75 yields 15, and -75 yields -15."""
    return as_column(minutes) % 60
