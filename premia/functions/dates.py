"""Calendar attributes and time-grain truncation.

Calendar weeks here start on Sunday and are numbered 0-53 (week 0 holds the days
before the year's first Sunday); metric weeks start on Monday.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_calendar(day: Column, start: dt.date, end: dt.date) -> Column:
    """True when ``day`` lies in the calendar [start, end]."""
    return day.between(F.lit(start), F.lit(end))


def date_key(day: Column) -> Column:
    """The day as the integer YYYYMMDD."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("bigint")


def calendar_date_key(day: Column, start: dt.date, end: dt.date) -> Column:
    """YYYYMMDD when the day is in the calendar, else NULL (days outside have no key)."""
    return F.when(in_calendar(day, start, end), date_key(day))


def sunday_week_number(day: Column) -> Column:
    """Week of the year with weeks starting on Sunday, 0 to 53."""
    return F.floor((F.dayofyear(day) + 7 - F.dayofweek(day)) / 7).cast("bigint")


def sunday_week_start(day: Column) -> Column:
    """The Sunday on or before the day."""
    return F.date_sub(day, F.dayofweek(day) - 1)


def monday_week_start(day: Column) -> Column:
    """The Monday on or before the day."""
    return F.trunc(day, "week")


def is_weekend(day: Column) -> Column:
    """Saturday or Sunday."""
    return F.dayofweek(day).isin(1, 7)


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def quarter_start(day: Column) -> Column:
    return F.trunc(day, "quarter")


def year_month(day: Column) -> Column:
    """'YYYY-MM' text of a date."""
    return F.date_format(day, "yyyy-MM")


def days_in_month(day: Column) -> Column:
    return F.dayofmonth(F.last_day(day))


GRAINS = ("day", "week", "month", "quarter", "year")


def truncate_to_grain(day: Column, grain: str) -> Column:
    """First day of the period holding ``day``; weeks start on Monday."""
    if grain == "day":
        return day
    if grain not in GRAINS:
        raise ValueError(f"unknown time grain {grain!r}; expected one of {GRAINS}")
    return F.trunc(day, grain)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp (the session zone is pinned to UTC)."""
    return F.to_date(ts)


def zone_date(ts: Column, zone: str) -> Column:
    """Calendar date of a timestamp in ``zone``."""
    if zone == "UTC":
        return F.to_date(ts)
    return F.to_date(F.from_utc_timestamp(ts, zone))
