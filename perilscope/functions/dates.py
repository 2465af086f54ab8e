"""Calendar days from the year, month and day columns of a record, which may be missing or impossible."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(year: Column, month: Column) -> Column:
    """The month's first day; null when year or month is missing or doesn't exist."""
    return F.when(year.between(1, 9999) & month.between(1, 12), F.make_date(year, month, F.lit(1)))


def existing_day(year: Column, month: Column, day: Column) -> Column:
    """The day itself; null when a part of it is missing or the month has no such day."""
    first = month_start(year, month)
    return F.when(day.between(F.lit(1), F.dayofmonth(F.last_day(first))), F.date_add(first, day - 1))


def first_day(year: Column, month: Column, day: Column) -> Column:
    """The day, or the month's first where the day is missing or doesn't exist."""
    return F.coalesce(existing_day(year, month, day), month_start(year, month))


def last_day(year: Column, month: Column, day: Column) -> Column:
    """The day, or the month's last where the day is missing or doesn't exist."""
    return F.coalesce(existing_day(year, month, day), F.last_day(month_start(year, month)))
