"""Expressions for ages, week numbers and month labels. None depends on the current time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.2425

# Product launch date (a Monday), used as the origin for week numbers.
LAUNCH_DATE = date(2022, 12, 12)


def years_between(start: Column | str, end: Column | str) -> Column:
    """Return the mean Gregorian years from `start` to `end`, unrounded and possibly negative."""
    return F.datediff(end, start) / DAYS_PER_YEAR


def whole_years_between(start: Column | str, end: Column | str) -> Column:
    """Return `years_between` rounded down to an integer."""
    return F.floor(years_between(start, end)).cast("int")


def week_number(date_col: Column | str, origin: date = LAUNCH_DATE) -> Column:
    """Return the whole weeks from `origin` to `date_col`, negative for dates before `origin`."""
    return F.floor(F.datediff(date_col, F.lit(origin)) / 7).cast("int")


def month_ordinal(date_col: Column | str) -> Column:
    """Return a sequential month index, for month differences that ignore the day of the month."""
    return F.year(date_col) * 12 + F.month(date_col)


def month_label(date_col: Column | str) -> Column:
    """Format a date or timestamp as `yyyy-MM`, regardless of the session time zone."""
    return F.date_format(F.to_date(date_col), "yyyy-MM")
