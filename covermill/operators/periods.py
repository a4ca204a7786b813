"""Accounting calendar and helpers for splitting date intervals by month."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.functions.columns import complex_literal
from covermill.functions.dates import month_ordinal


@dataclass(frozen=True)
class Calendar:
    """Accounting months from `first` to `last` inclusive, both formatted as `yyyy-MM`.

    Each month is a half-open interval from its first day to the first day of the next month. Query
    plans use the zero-based integer index `month`, which is converted to a label only on output.
    """

    first: str = "2023-01"
    last: str = "2024-12"

    def __post_init__(self) -> None:
        if self.size < 1:
            raise ValueError(
                f"The calendar ends ({self.last}) before it starts ({self.first})"
            )

    @property
    def size(self) -> int:
        """The number of months."""
        return _month_ordinal(self.last) - _month_ordinal(self.first) + 1

    @property
    def begin(self) -> date:
        """The first day of the calendar."""
        return self._first_day(0)

    @property
    def stop(self) -> date:
        """The first day after the calendar."""
        return self._first_day(self.size)

    def index(self, label: str) -> int:
        """Return the index of a `yyyy-MM` month, which must be within the calendar."""
        month = _month_ordinal(label) - _month_ordinal(self.first)
        if not 0 <= month < self.size:
            raise ValueError(
                f"{label} is outside the calendar {self.first} to {self.last}"
            )
        return month

    def month_of(self, date_col: Column | str) -> Column:
        """The month number of a date; below 0 or from `size` on outside the calendar."""
        return month_ordinal(date_col) - _month_ordinal(self.first)

    def holds(self, month: Column) -> Column:
        """Return whether a month index is within the calendar."""
        return month.between(0, self.size - 1)

    def first_day(self, month: Column | str) -> Column:
        """Return the first day of the month at an index. Index `size` gives `stop`."""
        return F.add_months(F.lit(self.begin), month)

    def label(self, month: Column | str) -> Column:
        """Format a month index as `yyyy-MM`."""
        labels = [f"{self._first_day(index):%Y-%m}" for index in range(self.size)]
        return F.get(complex_literal(labels, "array<string>"), month)

    def every_month(self) -> Column:
        """Return a generator column that explodes a row into one row per month index."""
        return F.explode(F.sequence(F.lit(0), F.lit(self.size - 1)))

    def _first_day(self, month: int) -> date:
        year, month_of_year = divmod(_month_ordinal(self.first) - 1 + month, 12)
        return date(year, month_of_year + 1, 1)


def build_month_calendar(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Build one row per month with its index, label, start date and exclusive end date."""
    month = F.col("id").cast("int")
    return spark.range(calendar.size, numPartitions=1).select(
        month.alias("month"),
        calendar.label(month).alias("accounting_period"),
        calendar.first_day(month).alias("month_begin"),
        calendar.first_day(month + 1).alias("month_stop"),
    )


def label_months(df: DataFrame, calendar: Calendar) -> DataFrame:
    """Replace the `month` index with the `accounting_period` label, preserving column order."""
    labelled_df = df.withColumn("month", calendar.label("month"))
    return labelled_df.withColumnRenamed("month", "accounting_period")


def overlapping_month_range(
    start: str, end: str, calendar: Calendar
) -> tuple[Column, Column]:
    """Return the first and last month that the interval `start` to `end` overlaps or borders.

    The range is empty if the first month is after the last. Both dates must be non-null.
    """
    return (
        F.greatest(calendar.month_of(F.date_sub(start, 1)), F.lit(0)),
        F.least(calendar.month_of(end), F.lit(calendar.size - 1)),
    )


def explode_overlapping_months(
    df: DataFrame, start: str, end: str, calendar: Calendar, also: Column | None = None
) -> DataFrame:
    """Explode each interval into one row per `month` it overlaps or borders, with `overlap_days`.

    A month that only borders the interval has 0 days. Null or reversed intervals match no months.
    `also` is a month index to always include, with null `overlap_days` if it is not matched.
    Months are generated per row, so this interval join needs no shuffle.
    """
    first, last = overlapping_month_range(start, end, calendar)
    bounds_df = df.withColumns(
        {"_first": F.when(df[start] <= df[end], first), "_last": last}
    )
    months = F.expr("if(_first <= _last, sequence(_first, _last), array())")
    if also is not None:
        months = F.when(
            ~F.array_contains(months, also), F.array_append(months, also)
        ).otherwise(months)
    days = F.datediff(
        F.least(end, calendar.first_day(F.col("month") + 1)),
        F.greatest(start, calendar.first_day("month")),
    )
    return (
        bounds_df.withColumn("month", F.explode(months))
        .withColumn(
            "overlap_days", F.when(F.expr("month >= _first AND month <= _last"), days)
        )
        .drop("_first", "_last")
    )


def _month_ordinal(label: str) -> int:
    month = datetime.strptime(label, "%Y-%m")
    return month.year * 12 + month.month
