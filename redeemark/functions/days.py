"""Date ranges and calendar features derived from the receipt date."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Last date in the shop log, used as the reference date for ``days_distance`` in every fold.
LOG_END = date(2016, 6, 30)


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    @classmethod
    def spanning(cls, ranges: Iterable[DateRange]) -> DateRange:
        """Return the smallest range that covers all of ``ranges``."""
        ranges = list(ranges)
        return cls(
            min(date_range.first for date_range in ranges),
            max(date_range.last for date_range in ranges),
        )

    def holds(self, date_col: Column) -> Column:
        """Return whether ``date_col`` falls within the range."""
        return date_col.between(self.first, self.last)


def day_of_week(date_col: Column) -> Column:
    """Return the ISO day of the week (Monday = 1, Sunday = 7)."""
    return F.weekday(date_col) + 1


def days_since(date_col: Column, reference_date: date = LOG_END) -> Column:
    """Return the signed number of days from ``reference_date`` to ``date_col``."""
    return F.datediff(date_col, F.lit(reference_date))


def weekend_flag(weekday: Column) -> Column:
    """Return 1 if the :func:`day_of_week` value is Saturday or Sunday, otherwise 0."""
    return (weekday >= 6).cast("int")


def weekday_flags(weekday: Column) -> dict[str, Column]:
    """One-hot encode the weekday as ``weekday1`` to ``weekday7``, including days absent from the data."""
    return {
        f"weekday{day_number}": (weekday == day_number).cast("int")
        for day_number in range(1, 8)
    }


def format_month(date_col: Column) -> Column:
    """Format ``date_col`` as ``yyyy-MM``."""
    return date_col.cast("string").substr(1, 7)


def period_index(date_col: Column, cutoffs: Iterable[date]) -> Column:
    """Count the ``cutoffs`` on or before ``date_col``, returning 0 for a null date."""
    return sum(
        (F.when(date_col >= cutoff, 1).otherwise(0) for cutoff in cutoffs), F.lit(0)
    )
