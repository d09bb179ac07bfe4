"""Calendar-month arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, dayofmonth, lit, make_ym_interval


def add_months(day: date, months: int) -> date:
    """Add months to a Python date, clamping to the end of the month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def start_of_day(day: date) -> Column:
    """Return the start of ``day`` as a literal that supports Parquet predicate pushdown."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def in_month_window(time: Column, start: date, months: int) -> Column:
    """Return whether ``time`` is in the half-open interval ``[start, start + months)``."""
    return (time >= start_of_day(start)) & (
        time < start_of_day(add_months(start, months))
    )


def month_diff(end: Column, start: Column) -> Column:
    """Return the signed number of calendar months from ``start`` to ``end``, ignoring days."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def shift_months(time: Column, months: Column) -> Column:
    """Add months, keeping the time of day and clamping to the end of the month."""
    return time + make_ym_interval(months=months)


def date_stamp(time: Column) -> Column:
    """Format as ``year_month_day`` without zero padding, as used in output folder names."""
    return concat(F.year(time), lit("_"), F.month(time), lit("_"), dayofmonth(time))
