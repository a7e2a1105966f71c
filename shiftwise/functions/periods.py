"""Reporting periods, as literal bounds so they fold into the plan and reach Parquet.

Every bound is a pair of ``datetime`` values ``(lo, hi)`` on the wall clock; a
period keeps rows with ``lo <= ts < hi`` unless the function says otherwise.
"""

from __future__ import annotations

import calendar
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column

from shiftwise.functions.clock import ntz


def as_date(value: date | str) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value))


def add_months(day: date, months: int) -> date:
    """Calendar month shift, clamped to the last day of the target month."""
    total = day.year * 12 + (day.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    return date(year, month, min(day.day, calendar.monthrange(year, month)[1]))


def midnight(day: date) -> datetime:
    return datetime.combine(day, time())


def trailing_month(as_of: date | str) -> tuple[datetime, datetime]:
    """From as_of minus one month at 00:00 to before as_of + 1 day (the register period)."""
    d = as_date(as_of)
    return midnight(add_months(d, -1)), midnight(d + timedelta(days=1))


def month_to_date(as_of: date | str) -> tuple[datetime, datetime]:
    """From the first of as_of's month at 00:00 to before as_of + 1 day (the payslip period)."""
    d = as_date(as_of)
    return midnight(d.replace(day=1)), midnight(d + timedelta(days=1))


def statement_range(start: date | str, end: date | str) -> tuple[datetime, datetime]:
    """start 00:00:00 to end 00:00:00, both inclusive: the end day's later punches are out."""
    return midnight(as_date(start)), midnight(as_date(end))


def whole_days(start: date | str, end: date | str) -> tuple[datetime, datetime]:
    """start 00:00:00 to end 23:59:59, both inclusive."""
    return midnight(as_date(start)), datetime.combine(as_date(end), time(23, 59, 59))


def in_period(ts: Column, bounds: tuple[datetime, datetime]) -> Column:
    lo, hi = bounds
    return (ts >= ntz(lo)) & (ts < ntz(hi))


def within(ts: Column, bounds: tuple[datetime, datetime]) -> Column:
    lo, hi = bounds
    return (ts >= ntz(lo)) & (ts <= ntz(hi))
