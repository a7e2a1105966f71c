"""Report jobs over the stored tables; each reads one table folder and returns its listing.

Where a job takes ``ids``, a DataFrame with ``employee_id``, it lists only these employees.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shiftwise.functions.periods import as_date, trailing_month, whole_days
from shiftwise.operators import reports as r
from shiftwise.sources.tables import Tables


def employee_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay terms of every employee with the employee role, as all pay jobs use them."""
    return r.employee_profiles(Tables(spark, data_dir).employees)


def attendance_history(
    spark: SparkSession, data_dir: str, start="2025-12-01", end="2025-12-07", ids: DataFrame | None = None
) -> DataFrame:
    """Attendance over whole days with names and location labels, newest first (both ends or none)."""
    t = Tables(spark, data_dir)
    bounds = whole_days(start, end) if start is not None and end is not None else None
    return r.attendance_history(t.attendance, t.employees, bounds, ids)


def leave_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """All leaves with names, latest start date first."""
    t = Tables(spark, data_dir)
    return r.leave_register(t.leaves, t.employees)


def advance_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """All salary advances with names, latest request first."""
    t = Tables(spark, data_dir)
    return r.advance_register(t.advance_payments, t.employees)


def payout_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """All payouts with names, latest payout first."""
    t = Tables(spark, data_dir)
    return r.payout_register(t.payouts, t.employees)


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The holiday list, latest date first."""
    return r.holiday_calendar(Tables(spark, data_dir).holidays)


def recent_attendance(spark: SparkSession, data_dir: str, k: int = 10, ids: DataFrame | None = None) -> DataFrame:
    """Each employee's latest k attendance rows."""
    return r.recent_attendance(r.of_employees(Tables(spark, data_dir).attendance, ids), k)


def recent_leaves(spark: SparkSession, data_dir: str, k: int = 5, ids: DataFrame | None = None) -> DataFrame:
    """Each employee's k latest leaves by start date."""
    return r.recent_leaves(r.of_employees(Tables(spark, data_dir).leaves, ids), k)


def recent_advances(spark: SparkSession, data_dir: str, k: int = 5, ids: DataFrame | None = None) -> DataFrame:
    """Each employee's k latest advances by request date."""
    return r.recent_advances(r.of_employees(Tables(spark, data_dir).advance_payments, ids), k)


def company_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee count, total approved advances and total completed payouts."""
    t = Tables(spark, data_dir)
    return r.company_summary(t.employees, t.advance_payments, t.payouts)


def clock_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's current clock state from stored attendance."""
    return r.clock_status(Tables(spark, data_dir).attendance)


def shift_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored clock-out with the latest strictly earlier clock-in and the shift length."""
    from shiftwise.operators.attendance import shift_pairs as pairs

    return pairs(Tables(spark, data_dir).attendance)


def daily_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee and day: completed shifts, paired hours, stored overtime and holiday hours."""
    return r.daily_hours(Tables(spark, data_dir).attendance)


def open_shifts(spark: SparkSession, data_dir: str, at=datetime(2026, 1, 1), limit_hours: int = 16) -> DataFrame:
    """Employees still clocked in more than ``limit_hours`` after their last clock-in at ``at``."""
    return r.open_shifts(Tables(spark, data_dir).attendance, at, limit_hours)


def leave_days(spark: SparkSession, data_dir: str, start="2025-12-01", end="2025-12-31") -> DataFrame:
    """Approved leave days per employee and type in the range, overlaps counted once."""
    return r.leave_days(Tables(spark, data_dir).leaves, as_date(start), as_date(end))


def absence_days(spark: SparkSession, data_dir: str, start="2025-12-01", end="2025-12-31") -> DataFrame:
    """Working days without attendance or approved leave, per employee."""
    t = Tables(spark, data_dir)
    return r.absence_days(t.employees, t.attendance, t.leaves, t.holidays, as_date(start), as_date(end))


def stale_requests(spark: SparkSession, data_dir: str, as_of="2026-02-15", max_days: int = 14) -> DataFrame:
    """Pending leaves, advances and payouts undecided for more than ``max_days``."""
    t = Tables(spark, data_dir)
    return r.stale_requests(t.leaves, t.advance_payments, t.payouts, as_date(as_of), max_days)


def overtime_ranking(spark: SparkSession, data_dir: str, as_of="2025-12-20", k: int = 10) -> DataFrame:
    """The k employees with the most stored overtime in the register's trailing month."""
    t = Tables(spark, data_dir)
    return r.overtime_ranking(t.employees, t.attendance, trailing_month(as_of), k)


def holiday_work_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per holiday or Sunday: employees who clocked out and the holiday hours earned."""
    t = Tables(spark, data_dir)
    return r.holiday_work_report(t.attendance, t.holidays)


def leave_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of one employee's overlapping leaves, which the leave form never checks."""
    return r.leave_overlaps(Tables(spark, data_dir).leaves)


def late_punches(spark: SparkSession, data_dir: str, limit_seconds: int = 3600) -> DataFrame:
    """Punches that arrived more than an hour after they were made."""
    return r.late_punches(Tables(spark, data_dir).punches, limit_seconds)


def geofence_violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee: punches from outside the site radius and how far away."""
    return r.geofence_violation_summary(Tables(spark, data_dir).punches)


def duplicate_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redelivered punches and double taps."""
    return r.duplicate_punches(Tables(spark, data_dir).punches)


def weekly_overtime_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee and week: stored overtime and holiday hours and what they cost at current terms."""
    t = Tables(spark, data_dir)
    return r.weekly_overtime_cost(t.attendance, t.employees)
