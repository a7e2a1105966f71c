"""Row layouts of the CSV downloads: the payroll register and the personal statement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.functions.numbers import money_text

# Header labels of the payroll register download, in order.
PAYROLL_CSV_HEADER = [
    "Name", "Hourly Rate", "Regular Hours", "OT Hours", "Holiday Hours", "Gross Earnings",
    "EPF Employee", "EPF Employer", "ETF Employer", "Tax", "Advance", "Payout", "Net Earnings",
]
PAYROLL_CSV_COLUMNS = [
    "name", "hourly_rate", "regular_hours", "ot_hours", "holiday_hours", "gross_earnings",
    "epf_employee", "epf_employer", "etf_employer", "tax", "advance", "payout", "net_earnings",
]

# Header labels of the personal statement download, in order.
STATEMENT_CSV_HEADER = [
    "Name", "Hourly Rate", "Start Time", "End Time", "OT Rate", "Holiday Rate", "Tax Rate (%)",
    "Clock In/Out Time", "Action", "OT Hours", "Holiday Hours", "Is Holiday", "Is Sunday",
    "Total Advance", "Gross Earnings", "EPF Employee", "EPF Employer", "ETF Employer", "Tax", "Net Earnings",
]
STATEMENT_CSV_COLUMNS = [
    "name", "hourly_rate", "start_time", "end_time", "ot_rate", "holiday_rate", "tax_rate",
    "clock_time", "action", "ot_hours", "holiday_hours", "is_holiday", "is_sunday",
    "total_advance", "gross_earnings", "epf_employee", "epf_employer", "etf_employer", "tax", "net_earnings",
]


def payroll_csv_rows(register: DataFrame) -> DataFrame:
    """Register rows as printed strings under the download's header labels."""
    values = [
        F.coalesce(F.col("name"), F.lit("")),
        money_text(F.col("hourly_rate")),
        money_text(F.col("regular_hours")),
        money_text(F.col("overtime_hours")),
        money_text(F.col("holiday_hours")),
        money_text(F.col("gross")),
        money_text(F.col("epf_employee")),
        money_text(F.col("epf_employer")),
        money_text(F.col("etf_employer")),
        money_text(F.col("tax")),
        money_text(F.col("advance")),
        money_text(F.col("payout")),
        money_text(F.col("net")),
    ]
    return register.select(*[v.alias(h) for v, h in zip(values, PAYROLL_CSV_HEADER)])


def _as_text(name: str) -> F.Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def _yes_no(col) -> F.Column:
    return F.when(F.coalesce(col, F.lit(False)), F.lit("Yes")).otherwise(F.lit("No"))


def statement_csv_rows(statement: DataFrame, employees: DataFrame, key: Sequence[str] = ("employee_id",)) -> DataFrame:
    """Statement rows as printed strings behind the ``key`` columns, ordered by these, time and id.

    Name, shift times and the three rates print as stored; a row without a punch
    prints '-' for time and action; flags print Yes or No.
    """
    names = employees.select(
        F.col("id").alias("employee_id"), "name", "start_time", "end_time"
    )
    df = statement.join(names, "employee_id", "left").orderBy(*key, "ts", "attendance_id")
    no_punch = F.col("attendance_id").isNull()
    values = [
        _as_text("name"),
        money_text(F.col("hourly_rate")),
        _as_text("start_time"),
        _as_text("end_time"),
        _as_text("ot_rate"),
        _as_text("holiday_rate"),
        _as_text("tax_rate"),
        F.when(no_punch, F.lit("-")).otherwise(F.coalesce(F.date_format("ts", "yyyy-MM-dd HH:mm:ss"), F.lit(""))),
        F.when(no_punch, F.lit("-")).otherwise(F.coalesce(F.col("action"), F.lit(""))),
        money_text(F.col("row_overtime_hours")),
        money_text(F.col("row_holiday_hours")),
        _yes_no(F.col("is_holiday")),
        _yes_no(F.col("is_sunday")),
        money_text(F.col("total_advance")),
        money_text(F.col("gross")),
        money_text(F.col("epf_employee")),
        money_text(F.col("epf_employer")),
        money_text(F.col("etf_employer")),
        money_text(F.col("tax")),
        money_text(F.col("net")),
    ]
    return df.select(
        *key, *[v.alias(h) for v, h in zip(values, STATEMENT_CSV_HEADER)]
    )
