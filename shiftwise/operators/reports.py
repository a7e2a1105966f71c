"""Listings, rankings and summaries over the stored tables."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.functions.clock import epoch_seconds, is_sunday, ntz
from shiftwise.functions.periods import in_period, within
from shiftwise.functions.geo import SITE_LAT, SITE_LNG, SITE_RADIUS_KM, haversine_km, located
from shiftwise.functions.numbers import HOURS2, hours_from_seconds, zero
from shiftwise.operators.attendance import ATTENDANCE_COLUMNS, shift_pairs
from shiftwise.operators.broadcast import with_single_row
from shiftwise.operators.ranking import global_rank, top_k_per_key


def employee_profiles(employees: DataFrame, ids: DataFrame | None = None, role: str | None = "employee") -> DataFrame:
    """Pay terms copied as stored, of accounts with ``role`` (None: any role), optionally only ``ids``.

    ``ids`` is a DataFrame with an ``employee_id`` column.
    """
    rows = employees if role is None else employees.where(F.col("role") == role)
    if ids is not None:
        rows = rows.join(ids.select(F.col("employee_id").alias("id")), "id", "left_semi")
    return rows.select(
        "id", "username", "name", "hourly_rate", "start_time", "end_time", "ot_rate", "holiday_rate", "tax_rate"
    )


def of_employees(rows: DataFrame, ids: DataFrame | None) -> DataFrame:
    """The rows of the employees in ``ids`` (a DataFrame with ``employee_id``); all rows without it."""
    return rows if ids is None else rows.join(ids.select("employee_id"), "employee_id", "left_semi")


def _names(employees: DataFrame) -> DataFrame:
    return employees.select(F.col("id").alias("employee_id"), "name")


def location_label(lat, lng) -> F.Column:
    """'Lat: x, Lng: y' with 6 decimals and comma thousands, or '-' without a location."""
    return F.when(
        located(lat, lng),
        F.concat(F.lit("Lat: "), F.format_number(lat, 6), F.lit(", Lng: "), F.format_number(lng, 6)),
    ).otherwise(F.lit("-"))


def attendance_history(attendance: DataFrame, employees: DataFrame, bounds=None,
                       ids: DataFrame | None = None) -> DataFrame:
    """Attendance with names and a location label, ranked newest first.

    ``bounds`` (inclusive whole-day range) applies only when given; ``ids``
    (a DataFrame with ``employee_id``) limits the employees.
    """
    rows = of_employees(attendance, ids)
    if bounds is not None:
        lo, hi = bounds
        rows = rows.where(within(F.col("ts"), bounds))
    rows = rows.join(_names(employees), "employee_id", "inner").select(
        "id", "employee_id", "name", "ts", "action", "overtime_hours", "holiday_hours", "is_holiday", "is_sunday",
        location_label(F.col("latitude"), F.col("longitude")).alias("location"),
    )
    return global_rank(rows, [F.col("ts").desc(), F.col("id").desc()])


def leave_register(leaves: DataFrame, employees: DataFrame) -> DataFrame:
    rows = leaves.join(_names(employees), "employee_id", "inner").select(
        "id", "employee_id", "name", "start_date", "end_date", "type", "status"
    )
    return global_rank(rows, [F.col("start_date").desc_nulls_last(), F.col("id").desc()])


def advance_register(advances: DataFrame, employees: DataFrame) -> DataFrame:
    rows = advances.join(_names(employees), "employee_id", "inner").select(
        "id", "employee_id", "name", "amount", "request_date", "status"
    )
    return global_rank(rows, [F.col("request_date").desc_nulls_last(), F.col("id").desc()])


def payout_register(payouts: DataFrame, employees: DataFrame) -> DataFrame:
    rows = payouts.join(_names(employees), "employee_id", "inner").select(
        "id", "employee_id", "name", "amount", "payout_date", "status"
    )
    return global_rank(rows, [F.col("payout_date").desc_nulls_last(), F.col("id").desc()])


def holiday_calendar(holidays: DataFrame) -> DataFrame:
    return global_rank(
        holidays.select("id", "holiday_date", "description"),
        [F.col("holiday_date").desc_nulls_last(), F.col("id").desc()],
    )


def recent_rows(df: DataFrame, order_col: str, k: int, columns: list[str]) -> DataFrame:
    """Each employee's k latest rows by ``order_col`` (nulls last), then id, with an int rank."""
    rows = df.where(F.col("employee_id").isNotNull())
    ranked = top_k_per_key(rows, "employee_id", [F.col(order_col).desc_nulls_last(), F.col("id").desc()], k)
    return ranked.select("employee_id", F.col("rank").cast("int").alias("rank"), *columns)


def recent_attendance(attendance: DataFrame, k: int = 10) -> DataFrame:
    return recent_rows(attendance, "ts", k, [c for c in ATTENDANCE_COLUMNS if c != "employee_id"])


def recent_leaves(leaves: DataFrame, k: int = 5) -> DataFrame:
    return recent_rows(leaves, "start_date", k, ["id", "start_date", "end_date", "type", "status"])


def recent_advances(advances: DataFrame, k: int = 5) -> DataFrame:
    return recent_rows(advances, "request_date", k, ["id", "amount", "request_date", "status"])


def company_summary(employees: DataFrame, advances: DataFrame, payouts: DataFrame) -> DataFrame:
    """Employee count, approved advances and completed payouts, whoever the employee."""
    n = employees.agg(F.count(F.when(F.col("role") == "employee", 1)).alias("total_employees"))
    adv = advances.agg(
        F.coalesce(F.sum(F.when(F.col("status") == "approved", F.col("amount"))), F.lit(0))
        .cast("decimal(20,2)")
        .alias("total_advances")
    )
    pay = payouts.agg(
        F.coalesce(F.sum(F.when(F.col("status") == "completed", F.col("amount"))), F.lit(0))
        .cast("decimal(20,2)")
        .alias("total_payouts")
    )
    return with_single_row(with_single_row(n, adv), pay)


def clock_status(attendance: DataFrame) -> DataFrame:
    """Per employee: latest action and ts by (ts, id), and the latest clock-in time.

    A row without a time is never the latest while the employee has timed rows.
    """
    pos = F.struct("ts", "id")
    return (
        attendance.where(F.col("employee_id").isNotNull())
        .groupBy("employee_id")
        .agg(
            F.max_by("action", pos).alias("last_action"),
            F.max(pos).alias("_last"),
            F.max(F.when(F.col("action") == "in", F.col("ts"))).alias("last_in_ts"),
        )
        .select("employee_id", "last_action", F.col("_last.ts").alias("last_ts"), "last_in_ts")
    )


def daily_hours(attendance: DataFrame) -> DataFrame:
    """Per employee and clock-out date: paired shifts, their hours and stored hours."""
    pairs = shift_pairs(attendance, keep=("overtime_hours", "holiday_hours"))
    return (
        pairs.where(F.col("out_ts").isNotNull())
        .groupBy("employee_id", F.to_date("out_ts").alias("work_date"))
        .agg(
            F.count("in_id").alias("shifts"),
            F.sum("duration_seconds").alias("_s"),
            F.sum(zero(F.col("overtime_hours"))).alias("overtime_hours"),
            F.sum(zero(F.col("holiday_hours"))).alias("holiday_hours"),
        )
        .select(
            "employee_id",
            "work_date",
            "shifts",
            hours_from_seconds(F.col("_s")).alias("paired_hours"),
            F.col("overtime_hours").cast(HOURS2).alias("overtime_hours"),
            F.col("holiday_hours").cast(HOURS2).alias("holiday_hours"),
        )
    )


def open_shifts(attendance: DataFrame, at: datetime, limit_hours: int = 16) -> DataFrame:
    """Employees whose latest punch at ``at`` is a clock-in older than ``limit_hours``."""
    rows = attendance.where((F.col("ts") <= ntz(at)) & F.col("employee_id").isNotNull())
    pos = F.struct("ts", "id")
    last = rows.groupBy("employee_id").agg(F.max_by(F.struct("ts", "id", "action"), pos).alias("_l"))
    at_lit = ntz(at)
    open_s = F.timestamp_diff("SECOND", F.col("_l.ts"), at_lit)
    return last.where(
        (F.col("_l.action") == "in") & (F.col("_l.ts") < ntz(at - timedelta(hours=limit_hours)))
    ).select("employee_id", F.col("_l.id").alias("in_id"), F.col("_l.ts").alias("in_ts"), open_s.alias("open_seconds"))


def approved_leave_dates(leaves: DataFrame, start: date, end: date) -> DataFrame:
    """(employee_id, type, leave_date) for approved leaves, dates clipped to [start, end].

    Clipping before exploding bounds each leave to the report range, however long it is.
    """
    ok = (
        (F.col("status") == "approved")
        & F.col("employee_id").isNotNull()
        & F.col("start_date").isNotNull()
        & F.col("end_date").isNotNull()
        & (F.col("start_date") <= F.col("end_date"))
    )
    lo = F.greatest(F.col("start_date"), F.lit(start))
    hi = F.least(F.col("end_date"), F.lit(end))
    return (
        leaves.where(ok)
        .where(lo <= hi)
        .select(
            "employee_id",
            F.coalesce(F.col("type"), F.lit("paid")).alias("type"),
            F.explode(F.sequence(lo, hi)).alias("leave_date"),
        )
    )


def leave_days(leaves: DataFrame, start: date, end: date) -> DataFrame:
    """Approved leave days per employee and type in [start, end]; overlaps count once per day."""
    return (
        approved_leave_dates(leaves, start, end)
        .groupBy("employee_id", "type")
        .agg(F.countDistinct("leave_date").alias("days"))
    )


def absence_days(employees: DataFrame, attendance: DataFrame, leaves: DataFrame, holidays: DataFrame,
                 start: date, end: date) -> DataFrame:
    """(employee, working day) pairs with no attendance and no approved leave that day.

    Working days are Monday to Friday in [start, end] and not listed as holidays.
    Each employee row generates the range's dates itself (the result is one row per
    employee and working day by definition); listed holidays, attendance days and
    approved leave days are then removed with anti joins.
    """
    staff = employees.where(F.col("role") == "employee").select(F.col("id").alias("employee_id"))
    days = staff.select("employee_id", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("absence_date"))
    days = days.where(F.dayofweek("absence_date").between(2, 6))
    listed = F.broadcast(
        holidays.where(F.col("holiday_date").isNotNull()).select(F.col("holiday_date").alias("absence_date")).distinct()
    )
    lo, hi = datetime.combine(start, datetime.min.time()), datetime.combine(end + timedelta(days=1), datetime.min.time())
    present = (
        attendance.where(in_period(F.col("ts"), (lo, hi)) & F.col("employee_id").isNotNull())
        .select("employee_id", F.to_date("ts").alias("absence_date"))
        .distinct()
    )
    on_leave = approved_leave_dates(leaves, start, end).select(
        "employee_id", F.col("leave_date").alias("absence_date")
    ).distinct()
    return (
        days.join(listed, "absence_date", "left_anti")
        .join(present, ["employee_id", "absence_date"], "left_anti")
        .join(on_leave, ["employee_id", "absence_date"], "left_anti")
        .select("employee_id", "absence_date")
    )


def stale_requests(leaves: DataFrame, advances: DataFrame, payouts: DataFrame, as_of: date,
                   max_days: int = 14) -> DataFrame:
    """Pending leaves, advances and payouts older than ``max_days`` at ``as_of``."""
    items = (
        leaves.where(F.col("status") == "pending").select(
            F.lit("leaves").alias("table_name"), "id", "employee_id", F.col("start_date").alias("item_date")
        )
        .unionByName(
            advances.where(F.col("status") == "pending").select(
                F.lit("advance_payments").alias("table_name"), "id", "employee_id", F.col("request_date").alias("item_date")
            )
        )
        .unionByName(
            payouts.where(F.col("status") == "pending").select(
                F.lit("payouts").alias("table_name"), "id", "employee_id", F.to_date("payout_date").alias("item_date")
            )
        )
    )
    age = F.datediff(F.lit(as_of), F.col("item_date"))
    return items.where(F.col("item_date").isNotNull()).withColumn("age_days", age.cast("int")).where(
        F.col("age_days") > max_days
    )


def overtime_ranking(employees: DataFrame, attendance: DataFrame, bounds, k: int = 10) -> DataFrame:
    """The k employees with most stored overtime in the period (ties by employee id)."""
    lo, hi = bounds
    ot = (
        attendance.where(in_period(F.col("ts"), bounds))
        .groupBy("employee_id")
        .agg(F.sum("overtime_hours").alias("_ot"))
    )
    staff = employees.where(F.col("role") == "employee").select(F.col("id").alias("employee_id"))
    totals = staff.join(ot, "employee_id", "left").select(
        "employee_id", zero(F.col("_ot")).cast(HOURS2).alias("overtime_hours")
    )
    top = totals.orderBy(F.col("overtime_hours").desc(), F.col("employee_id").asc()).limit(k)
    w = Window.orderBy(F.col("overtime_hours").desc(), F.col("employee_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "employee_id", "overtime_hours")


def holiday_work_report(attendance: DataFrame, holidays: DataFrame) -> DataFrame:
    """Per date with holiday clock-outs: employees, holiday hours, listed and Sunday flags."""
    outs = attendance.where((F.col("action") == "out") & F.coalesce(F.col("is_holiday"), F.lit(False))).withColumn(
        "work_date", F.to_date("ts")
    )
    listed = F.broadcast(
        holidays.where(F.col("holiday_date").isNotNull())
        .select(F.col("holiday_date").alias("work_date"))
        .distinct()
        .withColumn("listed", F.lit(True))
    )
    return (
        outs.groupBy("work_date")
        .agg(
            F.countDistinct("employee_id").alias("employees"),
            F.coalesce(F.sum("holiday_hours"), F.lit(0)).cast(HOURS2).alias("holiday_hours"),
        )
        .where(F.col("work_date").isNotNull())
        .join(listed, "work_date", "left")
        .select(
            "work_date",
            F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
            is_sunday(F.col("work_date")).alias("is_sunday"),
            "employees",
            "holiday_hours",
        )
    )


def leave_overlaps(leaves: DataFrame) -> DataFrame:
    """Pairs of one employee's leaves (not rejected) whose inclusive date ranges overlap.

    Interval join by month: each leave is listed under every month it touches, and pairs are
    formed inside an (employee, month) bucket.  A pair is kept only in the first month it
    shares, so it appears once without a distinct step.
    """
    ok = (
        F.col("employee_id").isNotNull()
        & F.col("start_date").isNotNull()
        & F.col("end_date").isNotNull()
        & (F.col("start_date") <= F.col("end_date"))
        & ~F.coalesce(F.col("status") == "rejected", F.lit(False))
    )
    rows = leaves.where(ok).select("id", "employee_id", "start_date", "end_date")
    months = F.sequence(F.trunc("start_date", "month"), F.trunc("end_date", "month"), F.expr("INTERVAL 1 MONTH"))
    b = rows.withColumn("_month", F.explode(months))
    a = b.alias("a")
    c = b.alias("c")
    joined = a.join(
        c,
        (F.col("a.employee_id") == F.col("c.employee_id"))
        & (F.col("a._month") == F.col("c._month"))
        & (F.col("a.id") < F.col("c.id")),
    )
    first_shared = F.greatest(F.col("a.start_date"), F.col("c.start_date"))
    last_shared = F.least(F.col("a.end_date"), F.col("c.end_date"))
    return joined.where((F.col("a._month") == F.trunc(first_shared, "month")) & (first_shared <= last_shared)).select(
        F.col("a.employee_id").alias("employee_id"),
        F.col("a.id").alias("first_id"),
        F.col("c.id").alias("second_id"),
        (F.datediff(last_shared, first_shared) + 1).cast("int").alias("overlap_days"),
    )


def late_punches(punches: DataFrame, limit_seconds: int = 3600) -> DataFrame:
    """Distinct punches that arrived more than ``limit_seconds`` after they were made."""
    micros = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("received_at"))
    return (
        punches.where(micros > F.lit(limit_seconds * 1_000_000))
        .dropDuplicates(["id"])
        .select("id", "employee_id", "ts", "received_at", F.floor(micros / 1_000_000).cast("bigint").alias("delay_seconds"))
    )


def geofence_violation_summary(punches: DataFrame, site_lat: float = SITE_LAT, site_lng: float = SITE_LNG,
                               radius_km: float = SITE_RADIUS_KM) -> DataFrame:
    """Per employee with off-site punches: located and outside counts, farthest distance, share."""
    rows = punches.where(
        F.col("employee_id").isNotNull() & located(F.col("latitude"), F.col("longitude"))
    ).dropDuplicates(["id"])
    rows = rows.withColumn("_d", haversine_km(F.col("latitude"), F.col("longitude"), site_lat, site_lng))
    agg = rows.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("located_punches"),
        F.count(F.when(F.col("_d") > radius_km, 1)).alias("outside_punches"),
        F.max("_d").alias("max_distance_km"),
    )
    return agg.where(F.col("outside_punches") > 0).withColumn(
        "outside_share", F.col("outside_punches") / F.col("located_punches")
    )


def duplicate_punches(punches: DataFrame) -> DataFrame:
    """Redelivered ids (copies = rows with the id) and double taps (distinct ids sharing
    employee, second and action; copies = ids in the group)."""
    redelivered = (
        punches.groupBy("id")
        .agg(F.count(F.lit(1)).alias("copies"), F.first("employee_id").alias("employee_id"), F.first("ts").alias("ts"))
        .where(F.col("copies") > 1)
        .select(F.lit("redelivered").alias("kind"), "id", "employee_id", "ts", "copies")
    )
    distinct = punches.dropDuplicates(["id"]).where(F.col("employee_id").isNotNull() & F.col("action").isNotNull())
    distinct = distinct.withColumn("_second", F.floor(epoch_seconds(F.col("ts"))))
    groups = (
        distinct.groupBy("employee_id", "_second", "action")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
    taps = distinct.join(groups, ["employee_id", "_second", "action"]).select(
        F.lit("double_tap").alias("kind"), "id", "employee_id", "ts", "copies"
    )
    return redelivered.unionByName(taps)


def weekly_overtime_cost(attendance: DataFrame, employees: DataFrame) -> DataFrame:
    """Per employee and week (starting Monday): stored overtime and holiday hours and their pay.

    overtime_cost = overtime hours x hourly rate x OT multiplier and holiday_cost =
    holiday hours x hourly rate x holiday multiplier, at the current pay terms —
    the overtime and holiday parts of gross pay, for budget tracking by week.
    Only employees with the employee role; null hours and rates count 0.
    """
    terms = employees.where(F.col("role") == "employee").select(
        F.col("id").alias("employee_id"), "hourly_rate", "ot_rate", "holiday_rate"
    )
    weekly = (
        attendance.where(F.col("employee_id").isNotNull() & F.col("ts").isNotNull())
        .groupBy("employee_id", F.trunc(F.to_date("ts"), "week").alias("week_start"))
        .agg(
            F.sum(zero(F.col("overtime_hours"))).alias("_ot"),
            F.sum(zero(F.col("holiday_hours"))).alias("_hol"),
        )
    )
    rate = zero(F.col("hourly_rate"))
    return weekly.join(terms, "employee_id").select(
        "employee_id",
        "week_start",
        F.col("_ot").cast(HOURS2).alias("overtime_hours"),
        F.col("_hol").cast(HOURS2).alias("holiday_hours"),
        F.round(F.col("_ot") * rate * zero(F.col("ot_rate")), 2).cast("decimal(20,2)").alias("overtime_cost"),
        F.round(F.col("_hol") * rate * zero(F.col("holiday_rate")), 2).cast("decimal(20,2)").alias("holiday_cost"),
    )
