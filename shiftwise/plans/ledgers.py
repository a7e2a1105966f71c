"""Ledger and table maintenance jobs: each publishes new snapshots and lists refusals.

Changed tables go to the folder ``out``, by default a new one; see ``sources.tables`` for how
later jobs read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.operators import ledgers as m
from shiftwise.operators.attendance import monthly_clock_ins
from shiftwise.session import mark_complete, run_dir
from shiftwise.sources.schemas import ADVANCE_STATUSES, LEAVE_STATUSES, schema
from shiftwise.sources.sinks import read_table, write_replace, write_table
from shiftwise.sources.tables import Tables, appended_path, change_path, table_path


def _publish(spark: SparkSession, df: DataFrame, path: str, out: str) -> DataFrame:
    """Write the last table of a job's folder ``out``, mark the folder complete and read the table."""
    write_table(df, path)
    mark_complete(spark, out)
    return read_table(spark, path)


def set_leave_status(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Apply leave status changes by leave id; the last valid change wins."""
    t = Tables(spark, data_dir)
    out = out or run_dir(spark, "set_leave_status")
    write_table(m.refused_changes(t.status_changes, "leave", LEAVE_STATUSES), f"{out}/refused_changes")
    return _publish(spark, m.set_leave_status(t.leaves, t.status_changes), table_path(out, "leaves"), out)


def set_advance_status(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Apply advance status changes by advance id; the last valid change wins."""
    t = Tables(spark, data_dir)
    out = out or run_dir(spark, "set_advance_status")
    write_table(m.refused_changes(t.status_changes, "advance", ADVANCE_STATUSES), f"{out}/refused_changes")
    changed = m.set_advance_status(t.advance_payments, t.status_changes)
    return _publish(spark, changed, table_path(out, "advance_payments"), out)


def confirm_payouts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Move confirmed pending payouts to completed; repeating a confirmation changes nothing."""
    t = Tables(spark, data_dir)
    out = out or run_dir(spark, "confirm_payouts")
    write_table(m.refused_changes(t.status_changes, "payout", ("completed",)), f"{out}/refused_changes")
    return _publish(spark, m.confirm_payouts(t.payouts, t.status_changes), table_path(out, "payouts"), out)


def submit_leaves(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Append leave requests as pending leaves (new ids), listing refused requests."""
    t = Tables(spark, data_dir)
    out = out or run_dir(spark, "submit_leaves")
    decided = m.submit_leaves(t.staff_requests, t.employees)
    accepted = decided.where(F.col("reason").isNull())
    write_table(decided.where(F.col("reason").isNotNull()).select("request_id", "employee_id", "reason"),
                f"{out}/refused_requests")
    rows = m.next_ids(accepted, t.leaves)
    rows = rows.select("id", "employee_id", "start_date", "end_date", "type", "status", "request_id")
    return _publish(spark, rows, appended_path(out, "leaves"), out).select(
        "request_id", "employee_id", "start_date", "end_date", "type", "status"
    )


def submit_advances(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Append advance requests as pending advances (new ids), refusing non-positive amounts."""
    t = Tables(spark, data_dir)
    out = out or run_dir(spark, "submit_advances")
    decided = m.submit_advances(t.staff_requests, t.employees)
    accepted = decided.where(F.col("reason").isNull())
    write_table(decided.where(F.col("reason").isNotNull()).select("request_id", "employee_id", "reason"),
                f"{out}/refused_requests")
    rows = m.next_ids(accepted, t.advance_payments)
    rows = rows.select("id", "employee_id", "amount", "request_date", "status", "request_id")
    return _publish(spark, rows, appended_path(out, "advance_payments"), out).select(
        "request_id", "employee_id", "amount", "request_date", "status"
    )


def settle_advances(spark: SparkSession, data_dir: str, as_of="2025-12-20", out: str | None = None) -> DataFrame:
    """Mark approved advances deducted where the month-to-date net covers them; publish the table."""
    from shiftwise.plans.payroll import payslip_pay

    t = Tables(spark, data_dir)
    settled = m.settle_advances(t.advance_payments, payslip_pay(t, t.advance_payments, as_of))
    out = out or run_dir(spark, "settle_advances")
    return _publish(spark, settled, table_path(out, "advance_payments"), out)


def monthly_close_sequence(
    spark: SparkSession, data_dir: str, month_ends=("2025-11-30", "2025-12-31"), out: str | None = None
) -> DataFrame:
    """Close months in order: payslips, then settlement, carrying settled advances forward.

    After each month the new advance table is published as a change that later jobs see; a run
    restarted on the same ``out`` folder resumes after the last closed month.  Attendance is read
    whole once, for the latest clock-ins by month; each month's pay then reads that month alone.
    """
    from shiftwise.functions.periods import as_date
    from shiftwise.plans.payroll import payslip_pay
    from shiftwise.session import committed

    t = Tables(spark, data_dir)
    out = out or run_dir(spark, "monthly_close_sequence")
    advances = t.advance_payments
    clock_ins = None
    results = []
    for k, month_end in enumerate(month_ends):
        d = as_date(month_end).isoformat()
        month_dir = change_path(out, k)
        if not committed(spark, month_dir):
            if clock_ins is None:
                path = f"{run_dir(spark, 'monthly_close_sequence')}/clock_ins"
                clock_ins = read_table(spark, write_table(monthly_clock_ins(t.attendance), path))
            pay_rows = payslip_pay(t, advances, d, clock_ins=clock_ins)
            settled = (F.col("advance") > 0) & (F.col("_net") >= F.col("advance"))
            summary = pay_rows.select(
                F.lit(as_date(month_end)).alias("month_end"),
                "employee_id",
                F.col("advance").cast("decimal(20,2)").alias("advance"),
                "net",
                settled.alias("settled"),
            )
            write_replace(summary, f"{month_dir}/payslips")
            write_replace(m.settle_advances(advances, pay_rows), table_path(month_dir, "advance_payments"))
            mark_complete(spark, month_dir)
        advances = read_table(spark, table_path(month_dir, "advance_payments"), schema("advance_payments"))
        results.append(f"{month_dir}/payslips")
    return spark.read.parquet(*results)


def seed_defaults(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Add the three default rates and the admin account where absent; never reset values."""
    t = Tables(spark, data_dir)
    out = out or run_dir(spark, "seed_defaults")
    settings, employees = m.seed_defaults(t.settings, t.employees)
    write_table(employees, table_path(out, "employees"))
    return _publish(spark, settings, table_path(out, "settings"), out).select("setting_name", "setting_value")


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row that breaks a key, uniqueness, foreign key, value, length or not-null rule."""
    from shiftwise.operators.constraints import check_constraints as check

    t = Tables(spark, data_dir)
    names = ["employees", "attendance", "holidays", "settings", "leaves", "advance_payments", "payouts"]
    return check({n: getattr(t, n) for n in names})


def apply_rate_changes(spark: SparkSession, data_dir: str, changes: DataFrame, out: str | None = None) -> DataFrame:
    """Insert or overwrite rates by name from ``changes`` (request_id, setting_name, setting_value)."""
    t = Tables(spark, data_dir)
    merged = m.upsert_settings(t.settings, changes)
    stored = merged.where(F.col("id").isNotNull())
    new = merged.where(F.col("id").isNull()).drop("id").join(
        changes.groupBy("setting_name").agg(F.max("request_id").alias("request_id")), "setting_name"
    )
    new = m.next_ids(new, t.settings).select("id", "setting_name", "setting_value")
    out = out or run_dir(spark, "upsert_settings")
    snap = _publish(spark, stored.unionByName(new), table_path(out, "settings"), out)
    return snap.select("setting_name", "setting_value")


def apply_new_employees(spark: SparkSession, data_dir: str, requests: DataFrame, out: str | None = None) -> DataFrame:
    """Onboard a batch of new employees; returns the accepted rows keyed by request id."""
    t = Tables(spark, data_dir)
    out = out or run_dir(spark, "onboard_employees")
    decided = m.onboard_employees(t.employees, requests)
    write_table(decided.where(F.col("reason").isNotNull()).select("request_id", "username", "reason"),
                f"{out}/refused_requests")
    accepted = m.next_ids(decided.where(F.col("reason").isNull()).drop("reason"), t.employees)
    snap = _publish(spark, accepted, appended_path(out, "employees"), out)
    return snap.select("request_id", "username", "name", "role", "hourly_rate", "start_time", "end_time",
                       "ot_rate", "holiday_rate", "tax_rate")


def apply_employee_changes(spark: SparkSession, data_dir: str, changes: DataFrame, out: str | None = None) -> DataFrame:
    """Change shift times, multipliers and tax for non-admins; publish the employees snapshot."""
    t = Tables(spark, data_dir)
    out = out or run_dir(spark, "update_employees")
    return _publish(spark, m.update_employees(t.employees, changes), table_path(out, "employees"), out)


def apply_deletions(spark: SparkSession, data_dir: str, ids: DataFrame, out: str | None = None) -> DataFrame:
    """Delete employees with their child rows; publish the five snapshots together.

    Readers skip the folder until it is marked complete, after the last of the five, so
    nobody sees a partial deletion.
    """
    t = Tables(spark, data_dir)
    names = ["employees", "attendance", "leaves", "advance_payments", "payouts"]
    out = out or run_dir(spark, "delete_employees")
    snaps = m.delete_employees({n: getattr(t, n) for n in names}, ids)
    for n in names:
        write_table(snaps[n], table_path(out, n))
    mark_complete(spark, out)
    parts = [read_table(spark, table_path(out, n)).select(F.lit(n).alias("table_name"), "id") for n in names]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def apply_new_holidays(spark: SparkSession, data_dir: str, new: DataFrame, out: str | None = None) -> DataFrame:
    """Add holiday dates with escaped descriptions, refusing dates already listed."""
    t = Tables(spark, data_dir)
    out = out or run_dir(spark, "add_holidays")
    decided = m.add_holidays(t.holidays, new)
    write_table(decided.where(F.col("reason").isNotNull()), f"{out}/refused_requests")
    accepted = m.next_ids(decided.where(F.col("reason").isNull()).drop("reason"), t.holidays)
    snap = t.holidays.unionByName(accepted.select("id", "holiday_date", "description"))
    return _publish(spark, snap, table_path(out, "holidays"), out).select("holiday_date", "description")


def conform_attendance(spark: SparkSession, extracts: list[DataFrame]) -> DataFrame:
    """Read attendance extracts of any age into the current schema with its defaults."""
    from shiftwise.sources.tables import conform_schema

    parts = [conform_schema(e, "attendance") for e in extracts]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result
