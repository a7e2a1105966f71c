"""Hours, gross-to-net pay, ledger totals and the pay reports built from them.

Formulas (all amounts exact decimals, rounded half up to cents only at output):

    gross        = hourly_rate * (regular + overtime * ot_rate + holiday * holiday_rate)
    epf_employee = gross * epf_employee_rate / 100     tax = gross * tax_rate / 100
    epf_employer = gross * epf_employer_rate / 100     etf_employer = gross * etf_rate / 100
    net          = gross - epf_employee - tax - advance [- payout]

Regular hours cover the whole shift, overtime included, so overtime is paid at
1 + ot_rate; this is the established pay rule and loses the company money on
every overtime hour.  Employer contributions are reported but never deducted.
Null rates and hours count as 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.functions.clock import seconds_between
from shiftwise.functions.periods import in_period, within
from shiftwise.functions.numbers import EXACT, HOURS2, MONEY, hours_from_seconds, money, percent_of, zero
from shiftwise.operators.attendance import with_last_in
from shiftwise.operators.broadcast import with_single_row
from shiftwise.operators.sequence import busy_keys, time_slot

# Contribution rates in percent used when settings do not name them.
DEFAULT_RATES = {"etf_rate": "3.00", "epf_employee_rate": "8.00", "epf_employer_rate": "12.00"}

MONEY_COLUMNS = ["gross", "epf_employee", "epf_employer", "etf_employer", "tax"]


def contribution_rates(settings: DataFrame) -> DataFrame:
    """One row holding the three rates by exact name, defaults 3, 8 and 12 where absent.

    Broadcastable by construction: a global aggregate is exactly one row.
    """
    aggs = []
    for name, default in DEFAULT_RATES.items():
        named = F.col("setting_name") == name
        value = F.max_by(F.when(named, F.col("setting_value")), F.when(named, F.col("id")))
        aggs.append(F.coalesce(value, F.lit(default).cast("decimal(5,2)")).cast("decimal(5,2)").alias(name))
    return settings.agg(*aggs)


def approved_advances(advances: DataFrame, start=None, end=None) -> DataFrame:
    """Sum of approved advances per employee: all time, or request_date within [start, end]."""
    rows = advances.where(F.col("status") == "approved")
    if start is not None:
        rows = rows.where(F.col("request_date").between(F.lit(start), F.lit(end)))
    return rows.groupBy("employee_id").agg(F.sum("amount").alias("advance"))


def completed_payouts(payouts: DataFrame) -> DataFrame:
    """Sum of completed payouts per employee, all time."""
    return payouts.where(F.col("status") == "completed").groupBy("employee_id").agg(F.sum("amount").alias("payout"))


def period_hours(
    attendance: DataFrame, bounds: tuple[datetime, datetime], clock_ins: DataFrame | None = None
) -> DataFrame:
    """Per employee over ``lo <= ts < hi``: paired regular seconds, stored hours, last punches.

    Regular time pairs each in-period clock-out carrying neither day flag with the
    latest strictly earlier clock-in of any date (pair first, then filter), so a
    shift that began before the period counts in full.  Stored overtime and
    holiday hours are summed over all in-period rows.  ``clock_ins`` (see ``monthly_clock_ins``)
    spares the attendance of earlier months.
    """
    lo, hi = bounds
    rows = with_last_in(
        attendance, since=lo, before=hi, keep=("overtime_hours", "holiday_hours"), clock_ins=clock_ins)
    return rows.groupBy("employee_id").agg(*hour_sums())


def hour_sums() -> list[Column]:
    """Sums and last punches over rows of ``with_last_in``, all in one aggregate."""
    is_out = F.col("action") == "out"
    regular = F.when(
        is_out & ~F.col("is_holiday") & ~F.col("is_sunday"), seconds_between(F.col("last_in.ts"), F.col("ts"))
    )
    return [
        F.sum(regular).alias("regular_seconds"),
        F.sum("overtime_hours").alias("overtime_hours"),
        F.sum("holiday_hours").alias("holiday_hours"),
        F.max(F.when(F.col("action") == "in", F.col("ts"))).alias("last_clock_in"),
        F.max(F.when(is_out, F.col("ts"))).alias("last_clock_out"),
    ]


def gross_to_net(df: DataFrame, rates: DataFrame, deduct_payout: bool) -> DataFrame:
    """Add exact ``_gross`` ... ``_net`` and their rounded output columns.

    ``df`` carries regular_hours (4 places), overtime_hours, holiday_hours,
    hourly_rate, ot_rate, holiday_rate, tax_rate, advance and, when
    ``deduct_payout``, payout.
    """
    df = with_single_row(df, rates)
    hours = (
        zero(F.col("regular_hours"))
        + zero(F.col("overtime_hours")) * zero(F.col("ot_rate"))
        + zero(F.col("holiday_hours")) * zero(F.col("holiday_rate"))
    )
    gross = (zero(F.col("hourly_rate")) * hours).cast(EXACT)
    df = df.withColumn("_gross", gross)
    g = F.col("_gross")
    epf = percent_of(g, F.col("epf_employee_rate"))
    tax = percent_of(g, F.col("tax_rate"))
    before_payout = g - epf - tax - zero(F.col("advance"))
    net = before_payout - zero(F.col("payout")) if deduct_payout else before_payout
    df = df.withColumns({
        "_epf_employee": epf,
        "_epf_employer": percent_of(g, F.col("epf_employer_rate")),
        "_etf_employer": percent_of(g, F.col("etf_rate")),
        "_tax": tax,
        "_net_before_payout": before_payout,
        "_net": net,
    })
    df = df.withColumns({c: money(F.col(f"_{c}")) for c in MONEY_COLUMNS + ["net"]})
    return df.drop("etf_rate", "epf_employee_rate", "epf_employer_rate")


def pay_terms(employees: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Employees with role exactly 'employee' and their pay terms, optionally only ``ids``."""
    rows = employees.where(F.col("role") == "employee")
    if ids is not None:
        rows = rows.join(ids.select(F.col("employee_id").alias("id")), "id", "left_semi")
    return rows.select(
        F.col("id").alias("employee_id"),
        "name",
        "hourly_rate",
        "start_time",
        "end_time",
        "ot_rate",
        "holiday_rate",
        "tax_rate",
    )


def pay_over_period(
    employees: DataFrame,
    attendance: DataFrame,
    settings: DataFrame,
    advances: DataFrame,
    payouts: DataFrame | None,
    bounds: tuple[datetime, datetime],
    ids: DataFrame | None = None,
    clock_ins: DataFrame | None = None,
) -> DataFrame:
    """Pay of every employee (or of ``ids``) over ``bounds``: terms, hours, totals and gross to net.

    Ledgers are aggregated to one row per employee before they are joined, so no
    join multiplies rows.
    """
    hours = period_hours(attendance, bounds, clock_ins)
    df = pay_terms(employees, ids).join(hours, "employee_id", "left").join(
        approved_advances(advances), "employee_id", "left"
    )
    if payouts is not None:
        df = df.join(completed_payouts(payouts), "employee_id", "left")
    filled = {
        "regular_hours": hours_from_seconds(F.col("regular_seconds")),
        "overtime_hours": zero(F.col("overtime_hours")).cast(HOURS2),
        "holiday_hours": zero(F.col("holiday_hours")).cast(HOURS2),
        "advance": zero(F.col("advance")),
    }
    if payouts is not None:
        filled["payout"] = zero(F.col("payout"))
    df = df.withColumns(filled)
    return gross_to_net(df, contribution_rates(settings), deduct_payout=payouts is not None)


REGISTER_COLUMNS = [
    "employee_id",
    "name",
    "hourly_rate",
    "start_time",
    "end_time",
    "ot_rate",
    "holiday_rate",
    "tax_rate",
    "regular_hours",
    "overtime_hours",
    "holiday_hours",
    "last_clock_in",
    "last_clock_out",
    "gross",
    "epf_employee",
    "epf_employer",
    "etf_employer",
    "tax",
    "advance",
    "payout",
    "net",
]


def register_rows(pay: DataFrame) -> DataFrame:
    """The register's columns from ``pay_over_period`` output with payouts."""
    return pay.withColumns({"advance": money(F.col("advance")), "payout": money(F.col("payout"))}).select(
        *REGISTER_COLUMNS
    )


def payslip_rows(pay: DataFrame) -> DataFrame:
    """Payslip columns from ``pay_over_period`` output without payouts.

    progress_pct = min(100, (regular + overtime + holiday) / 160 * 100), half up to 4 places.
    """
    total = F.col("regular_hours") + F.col("overtime_hours") + F.col("holiday_hours")
    progress = F.least(F.lit(100).cast("decimal(20,7)"), (total * F.lit(0.625).cast("decimal(4,3)")))
    return pay.select(
        "employee_id",
        "regular_hours",
        "overtime_hours",
        "holiday_hours",
        *MONEY_COLUMNS,
        money(F.col("advance")).alias("advance"),
        "net",
        F.round(progress, 4).cast("decimal(9,4)").alias("progress_pct"),
    )


def monthly_balance(
    employees: DataFrame,
    attendance: DataFrame,
    settings: DataFrame,
    advances: DataFrame,
    payouts: DataFrame,
    months: list[date],
) -> DataFrame:
    """Net pay, completed payouts and their running difference per employee and calendar month.

    ``months`` are first days of consecutive months. Net pay follows the register's formulas
    over the month, less the approved advances requested in it. All months are worked out in one
    pass over attendance; months without pay or payouts count 0.
    """
    end = datetime.combine(months[-1] + timedelta(days=32), time()).replace(day=1)

    def month(day: Column) -> Column:
        return F.trunc(F.to_date(day), "month").alias("month")

    start = datetime.combine(months[0], time())
    rows = with_last_in(attendance, since=start, before=end, keep=("overtime_hours", "holiday_hours"))
    hours = rows.groupBy("employee_id", month(F.col("ts")))
    advance = advances.where(F.col("status") == "approved").groupBy("employee_id", month(F.col("request_date")))
    paid = payouts.where(F.col("status") == "completed").groupBy("employee_id", month(F.col("payout_date")))
    key = ["employee_id", "month"]
    df = (
        pay_terms(employees)
        .withColumn("month", F.explode(F.array(*map(F.lit, months))))
        .join(hours.agg(*hour_sums()), key, "left")
        .join(advance.agg(F.sum("amount").alias("advance")), key, "left")
        .join(paid.agg(F.sum("amount").alias("paid")), key, "left")
        .withColumns({
            "regular_hours": hours_from_seconds(F.col("regular_seconds")),
            "overtime_hours": zero(F.col("overtime_hours")).cast(HOURS2),
            "holiday_hours": zero(F.col("holiday_hours")).cast(HOURS2),
            "paid": money(zero(F.col("paid"))),
        })
    )
    df = gross_to_net(df, contribution_rates(settings), deduct_payout=False)
    so_far = Window.partitionBy("employee_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select(*key, "net", "paid", F.sum(F.col("net") - F.col("paid")).over(so_far).cast(MONEY).alias("balance"))


def uncounted_payouts(employees: DataFrame, payouts: DataFrame, months: list[date]) -> DataFrame:
    """Completed payouts that ``monthly_balance`` counts for no employee and month, with the reason."""
    known = employees.where(F.col("role") == "employee").select(F.col("id").alias("employee_id"), F.lit(True).alias("_known"))
    inside = F.trunc(F.to_date("payout_date"), "month").isin(months)
    reason = (
        F.when(F.col("_known").isNull(), "not_employee")
        .when(F.col("payout_date").isNull(), "no_date")
        .when(~inside, "outside_months")
    )
    rows = payouts.where(F.col("status") == "completed").join(known, "employee_id", "left")
    return rows.select("id", "employee_id", "amount", "payout_date", reason.alias("reason")).where(F.col("reason").isNotNull())


def running_statement_scan(rows: DataFrame, key: Sequence[str] = ("employee_id",)) -> DataFrame:
    """Running regular seconds and stored hours over each ``key``'s rows in (ts, id) order.

    A clock-in sets the pending time, a clock-out adds out - pending to regular
    time when neither day flag is set, then clears it; other actions change
    nothing.  Rows are partitioned by (key, slot).  One summary row per
    (key, slot) — first and last clock row, the slot's totals — gives, in one
    window over those rows, both the pending clock-in a slot starts with and the
    totals carried in from earlier slots.  Where no account is cut into slots, nothing is
    carried in and the rows are put in order only once.
    """
    order = ["ts", "id"]
    # Dealt out anew even where a join has already gathered each employee's rows in one task.
    busy = busy_keys(rows, key[0])
    rows = rows.withColumn("_slot", time_slot(rows, key[0], busy=busy)).repartition(*key, "_slot")
    w = Window.partitionBy(*key, "_slot").orderBy(*order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    io = F.col("action").isin("in", "out")
    counts = (F.col("action") == "out") & ~F.coalesce(F.col("is_holiday"), F.lit(False)) & ~F.coalesce(
        F.col("is_sunday"), F.lit(False))

    def added(prev):
        return F.when(counts & (prev.getField("action") == "in"),
                      seconds_between(prev.getField("ts"), F.col("ts"))).otherwise(F.lit(0))

    io_row = F.when(io, F.struct(F.col("action").alias("action"), F.col("ts").alias("ts"), counts.alias("counts")))
    rows = rows.withColumn("_lag_io", F.last(io_row, ignorenulls=True).over(before))
    if not busy:
        return rows.withColumn("_added", added(F.col("_lag_io"))).select(
            *[c for c in rows.columns if not c.startswith("_")],
            F.sum("_added").over(upto).alias("run_reg"),
            F.sum(zero(F.col("overtime_hours"))).over(upto).alias("run_ot"),
            F.sum(zero(F.col("holiday_hours"))).over(upto).alias("run_hol"),
        )
    rows = rows.withColumn("_inner", added(F.col("_lag_io")))
    pos = F.when(io, F.struct(*order))
    summary = rows.groupBy(*key, "_slot").agg(
        F.max_by(io_row, pos).alias("_last_io"),
        F.min_by(io_row, pos).alias("_first_io"),
        F.sum("_inner").alias("_inner_total"),
        F.sum(zero(F.col("overtime_hours"))).alias("_ot_total"),
        F.sum(zero(F.col("holiday_hours"))).alias("_hol_total"),
    )
    wk = Window.partitionBy(*key).orderBy("_slot")
    earlier = wk.rowsBetween(Window.unboundedPreceding, -1)
    seeds = summary.withColumn("_in_io", F.last("_last_io", ignorenulls=True).over(earlier))
    first_added = F.when(
        F.col("_first_io.counts") & (F.col("_in_io.action") == "in"),
        seconds_between(F.col("_in_io.ts"), F.col("_first_io.ts")),
    ).otherwise(F.lit(0))
    seeds = seeds.withColumn("_slot_total", F.col("_inner_total") + first_added)
    seeds = seeds.select(
        *key,
        "_slot",
        "_in_io",
        F.coalesce(F.sum("_slot_total").over(earlier), F.lit(0)).alias("_reg_seed"),
        F.coalesce(F.sum("_ot_total").over(earlier), F.lit(0)).alias("_ot_seed"),
        F.coalesce(F.sum("_hol_total").over(earlier), F.lit(0)).alias("_hol_seed"),
    )
    rows = rows.join(seeds, [*key, "_slot"], "left")
    rows = rows.withColumn("_added", added(F.coalesce(F.col("_lag_io"), F.col("_in_io"))))
    return rows.select(
        *[c for c in rows.columns if not c.startswith("_")],
        (F.sum("_added").over(upto) + F.col("_reg_seed")).alias("run_reg"),
        (F.sum(zero(F.col("overtime_hours"))).over(upto) + F.col("_ot_seed")).alias("run_ot"),
        (F.sum(zero(F.col("holiday_hours"))).over(upto) + F.col("_hol_seed")).alias("run_hol"),
    )


def statement_rows(
    employees: DataFrame,
    attendance: DataFrame,
    settings: DataFrame,
    advances: DataFrame,
    bounds: tuple[datetime, datetime],
    start,
    end,
    ids: DataFrame | None = None,
) -> DataFrame:
    """Running statement: each in-range punch with running hours and pay.

    Rows are every employee's attendance rows with ``lo <= ts <= hi`` (filter
    first, then pair): a clock-in sets the pending time, a clock-out adds
    out - pending to regular time when neither day flag is set, then clears it.
    So a shift that began before the range loses its regular hours here, unlike
    the register.  An employee without rows gets one row with null punch columns.
    Advances approved with request_date in [start, end] are deducted whole on every row.
    """
    terms = statement_terms(employees)
    rows = attendance.where(within(F.col("ts"), bounds) & F.col("employee_id").isNotNull())
    if ids is not None:
        terms = terms.join(ids.select("employee_id"), "employee_id", "left_semi")
        rows = rows.join(ids.select("employee_id"), "employee_id", "left_semi")
    terms = terms.join(approved_advances(advances, start, end), "employee_id", "left")
    return running_pay(rows, terms, settings)


def requested_statements(
    employees: DataFrame, attendance: DataFrame, settings: DataFrame, advances: DataFrame, requests: DataFrame
) -> DataFrame:
    """The running statement of every request (employee_id, start_date, end_date), each for its own range.

    Same rules as ``statement_rows``.  Running figures begin anew in each request, and a punch
    appears in every request that covers it.  Punches meet the requests by employee and month,
    so none is paired with requests for other months.
    """
    key = ["employee_id", "start_date", "end_date"]
    requests = requests.select(*key).distinct()
    start, end = (F.col(c).cast("timestamp_ntz") for c in key[1:])
    months = F.sequence(F.trunc("start_date", "month"), F.trunc("end_date", "month"), F.expr("INTERVAL 1 MONTH"))
    by_month = requests.where("start_date <= end_date").withColumn("_month", F.explode(months))
    rows = (
        attendance.withColumn("_month", F.trunc(F.to_date("ts"), "month"))
        .join(by_month, ["employee_id", "_month"])
        .where((F.col("ts") >= start) & (F.col("ts") <= end))
        .drop("_month")
    )
    advance = (
        advances.where(F.col("status") == "approved")
        .join(requests, "employee_id")
        .where(F.col("request_date").between(F.col("start_date"), F.col("end_date")))
        .groupBy(*key)
        .agg(F.sum("amount").alias("advance"))
    )
    terms = requests.join(statement_terms(employees), "employee_id").join(advance, key, "left")
    return running_pay(rows, terms, settings, key)


def statement_terms(employees: DataFrame) -> DataFrame:
    return employees.select(F.col("id").alias("employee_id"), "hourly_rate", "ot_rate", "holiday_rate", "tax_rate")


def running_pay(
    rows: DataFrame, terms: DataFrame, settings: DataFrame, key: Sequence[str] = ("employee_id",)
) -> DataFrame:
    """Attendance ``rows`` with running hours and pay by ``key``.

    ``terms`` holds the pay terms and advance of each key; one without rows gets a row with null
    punch columns.
    """
    scanned = running_statement_scan(rows, key)
    punches = scanned.select(
        *key,
        F.col("id").alias("attendance_id"),
        "ts",
        "action",
        F.col("overtime_hours").alias("row_overtime_hours"),
        F.col("holiday_hours").alias("row_holiday_hours"),
        "is_holiday",
        "is_sunday",
        "run_reg",
        "run_ot",
        "run_hol",
    )
    # The punches stand on the left of their only join, where a large account's rows can be split.
    idle = terms.join(rows.select(*key).distinct(), list(key), "left_anti")
    df = punches.join(terms, list(key)).unionByName(idle, allowMissingColumns=True).withColumns({
        "regular_hours": hours_from_seconds(F.col("run_reg")),
        "overtime_hours": zero(F.col("run_ot")).cast(HOURS2),
        "holiday_hours": zero(F.col("run_hol")).cast(HOURS2),
        "advance": zero(F.col("advance")),
    })
    df = gross_to_net(df, contribution_rates(settings), deduct_payout=False)
    return df.select(
        *key,
        "attendance_id",
        "ts",
        "action",
        "row_overtime_hours",
        "row_holiday_hours",
        "is_holiday",
        "is_sunday",
        "regular_hours",
        "overtime_hours",
        "holiday_hours",
        money(F.col("advance")).alias("total_advance"),
        *MONEY_COLUMNS,
        "net",
        "hourly_rate",
        "ot_rate",
        "holiday_rate",
        "tax_rate",
    )
