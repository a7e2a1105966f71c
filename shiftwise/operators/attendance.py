"""Clock-in/clock-out rules: validation, geofence, sequencing, day flags and stored hours.

A punch is recorded when it comes from an employee, names the action ``in`` or
``out``, carries a location inside the site radius, and alternates with the
employee's previous valid punch.  A clock-out stores overtime or holiday hours
computed from the employee's last clock-in and shift end.  The same rules give
the quarantine of refused punches.

Scale notes: raw punches are repartitioned once by employee, a very large account by
minute too, so even its busiest day is spread over many tasks; duplicate deliveries are
identical rows, so they are removed inside that partitioning, and both ordered
scans reuse it (see ``operators.sequence``).  Holidays are a set of
calendar dates (bounded by the calendar) and are broadcast.  Employees are joined
after sequencing; adaptive execution broadcasts them when small and splits the
hot shared-account partition otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.functions.clock import at_time_of_day, is_sunday, ntz, seconds_between, time_of_day_seconds
from shiftwise.functions.geo import SITE_LAT, SITE_LNG, SITE_RADIUS_KM, haversine_km, located
from shiftwise.functions.numbers import stored_hours
from shiftwise.operators.sequence import Carry, scan, time_slot

ATTENDANCE_COLUMNS = [
    "id",
    "employee_id",
    "ts",
    "action",
    "overtime_hours",
    "holiday_hours",
    "is_holiday",
    "is_sunday",
    "latitude",
    "longitude",
]

# Refusal reasons, in the order they are checked.
REASONS = (
    "not_employee",
    "invalid_action",
    "no_location",
    "outside_geofence",
    "already_clocked_in",
    "not_clocked_in",
)

ORDER = ["ts", "id"]


def employee_roles(employees: DataFrame) -> DataFrame:
    """Employees with role exactly 'employee': id and shift end, the only terms ingest needs."""
    return employees.where(F.col("role") == "employee").select(
        F.col("id").alias("employee_id"), F.col("end_time")
    )


def holiday_dates(holidays: DataFrame) -> DataFrame:
    """Distinct listed dates, broadcast: one row per calendar date at most."""
    return F.broadcast(
        holidays.where(F.col("holiday_date").isNotNull())
        .select(F.col("holiday_date").alias("_day"))
        .distinct()
        .withColumn("_listed", F.lit(True))
    )


def flag_days(df: DataFrame, holidays: DataFrame, ts: str = "ts") -> DataFrame:
    """Add is_sunday (the date is a Sunday) and is_holiday (listed date or Sunday)."""
    day = "_flag_day"
    out = df.withColumn(day, F.to_date(F.col(ts))).join(
        holiday_dates(holidays).withColumnRenamed("_day", day), day, "left")
    sunday = is_sunday(F.col(ts))
    keep = [c for c in out.columns if c not in (day, "_listed", "is_sunday", "is_holiday")]
    return out.select(
        *keep,
        sunday.alias("is_sunday"),
        (F.coalesce(F.col("_listed"), F.lit(False)) | sunday).alias("is_holiday"),
    )


def clock_state(attendance: DataFrame) -> DataFrame:
    """Per employee: latest action, ts and id by (ts, id), and the latest clock-in time.

    Map-side combined aggregate, so one large employee costs no more than many small ones.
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
        .select(
            "employee_id",
            "last_action",
            F.col("_last.ts").alias("last_ts"),
            F.col("_last.id").alias("last_id"),
            "last_in_ts",
        )
    )


def merge_clock_state(state: DataFrame, recorded: DataFrame) -> DataFrame:
    """Clock state after appending ``recorded`` attendance rows to the rows behind ``state``."""
    as_rows = state.select(
        "employee_id",
        F.col("last_ts").alias("ts"),
        F.col("last_id").alias("id"),
        F.col("last_action").alias("action"),
        F.col("last_in_ts").alias("_in_ts"),
    )
    new_rows = recorded.select(
        "employee_id", "ts", "id", "action", F.when(F.col("action") == "in", F.col("ts")).alias("_in_ts")
    )
    pos = F.struct("ts", "id")
    return (
        as_rows.unionByName(new_rows)
        .groupBy("employee_id")
        .agg(
            F.max_by("action", pos).alias("last_action"),
            F.max(pos).alias("_last"),
            F.max("_in_ts").alias("last_in_ts"),
        )
        .select(
            "employee_id",
            "last_action",
            F.col("_last.ts").alias("last_ts"),
            F.col("_last.id").alias("last_id"),
            "last_in_ts",
        )
    )


def validate_punches(punches: DataFrame, site_lat: float = SITE_LAT, site_lng: float = SITE_LNG,
                     radius_km: float = SITE_RADIUS_KM) -> DataFrame:
    """Add ``distance_km`` (null unless located) and ``check`` — the first failed
    action/location/geofence check, or null when the punch may take part in sequencing."""
    loc = located(F.col("latitude"), F.col("longitude"))
    dist = F.when(loc, haversine_km(F.col("latitude"), F.col("longitude"), site_lat, site_lng))
    check = (
        F.when(~F.coalesce(F.col("action").isin("in", "out"), F.lit(False)), F.lit("invalid_action"))
        .when(~loc, F.lit("no_location"))
        .when(F.col("distance_km") > radius_km, F.lit("outside_geofence"))
    )
    return punches.withColumn("distance_km", dist).withColumn("check", check)


def distinct_by_slot(punches: DataFrame) -> DataFrame:
    """Drop redelivered copies inside the (employee, slot) partitioning the scans use.

    Copies are identical rows, so they share employee and slot; repartitioning on
    those columns first lets the duplicate removal and both ordered scans share one
    shuffle instead of a separate shuffle on the punch id.
    """
    slotted = punches.withColumn("_slot", time_slot(punches))
    return slotted.repartition("employee_id", "_slot").dropDuplicates(["employee_id", "_slot", "id"])


def sequence_punches(valid: DataFrame, state: DataFrame | None, order: list[str] = ORDER,
                     gate: str = "check") -> DataFrame:
    """Alternation and the clock-in each clock-out closes.

    ``valid`` holds punches with a ``_slot`` column and a ``gate`` column; only rows
    with a null ``gate`` take part, in ``order``.  Adds ``accepted`` (true/false for
    those rows) and, for accepted rows, ``in_ts``: the latest earlier accepted or
    stored clock-in.

    After any valid punch the clock state equals that punch's action (a refused
    punch repeats the state), so a punch is accepted exactly when its action
    differs from the previous valid punch's: no sequential fold is needed.

    Work is partitioned by (employee, slot).  Inside a slot the previous valid
    action is a window lag.  Across slots, one summary row per (employee, slot) —
    last valid action, first valid punch, and the last clock-in accepted by the
    slot's own alternation — is enough to derive, in one window over those rows,
    both the state a slot starts in and the clock-in still open when it starts.
    """
    ok = F.col(gate).isNull()
    act = F.when(ok, F.col("action"))
    w = Window.partitionBy("employee_id", "_slot").orderBy(*order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    p = valid.withColumn("_lag", F.last(act, ignorenulls=True).over(before))

    pos = F.when(ok, F.struct(*order))
    inner_in = ok & (F.col("action") == "in") & (F.col("_lag") == "out")
    summary = p.groupBy("employee_id", "_slot").agg(
        F.max_by(act, pos).alias("_last_action"),
        F.min_by(F.struct("action", "ts"), pos).alias("_first"),
        F.max(F.when(inner_in, F.col("ts"))).alias("_inner_in"),
        F.lit(False).alias("_initial"),
    )
    if state is not None:
        summary = summary.unionByName(
            state.select(
                "employee_id",
                F.lit(None).cast("bigint").alias("_slot"),
                F.col("last_action").alias("_last_action"),
                F.lit(None).cast("struct<action:string,ts:timestamp_ntz>").alias("_first"),
                F.col("last_in_ts").alias("_inner_in"),
                F.lit(True).alias("_initial"),
            )
        )
    wk = Window.partitionBy("employee_id").orderBy(F.col("_initial").desc(), F.col("_slot"))
    earlier = wk.rowsBetween(Window.unboundedPreceding, -1)
    in_state = F.last("_last_action", ignorenulls=True).over(earlier)
    first_accepted_in = F.when(
        (F.col("_first.action") == "in") & F.coalesce(F.col("_in_state") != "in", F.lit(True)), F.col("_first.ts")
    )
    seeds = summary.withColumn("_in_state", in_state).withColumn(
        "_out_in", F.coalesce(F.col("_inner_in"), first_accepted_in))
    seeds = seeds.select(
        "employee_id", "_slot", "_initial", "_in_state",
        F.last("_out_in", ignorenulls=True).over(earlier).alias("_open_in"),
    ).where(~F.col("_initial")).drop("_initial")

    p = p.join(seeds, ["employee_id", "_slot"], "left")
    prev = F.coalesce(F.col("_lag"), F.col("_in_state"))
    accepted = F.when(
        ok,
        F.when(F.col("action") == "in", F.coalesce(prev != "in", F.lit(True))).otherwise(
            F.coalesce((prev != "out") & (prev != ""), F.lit(False))
        ),
    )
    p = p.withColumn("accepted", accepted)
    acc_in = F.when(F.col("accepted") & (F.col("action") == "in"), F.col("ts"))
    in_ts = F.when(F.col("accepted"), F.coalesce(F.last(acc_in, ignorenulls=True).over(before), F.col("_open_in")))
    keep = [c for c in p.columns if c not in ("_lag", "_in_state", "_open_in")]
    return p.select(*keep, in_ts.alias("in_ts"))


def shift_hours(df: DataFrame) -> DataFrame:
    """Stored hours of accepted clock-outs (``in_ts``, ``end_time``, ``is_holiday`` present).

    span = |out - in| mod 86400 s; shift end E = in's date at end_time (default 18:00).
    Holiday or Sunday: holiday = span.  Otherwise overtime = 0 when out <= E, else
    max(0, span - (|E - in| mod 86400)).  Whole days drop out of both, and a clock-in
    after shift end lowers overtime: the stored figures keep those rules.
    """
    is_out = (F.col("action") == "out") & F.col("in_ts").isNotNull()
    span = F.pmod(F.abs(seconds_between(F.col("in_ts"), F.col("ts"))), F.lit(86400))
    end_at = at_time_of_day(F.col("in_ts"), time_of_day_seconds(F.col("end_time")))
    before_end = F.pmod(F.abs(seconds_between(F.col("in_ts"), end_at)), F.lit(86400))
    ot = F.when(F.col("ts") <= end_at, F.lit(0)).otherwise(F.greatest(F.lit(0), span - before_end))
    zero = F.lit(0).cast("decimal(5,2)")
    return df.withColumns({
        "holiday_hours": F.when(is_out & F.col("is_holiday"), stored_hours(span)).otherwise(zero),
        "overtime_hours": F.when(is_out & ~F.col("is_holiday"), stored_hours(ot)).otherwise(zero),
    })


def classify_punches(
    punches: DataFrame,
    employees: DataFrame,
    holidays: DataFrame,
    state: DataFrame | None,
    site_lat: float = SITE_LAT,
    site_lng: float = SITE_LNG,
    radius_km: float = SITE_RADIUS_KM,
) -> DataFrame:
    """Every distinct punch with ``reason`` (null when recorded) and the attendance columns.

    ``state`` is the clock state of stored attendance (``clock_state``), or None
    when there is no history.  Sequencing runs per employee id before the role
    check: punches of other ids never touch an employee's clock, so the check can
    follow the scans and the employee join happens once, on the final rows.
    """
    # Every branch of the plan reads the same columns and rows, so the one shuffle of the
    # punches is planned once and reused by the scans' summary branches.
    p = punches.select("id", "employee_id", "ts", "action", "latitude", "longitude")
    site = (site_lat, site_lng, radius_km)
    nobody = validate_punches(p.where(F.col("employee_id").isNull()).dropDuplicates(["id"]), *site)
    p = distinct_by_slot(p.where(F.col("employee_id").isNotNull()))
    p = sequence_punches(validate_punches(p, *site), state)
    p = p.join(employee_roles(employees).withColumn("_is_emp", F.lit(True)), "employee_id", "left")
    p = p.unionByName(nobody, allowMissingColumns=True)
    reason = (
        F.when(F.col("_is_emp").isNull(), F.lit("not_employee"))
        .when(F.col("check").isNotNull(), F.col("check"))
        .when(~F.col("accepted") & (F.col("action") == "in"), F.lit("already_clocked_in"))
        .when(~F.col("accepted"), F.lit("not_clocked_in"))
    )
    p = p.withColumn("reason", reason).drop("_is_emp")
    p = flag_days(p, holidays)
    return shift_hours(p)


RESTATED = ["overtime_hours", "holiday_hours", "is_holiday", "is_sunday"]


def restate_attendance(attendance: DataFrame, employees: DataFrame, holidays: DataFrame) -> DataFrame:
    """All attendance rows with hours and day flags worked out anew, and the former values as ``old_*``.

    A clock-out directly after a clock-in gets the hours that recording gives for that clock-in
    under the present holidays and shift end; other clock rows get 0.  Rows without a time, of
    another action or not of an employee stay as they are.
    """
    old = attendance.withColumns({f"old_{c}": F.col(c) for c in RESTATED})
    clocked = F.coalesce(
        F.col("ts").isNotNull() & F.col("employee_id").isNotNull() & F.col("action").isin("in", "out"), F.lit(False))
    previous = Carry("_previous", F.struct("action", "ts"))
    rows = old.where(clocked)
    rows = scan(rows, "employee_id", time_slot(rows), ORDER, [previous])
    rows = rows.withColumn("in_ts", F.when(F.col("_previous.action") == "in", F.col("_previous.ts")))
    rows = rows.join(employee_roles(employees).withColumn("_is_emp", F.lit(True)), "employee_id", "left")
    rows = shift_hours(flag_days(rows, holidays))
    rows = rows.withColumns({c: F.when(F.col("_is_emp"), F.col(c)).otherwise(F.col(f"old_{c}")) for c in RESTATED})
    return rows.select(*old.columns).unionByName(old.where(~clocked))


def accepted_attendance(classified: DataFrame) -> DataFrame:
    """Recorded punches in the attendance schema; coordinates half up to 6 places."""
    return classified.where(F.col("reason").isNull()).select(
        "id",
        "employee_id",
        "ts",
        "action",
        "overtime_hours",
        "holiday_hours",
        "is_holiday",
        "is_sunday",
        F.round(F.col("latitude").cast("decimal(20,10)"), 6).cast("decimal(10,6)").alias("latitude"),
        F.round(F.col("longitude").cast("decimal(20,10)"), 6).cast("decimal(10,6)").alias("longitude"),
    )


def rejected_punches(classified: DataFrame) -> DataFrame:
    """The quarantine: every refused punch with the first reason that applies."""
    return classified.where(F.col("reason").isNotNull()).select(
        "id", "employee_id", "ts", "action", "reason", "distance_km"
    )


def monthly_clock_ins(attendance: DataFrame) -> DataFrame:
    """Each employee's latest clock-in of every calendar month: employee_id, month and ``last_in`` (ts and id)."""
    rows = attendance.where((F.col("action") == "in") & F.col("employee_id").isNotNull() & F.col("ts").isNotNull())
    return rows.groupBy("employee_id", F.trunc(F.to_date("ts"), "month").alias("month")).agg(
        F.max(F.struct("ts", "id")).alias("last_in"))


def with_last_in(
    attendance: DataFrame, since=None, before=None, keep: tuple[str, ...] = (), clock_ins: DataFrame | None = None
) -> DataFrame:
    """Add ``last_in`` (ts and id) to attendance rows: the employee's latest clock-in before a clock-out.

    It lies at a strictly earlier second; of clock-ins at that second the greatest id
    wins.  ``since`` and ``before`` optionally limit the rows; clock-ins are looked up
    over all history, reduced to one latest clock-in per employee before the
    window so the scan only covers the period.  ``keep`` names extra columns to carry.
    With ``clock_ins``, as ``monthly_clock_ins`` returns them for all months before that of
    ``since``, no attendance from before that month is read.
    """
    rows = attendance.where(F.col("employee_id").isNotNull()).select(
        "id", "employee_id", "ts", "action", "is_holiday", "is_sunday", *keep
    )
    initial = None
    if since is not None:
        history = rows.where((F.col("ts") < ntz(since)) & (F.col("action") == "in"))
        if clock_ins is not None:
            month = since.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
            history = history.where(F.col("ts") >= ntz(month)).select("employee_id", "ts", "id").unionByName(
                clock_ins.where(F.col("month") < F.lit(month.date())).select("employee_id", "last_in.ts", "last_in.id"))
        initial = history.groupBy("employee_id").agg(F.max(F.struct("ts", "id")).alias("last_in"))
        rows = rows.where(F.col("ts") >= ntz(since))
    if before is not None:
        rows = rows.where(F.col("ts") < ntz(before))
    # At equal ts clock-outs sort before clock-ins, so "strictly earlier second" is
    # "earlier row"; among clock-ins of one second the greatest id comes last.
    rows = rows.withColumn("_outs_first", F.when(F.col("action") == "out", 0).otherwise(1))
    found = scan(
        rows,
        key="employee_id",
        bucket=time_slot(rows),
        order=["ts", "_outs_first", "id"],
        carries=[Carry("last_in", F.when((F.col("action") == "in") & F.col("ts").isNotNull(), F.struct("ts", "id")))],
        initial=initial,
    )
    return found.withColumn("last_in", F.when(F.col("ts").isNotNull(), F.col("last_in")))


def shift_pairs(attendance: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Pair each clock-out with the employee's latest clock-in at a strictly earlier second.

    No such clock-in gives null in_id, in_ts and duration_seconds.  ``keep`` names
    extra attendance columns to carry for each clock-out.
    """
    return with_last_in(attendance, keep=keep).where(F.col("action") == "out").select(
        F.col("id").alias("out_id"),
        "employee_id",
        F.col("last_in.id").alias("in_id"),
        F.col("last_in.ts").alias("in_ts"),
        F.col("ts").alias("out_ts"),
        seconds_between(F.col("last_in.ts"), F.col("ts")).alias("duration_seconds"),
        "is_holiday",
        "is_sunday",
        *keep,
    )
