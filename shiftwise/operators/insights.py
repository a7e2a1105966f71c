"""Overtime forecasting and punch anomaly scoring.

Both are built from per-employee aggregates and joins, so they scale with the
workforce; the forecast trains a Spark ML regression on those aggregates.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.functions.clock import epoch_seconds, time_of_day_seconds
from shiftwise.functions.geo import SITE_LAT, SITE_LNG, SITE_RADIUS_KM, haversine_km, located
from shiftwise.functions.periods import add_months
from shiftwise.operators.broadcast import with_single_row

FEATURES = [
    "ot_hours", "holiday_hours", "shifts", "active_days", "leave_days_next",
    "hourly_rate", "ot_rate", "shift_end_hour", "ot_hours_prev",
]

#: Punches for which an employee's own deviation counts as much as that of all employees.
USUAL_PUNCHES = 5


def monthly_activity(attendance: DataFrame, employees: DataFrame, leaves: DataFrame) -> DataFrame:
    """Per employee and calendar month: stored overtime and holiday hours, shifts, active days,
    approved leave days of the following month, pay terms and the previous month's overtime."""
    staff = employees.where(F.col("role") == "employee").select(
        F.col("id").alias("employee_id"),
        F.coalesce(F.col("hourly_rate"), F.lit(0)).cast("double").alias("hourly_rate"),
        F.coalesce(F.col("ot_rate"), F.lit(0)).cast("double").alias("ot_rate"),
        (time_of_day_seconds(F.col("end_time")) / 3600.0).alias("shift_end_hour"),
    )
    rows = attendance.where(F.col("employee_id").isNotNull() & F.col("ts").isNotNull()).withColumn(
        "month", F.trunc(F.to_date("ts"), "month"))
    act = rows.groupBy("employee_id", "month").agg(
        F.sum(F.coalesce(F.col("overtime_hours"), F.lit(0))).cast("double").alias("ot_hours"),
        F.sum(F.coalesce(F.col("holiday_hours"), F.lit(0))).cast("double").alias("holiday_hours"),
        F.count(F.when(F.col("action") == "out", 1)).cast("double").alias("shifts"),
        F.countDistinct(F.to_date("ts")).cast("double").alias("active_days"),
    )
    ok = (
        (F.col("status") == "approved") & F.col("employee_id").isNotNull()
        & F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
        & (F.col("start_date") <= F.col("end_date"))
    )
    # Only days in months after worked ones count, so a leave is cut to them before it is spread out.
    worked = act.agg(F.add_months(F.min("month"), 1).alias("_from"), F.last_day(F.add_months(F.max("month"), 1)).alias("_to"))
    leave_days = (
        with_single_row(leaves.where(ok), worked)
        .withColumn("start_date", F.greatest("start_date", "_from"))
        .withColumn("end_date", F.least("end_date", "_to"))
        .where("start_date <= end_date")
        .select("employee_id", F.explode(F.sequence("start_date", "end_date")).alias("d"))
        .distinct()
        .groupBy("employee_id", F.add_months(F.trunc("d", "month"), -1).alias("month"))
        .agg(F.count(F.lit(1)).cast("double").alias("leave_days_next"))
    )
    prev = act.select("employee_id", F.add_months("month", 1).alias("month"), F.col("ot_hours").alias("ot_hours_prev"))
    return (
        act.join(staff, "employee_id")
        .join(leave_days, ["employee_id", "month"], "left")
        .join(prev, ["employee_id", "month"], "left")
        .fillna(0.0, subset=["leave_days_next", "ot_hours_prev"])
    )


def training_pairs(monthly: DataFrame) -> DataFrame:
    """Month m features with month m+1 overtime as the label (0 when nothing was worked)."""
    nxt = monthly.select("employee_id", F.add_months("month", -1).alias("month"), F.col("ot_hours").alias("label"))
    return monthly.join(nxt, ["employee_id", "month"], "left").fillna(0.0, subset=["label"])


def fit_overtime_model(pairs: DataFrame, reg_param: float = 0.1):
    """Fit a linear regression of next-month overtime on the monthly features (Spark ML)."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(pairs)
    return LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                            elasticNetParam=0.0).fit(data)


def predict_overtime(model, monthly: DataFrame) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler

    data = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(monthly)
    return model.transform(data).withColumn("prediction", F.greatest(F.col("prediction"), F.lit(0.0)))


def last_complete_month(attendance: DataFrame) -> date | None:
    """The latest calendar month that the attendance covers to its end; None without attendance."""
    latest = attendance.agg(F.max(F.to_date("ts"))).first()[0]
    if latest is None:
        return None
    first = date(latest.year, latest.month, 1)
    if add_months(first, 1) == date.fromordinal(latest.toordinal() + 1):
        return first
    return add_months(first, -1)


def overtime_forecast(attendance: DataFrame, employees: DataFrame, leaves: DataFrame,
                      last_month: date | None = None) -> DataFrame:
    """Forecast every employee's overtime hours for the month after ``last_month``.

    Trains on every month pair before ``last_month`` (features of month m,
    overtime of month m+1) and predicts from ``last_month``'s features; an
    employee without activity that month has zero activity features.  By default
    ``last_month`` is the latest month the attendance covers completely.  Without attendance
    every forecast is zero, for no month in particular.
    """
    monthly = monthly_activity(attendance, employees, leaves)
    last = last_month or last_complete_month(attendance)
    if last is None:
        return employees.where(F.col("role") == "employee").select(
            F.col("id").alias("employee_id"),
            F.lit(None).cast("date").alias("forecast_month"),
            F.lit(0.0).alias("last_month_overtime_hours"),
            F.lit(0.0).alias("forecast_overtime_hours"),
        )
    last = date(last.year, last.month, 1)
    pairs = training_pairs(monthly).where(F.col("month") < F.lit(last))
    model = fit_overtime_model(pairs)
    staff = employees.where(F.col("role") == "employee").select(
        F.col("id").alias("employee_id"),
        F.coalesce(F.col("hourly_rate"), F.lit(0)).cast("double").alias("hourly_rate"),
        F.coalesce(F.col("ot_rate"), F.lit(0)).cast("double").alias("ot_rate"),
        (time_of_day_seconds(F.col("end_time")) / 3600.0).alias("shift_end_hour"),
    )
    this_month = monthly.where(F.col("month") == F.lit(last)).drop("hourly_rate", "ot_rate", "shift_end_hour")
    current = staff.join(this_month, "employee_id", "left").fillna(
        0.0, subset=[f for f in FEATURES if f not in ("hourly_rate", "ot_rate", "shift_end_hour")])
    pred = predict_overtime(model, current)
    return pred.select(
        "employee_id",
        F.lit(add_months(last, 1)).alias("forecast_month"),
        F.col("ot_hours").alias("last_month_overtime_hours"),
        F.round("prediction", 2).alias("forecast_overtime_hours"),
    )


def punch_anomalies(punches: DataFrame, site_lat: float = SITE_LAT, site_lng: float = SITE_LNG,
                    radius_km: float = SITE_RADIUS_KM, shared: DataFrame | None = None) -> DataFrame:
    """Score every distinct punch for unusual time, place and rate.

    Components (each 0 when normal):
      time_score   distance of the punch's time of day from the employee's usual
                   time for that action, in robust deviations (median and MAD of
                   minutes, on a 24-hour circle so night shifts are not odd); the
                   fewer punches there are, the more the deviation of all employees counts;
      place_score  distance from the site in units of the allowed radius, beyond it;
      burst_score  extra punches by the same employee in the same minute; of an account in
                   ``shared`` (employee_id), which several people use, those beyond its busy minutes
                   (the 99th percentile);
      shared_score two points per other employee punching from exactly the same
                   coordinates within the same minute (one phone clocking several
                   people in); shared accounts don't count as people.
    ``score`` is their sum; ``flagged`` marks scores of 3 or more.
    """
    p = punches.dropDuplicates(["id"]).where(F.col("employee_id").isNotNull())
    minute_of_day = (F.hour("ts") * 60 + F.minute("ts")).cast("double")
    p = p.withColumn("_mod", minute_of_day).withColumn("_minute", F.floor(epoch_seconds(F.col("ts")) / 60))
    usual = p.groupBy("employee_id", "action").agg(
        F.percentile_approx("_mod", 0.5, 1000).alias("_med"),
        F.count(F.lit(1)).alias("_n"),
    )
    p = p.join(usual, ["employee_id", "action"], "left")
    d = F.abs(F.col("_mod") - F.col("_med"))
    p = p.withColumn("_dev", F.least(d, F.lit(1440.0) - d))
    spread = p.groupBy("employee_id", "action").agg(F.percentile_approx("_dev", 0.5, 1000).alias("_mad"))
    p = p.join(spread, ["employee_id", "action"], "left")
    p = with_single_row(p, p.agg(F.percentile_approx("_dev", 0.5, 1000).alias("_all_mad")))
    mad = (F.col("_n") * F.col("_mad") + USUAL_PUNCHES * F.col("_all_mad")) / (F.col("_n") + USUAL_PUNCHES)
    time_score = F.coalesce(F.greatest(F.lit(0.0), F.col("_dev") / (1.4826 * mad + 15.0) - 2.0), F.lit(0.0))
    loc = located(F.col("latitude"), F.col("longitude"))
    dist = F.when(loc, haversine_km(F.col("latitude"), F.col("longitude"), site_lat, site_lng))
    place_score = F.coalesce(F.greatest(F.lit(0.0), dist / radius_km - 1.0), F.lit(0.0))
    per_minute = p.groupBy("employee_id", "_minute").agg(F.count(F.lit(1)).alias("_burst"))
    if shared is None:
        shared = punches.select("employee_id").limit(0)
    shared = shared.distinct().withColumn("_shared", F.lit(True))
    busy = per_minute.join(shared, "employee_id").groupBy("employee_id").agg(
        F.percentile_approx("_burst", 0.99, 1000).alias("_usual_burst"))
    p = p.join(per_minute, ["employee_id", "_minute"], "left").join(busy, "employee_id", "left")
    coords = p.where(loc & F.col("_usual_burst").isNull()).groupBy(
        F.round("latitude", 6).alias("_lat"), F.round("longitude", 6).alias("_lng"), "_minute"
    ).agg(F.countDistinct("employee_id").alias("_people"))
    p = p.withColumn("_lat", F.round("latitude", 6)).withColumn("_lng", F.round("longitude", 6)).join(
        coords, ["_lat", "_lng", "_minute"], "left")
    burst_score = F.greatest(F.col("_burst") - F.coalesce("_usual_burst", F.lit(1)), F.lit(0)).cast("double")
    others = F.when(F.col("_usual_burst").isNull(), F.col("_people") - 1)
    shared_score = (F.coalesce(others, F.lit(0)) * 2).cast("double")
    scored = p.select(
        "id", "employee_id", "ts", "action",
        F.round(time_score, 4).alias("time_score"),
        F.round(place_score, 4).alias("place_score"),
        burst_score.alias("burst_score"),
        shared_score.alias("shared_score"),
    )
    total = F.col("time_score") + F.col("place_score") + F.col("burst_score") + F.col("shared_score")
    return scored.withColumn("score", F.round(total, 4)).withColumn("flagged", F.col("score") >= 3.0)
