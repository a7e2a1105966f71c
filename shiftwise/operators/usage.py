"""How kiosks, devices and the site are used over time, from punches and attendance."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftwise.functions.clock import epoch_seconds, ntz
from shiftwise.functions.geo import located
from shiftwise.operators.sequence import Carry, scan, time_slot

EPOCH = datetime(1970, 1, 1)


def hour_number(ts: Column) -> Column:
    """Whole clock hours since 1970."""
    return F.floor(epoch_seconds(ts) / 3600)


def hour_start(number: Column) -> Column:
    return F.timestamp_add("HOUR", number.cast("int"), ntz(EPOCH))


def with_devices(punches: DataFrame, devices: DataFrame) -> DataFrame:
    """Each punch once, with the device it came from (null where unknown)."""
    known = devices.groupBy(F.col("punch_id").alias("id")).agg(F.max("device_id").alias("device_id"))
    return punches.dropDuplicates(["id"]).join(known, "id", "left")


def shared_accounts(employees: DataFrame, accounts: Sequence[str]) -> DataFrame:
    """``employee_id`` of the accounts that several people use, by user names in any case."""
    return employees.where(F.lower("username").isin([a.lower() for a in accounts])).select(F.col("id").alias("employee_id"))


def kiosk_usage(punches: DataFrame, employees: DataFrame, devices: DataFrame, accounts: Sequence[str]) -> DataFrame:
    """Per shared account and clock hour: punches, distinct devices and distinct punching spots.

    ``accounts`` are user names, compared without regard to case. Every punch counts, recorded or
    not. A spot is a pair of coordinates rounded to 4 decimals, about 10 m.
    """
    rows = with_devices(punches.join(shared_accounts(employees, accounts), "employee_id", "left_semi"), devices)
    place = F.when(
        located(F.col("latitude"), F.col("longitude")), F.struct(F.round("latitude", 4).alias("lat"), F.round("longitude", 4).alias("lng"))
    )
    return rows.groupBy("employee_id", hour_number(F.col("ts")).alias("_hour")).agg(
        F.count(F.lit(1)).alias("punches"), F.count_distinct("device_id").alias("devices"), F.count_distinct(place).alias("places")
    ).select("employee_id", hour_start(F.col("_hour")).alias("hour"), "punches", "devices", "places")


def shared_devices(punches: DataFrame, devices: DataFrame, window_seconds: int) -> DataFrame:
    """Devices from which at least two employees punch, and how often they change hands.

    A handover is a punch that follows another employee's on the device within ``window_seconds``.
    ``top_share`` is the busiest employee's share of the device's punches.
    """
    rows = with_devices(punches.where(F.col("employee_id").isNotNull()), devices).where(F.col("device_id").isNotNull())
    rows = rows.select("device_id", "id", "employee_id", "ts")
    rows = scan(rows, "device_id", time_slot(rows, "device_id"), ["ts", "id"], [Carry("previous", F.struct("employee_id", "ts"))])
    quick = F.col("ts") <= F.timestamp_add("SECOND", F.lit(window_seconds), F.col("previous.ts"))
    handover = F.count(F.when((F.col("previous.employee_id") != F.col("employee_id")) & quick, 1))
    people = rows.groupBy("device_id", "employee_id").agg(
        F.count(F.lit(1)).alias("n"), handover.alias("handovers"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    return (
        people.groupBy("device_id")
        .agg(
            F.sum("n").alias("punches"),
            F.count(F.lit(1)).alias("employees"),
            (F.max("n") / F.sum("n")).alias("top_share"),
            F.sum("handovers").alias("handovers"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
        .where(F.col("employees") > 1)
    )


def site_moves(attendance: DataFrame) -> DataFrame:
    """Arrivals (``change`` 1) and departures (-1) per employee.

    The last row of a moment decides; a repeated clock-in or clock-out is no move.
    """
    clocked = attendance.where(F.col("employee_id").isNotNull() & F.col("ts").isNotNull() & F.col("action").isin("in", "out"))
    states = clocked.groupBy("employee_id", "ts").agg(F.max_by("action", "id").alias("action"))
    states = scan(states, "employee_id", time_slot(states), ["ts"], [Carry("_before", F.col("action"))])
    was_in = F.coalesce(F.col("_before") == "in", F.lit(False))
    is_in = F.col("action") == "in"
    return states.where(was_in != is_in).select("employee_id", "ts", F.when(is_in, 1).otherwise(-1).alias("change"))


def site_occupancy(moves: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Employees on site in each clock hour from ``start`` to before ``end``, both whole hours.

    ``present`` counts everybody there at any moment of the hour, ``peak`` the most at one moment.
    Moves before ``start`` are summed up as one earlier hour.
    """
    first, last = (int((t - EPOCH).total_seconds()) // 3600 for t in (start, end))
    within = F.col("ts") >= ntz(start)
    moves = moves.where(F.col("ts") < ntz(end)).withColumn("_hour", F.when(within, hour_number(F.col("ts"))).otherwise(first - 1))
    on_the_hour = F.col("ts") == hour_start(F.col("_hour"))

    moments = moves.groupBy("_hour", F.when(within, F.col("ts")).alias("ts")).agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("_hour").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hours = moments.withColumn("_level", F.sum("change").over(so_far)).groupBy("_hour").agg(
        F.sum("change").alias("_change"),
        F.sum(F.when(on_the_hour, F.col("change"))).alias("_at_start"),
        F.max("_level").alias("_top"),
    )
    # Whoever arrives as their first move after the full hour was not there when it struck.
    later = moves.where(within & ~on_the_hour).groupBy("employee_id", "_hour").agg(F.min_by("change", "ts").alias("_first"))
    joined = later.where(F.col("_first") == 1).groupBy("_hour").agg(F.count(F.lit(1)).alias("_joined"))

    every = moves.sparkSession.range(first - 1, last).withColumnRenamed("id", "_hour")
    # One row per hour of the calendar, so one task orders them.
    earlier = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    table = every.join(hours, "_hour", "left").join(joined, "_hour", "left").na.fill(0)
    table = table.withColumn("_before", F.coalesce(F.sum("_change").over(earlier), F.lit(0)))
    return table.where(F.col("_hour") >= first).select(
        hour_start(F.col("_hour")).alias("hour"),
        (F.col("_before") + F.col("_at_start") + F.col("_joined")).alias("present"),
        (F.col("_before") + F.greatest("_at_start", "_top")).alias("peak"),
    )
