"""Clock-in recording and live clock status from the punch stream.

Punches are judged per employee in arrival (id) order.  A valid punch whose time
is earlier than the employee's latest earlier valid punch (or latest stored
attendance row) is refused as ``late`` and leaves the clock alone; otherwise the
batch rules apply.  Because a late punch never moves the reference time, that
time is the running maximum of earlier valid punch times, so the rule is a
running max plus the usual alternation scan — no sequential fold.

State between micro-batches is one row per employee: last valid action, latest
valid time and last clock-in.  Each micro-batch writes the rows of the employees it
touches; now and then one writes the whole state, so that few changes have to be read.
Redelivered punches are those whose id an earlier micro-batch wrote; a new punch counts
whatever its id.

Every micro-batch is a change of the attendance table: later jobs see its rows when given the
stream's folder (see ``sources.tables``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftwise.functions.geo import SITE_LAT, SITE_LNG, SITE_RADIUS_KM
from shiftwise.operators.attendance import (
    ATTENDANCE_COLUMNS,
    clock_state,
    employee_roles,
    flag_days,
    merge_clock_state,
    sequence_punches,
    shift_hours,
    validate_punches,
)
from shiftwise.operators.sequence import Carry, scan
from shiftwise.session import committed, run_dir
from shiftwise.sources.schemas import schema
from shiftwise.sources.sinks import read_table, write_replace
from shiftwise.sources.tables import Tables
from shiftwise.streaming.common import changes_before, file_stream, publishing, read_changes, run_available, unseen


#: Ids that share a bucket of the ordered scans, which bounds an account's rows in one task.
SLOT_IDS = 1 << 16
#: Every so many micro-batches the state of all employees is written, not only of those touched.
WHOLE_STATE = 50

#: Recorded and refused punches within a change.
ACCEPTED, REFUSED = "attendance/outcome=accepted", "attendance/outcome=rejected"

STATE = StructType().add("employee_id", "long").add("last_action", "string").add("max_ts", "timestamp_ntz").add("last_in_ts", "timestamp_ntz")
STATUS = StructType().add("employee_id", "long").add("last_action", "string").add("last_ts", "timestamp_ntz").add("last_id", "long").add(
    "last_in_ts", "timestamp_ntz")


def arrival_state(attendance: DataFrame) -> DataFrame:
    """Initial stream state from stored attendance."""
    return arrival_state_from_status(clock_state(attendance))


def arrival_state_from_status(s: DataFrame) -> DataFrame:
    """Initial stream state from a clock status table (latest action, time and clock-in)."""
    return s.select("employee_id", "last_action", F.col("last_ts").alias("max_ts"), "last_in_ts")


def latest_state(spark: SparkSession, out: str, name: str, columns: StructType, before: int | None = None) -> DataFrame:
    """The newest row of each employee in the state table ``name``, after all micro-batches or those before one."""
    numbers = changes_before(spark, out, before)
    whole = max((n for n in numbers if n % WHOLE_STATE == WHOLE_STATE - 1), default=0)
    known = StructType([*columns.fields]).add("version", "long")
    rows = read_changes(spark, out, known, name, before=before, since=whole)
    if not whole:
        rows = rows.unionByName(read_table(spark, f"{out}/{name}_initial", columns).withColumn("version", F.lit(-1).cast("long")))
    newest = rows.groupBy("employee_id").agg(F.max_by(F.struct(*columns.names[1:]), "version").alias("row"))
    return newest.select("employee_id", "row.*")


def classify_arrivals(
    punches: DataFrame,
    employees: DataFrame,
    holidays: DataFrame,
    state: DataFrame,
    site: tuple[float, float, float] = (SITE_LAT, SITE_LNG, SITE_RADIUS_KM),
) -> DataFrame:
    """One micro-batch of punches with ``reason`` (null when recorded) and attendance columns."""
    p = punches.select("id", "employee_id", "ts", "action", "latitude", "longitude")
    p = p.withColumn("_slot", F.floor(F.col("id") / SLOT_IDS))
    p = p.repartition("employee_id", "_slot").dropDuplicates(["employee_id", "_slot", "id"])
    p = validate_punches(p, *site)
    ok = F.col("check").isNull()
    init = state.select("employee_id", F.col("max_ts").alias("prev_ts"))
    order = ["id"]
    p = scan(p, "employee_id", "_slot", order, [Carry("prev_ts", F.when(ok, F.col("ts")), "max")], init)
    p = p.withColumn("late", ok & F.coalesce(F.col("ts") < F.col("prev_ts"), F.lit(False)))
    p = p.withColumn("_gate", F.coalesce(F.col("check"), F.when(F.col("late"), F.lit("late"))))
    p = p.withColumn("_live", F.col("_gate").isNull())
    p = sequence_punches(p, state, order=order, gate="_gate")
    p = p.join(employee_roles(employees).withColumn("_is_emp", F.lit(True)), "employee_id", "left")
    reason = (
        F.when(F.col("_is_emp").isNull(), F.lit("not_employee"))
        .when(F.col("check").isNotNull(), F.col("check"))
        .when(F.col("late"), F.lit("late"))
        .when(~F.col("accepted") & (F.col("action") == "in"), F.lit("already_clocked_in"))
        .when(~F.col("accepted"), F.lit("not_clocked_in"))
    )
    p = p.withColumn("reason", reason)
    return shift_hours(flag_days(p, holidays))


def next_state(state: DataFrame, classified: DataFrame) -> DataFrame:
    """State after a micro-batch: the batch's last live action and clock-in win, times and ids take the max."""
    batch = classified.groupBy("employee_id").agg(
        F.max_by(F.when(F.col("_live"), F.col("action")), F.when(F.col("_live"), F.col("id"))).alias("_action"),
        F.max(F.when(F.col("_live"), F.col("ts"))).alias("_ts"),
        F.max_by(
            F.when(F.col("accepted") & (F.col("action") == "in"), F.col("ts")),
            F.when(F.col("accepted") & (F.col("action") == "in"), F.col("id")),
        ).alias("_in"),
    )
    merged = state.join(batch, "employee_id", "full")
    return merged.select(
        "employee_id",
        F.coalesce(F.col("_action"), F.col("last_action")).alias("last_action"),
        F.greatest(F.col("_ts"), F.col("max_ts")).alias("max_ts"),
        F.coalesce(F.col("_in"), F.col("last_in_ts")).alias("last_in_ts"),
    )


def run_attendance_stream(
    spark: SparkSession,
    data_dir: str,
    source_dir: str | None = None,
    glob: str | None = None,
    out: str | None = None,
    max_files_per_trigger: int | None = None,
) -> str:
    """Run the punch stream until the available input is processed; return its output folder.

    Each micro-batch is one change: its write appends the accepted rows to attendance and keeps the refused
    punches (with reason, including ``late``) beside them; the clock state and the live clock
    status of the employees touched are then derived from what was written.  Restarting on the
    same ``out`` resumes from Spark's checkpoint and the last finished change.
    """
    t = Tables(spark, data_dir)
    out = out or run_dir(spark, "stream_attendance")
    if not committed(spark, f"{out}/state_initial"):
        write_replace(clock_state(t.attendance).select(*STATUS.names), f"{out}/status_initial")
        status = read_table(spark, f"{out}/status_initial")
        write_replace(arrival_state_from_status(status), f"{out}/state_initial")

    def write(batch: DataFrame, epoch: int, change: str) -> None:
        new = unseen(batch, read_changes(spark, out, rows_schema(), ACCEPTED, REFUSED, before=epoch))
        state = latest_state(spark, out, "state", STATE, epoch)
        status = latest_state(spark, out, "status", STATUS, epoch)
        touched = new.select("employee_id").distinct()
        known = state.join(touched, "employee_id", "left_semi")
        write_replace(stream_rows(classify_arrivals(new, t.employees, t.holidays, known)), f"{change}/attendance", partition_by="outcome")
        written = spark.read.schema(rows_schema()).parquet(f"{change}/attendance").where(F.col("employee_id").isNotNull())
        accepted = written.where(F.col("outcome") == "accepted").select(*ATTENDANCE_COLUMNS)
        if epoch % WHOLE_STATE != WHOLE_STATE - 1:
            touched = written.select("employee_id").distinct()
            state, status = (s.join(touched, "employee_id", "left_semi") for s in (state, status))
        version = F.lit(epoch).cast("long")
        write_replace(merge_clock_state(status, accepted).withColumn("version", version), f"{change}/status")
        write_replace(next_state(state, written).withColumn("version", version), f"{change}/state")

    stream = file_stream(spark, source_dir or data_dir, "punches", glob, max_files_per_trigger)
    run_available(stream, publishing(spark, out, write), f"{out}/_checkpoint")
    return out


def rows_schema() -> StructType:
    """Schema of the rows of a micro-batch: attendance columns, refusal fields and the outcome."""
    return StructType(
        schema("attendance").fields
        + StructType.fromDDL("reason string, distance_km double, _live boolean, accepted boolean, outcome string").fields
    )


def stream_rows(classified: DataFrame) -> DataFrame:
    """Recorded rows and the quarantine of one micro-batch as the two ``outcome`` partitions."""
    ok = F.col("reason").isNull()
    keep = ("id", "employee_id", "ts", "action")
    coords = ("latitude", "longitude")
    return classified.select(
        *keep,
        *[F.when(ok, F.col(c)).alias(c) for c in ATTENDANCE_COLUMNS if c not in keep + coords],
        *[F.when(ok, F.round(F.col(c).cast("decimal(20,10)"), 6).cast("decimal(10,6)")).alias(c) for c in coords],
        "reason",
        "distance_km",
        "_live",
        F.coalesce(F.col("accepted"), F.lit(False)).alias("accepted"),
        F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
    )


def quarantined(spark: SparkSession, out: str) -> DataFrame:
    """All punches a stream run refused, with the reason (including ``late``)."""
    rows = read_changes(spark, out, rows_schema(), REFUSED)
    return rows.select("id", "employee_id", "ts", "action", "reason", "distance_km")


def recorded_rows(spark: SparkSession, out: str) -> DataFrame:
    """All attendance rows a stream run appended."""
    return read_changes(spark, out, rows_schema(), ACCEPTED).select(*ATTENDANCE_COLUMNS)


def live_status(spark: SparkSession, out: str) -> DataFrame:
    """The clock status of every employee after the latest micro-batch."""
    return latest_state(spark, out, "status", STATUS).select("employee_id", "last_action", "last_ts", "last_in_ts")


def stream_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record clock-ins and clock-outs continuously from the punch stream (late punches refused)."""
    return recorded_rows(spark, run_attendance_stream(spark, data_dir))


def stream_clock_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's live clock state, updated per micro-batch from the punch stream."""
    return live_status(spark, run_attendance_stream(spark, data_dir))
