"""Table maintenance as bulk change jobs.

Each job takes the current table and a batch of changes and returns the next
snapshot plus, where changes can be refused, the refused rows with a reason.
Within a batch ``request_id`` gives the order: the last valid update of a row
wins, and the first insert of a unique key wins.  New ids are ``max(id) +
request_id``: deterministic, unique, and computed from one global maximum
instead of a global row numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise.functions.numbers import money
from shiftwise.operators.broadcast import with_single_row
from shiftwise.functions.text import escape_special
from shiftwise.sources.schemas import ADVANCE_STATUSES, DEFAULTS, LEAVE_STATUSES, LEAVE_TYPES

MAX_ADVANCE = "99999999.99"


def next_ids(df: DataFrame, table: DataFrame, request_col: str = "request_id") -> DataFrame:
    """Add ``id`` = max(table.id) + request id (max of an empty table counts as 0)."""
    top = table.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max_id"))
    return with_single_row(df, top).withColumn("id", F.col("_max_id") + F.col(request_col)).drop("_max_id")


def employee_ids(employees: DataFrame) -> DataFrame:
    """Ids of accounts with role exactly 'employee'."""
    return employees.where(F.col("role") == "employee").select(F.col("id").alias("employee_id"))


# ---------------------------------------------------------------- status changes

def latest_valid_changes(changes: DataFrame, target: str, statuses: tuple[str, ...]) -> DataFrame:
    """Per target id, the status of the valid change with the greatest request_id.

    Valid: target exactly ``target`` and status exactly one of ``statuses``.
    Redelivered copies share a request_id and are identical, so they cannot
    change which change is last.
    """
    valid = changes.where((F.col("target") == target) & F.col("status").isin(*statuses))
    return valid.groupBy("target_id").agg(F.max_by("status", "request_id").alias("_new_status"))


def refused_changes(changes: DataFrame, target: str, statuses: tuple[str, ...]) -> DataFrame:
    """Changes aimed at ``target`` whose status is not allowed, one row per request."""
    return (
        changes.where((F.col("target") == target) & ~F.coalesce(F.col("status").isin(*statuses), F.lit(False)))
        .dropDuplicates(["request_id"])
        .withColumn("reason", F.lit("invalid_status"))
    )


def apply_status(ledger: DataFrame, latest: DataFrame) -> DataFrame:
    cols = ledger.columns
    return (
        ledger.join(latest.withColumnRenamed("target_id", "id"), "id", "left")
        .withColumn("status", F.coalesce(F.col("_new_status"), F.col("status")))
        .select(*cols)
    )


def set_leave_status(leaves: DataFrame, changes: DataFrame) -> DataFrame:
    """Leaves with the last valid status change applied; any status may follow any other."""
    return apply_status(leaves, latest_valid_changes(changes, "leave", LEAVE_STATUSES))


def set_advance_status(advances: DataFrame, changes: DataFrame) -> DataFrame:
    """Advances with the last valid status change applied; there is no 'rejected' status."""
    return apply_status(advances, latest_valid_changes(changes, "advance", ADVANCE_STATUSES))


def confirm_payouts(payouts: DataFrame, changes: DataFrame) -> DataFrame:
    """Pending payouts named by a 'completed' confirmation become completed; nothing else moves."""
    confirmed = (
        changes.where((F.col("target") == "payout") & (F.col("status") == "completed"))
        .select(F.col("target_id").alias("id"))
        .distinct()
        .withColumn("_confirmed", F.lit(True))
    )
    cols = payouts.columns
    return (
        payouts.join(confirmed, "id", "left")
        .withColumn(
            "status",
            F.when(F.col("_confirmed") & (F.col("status") == "pending"), F.lit("completed")).otherwise(F.col("status")),
        )
        .select(*cols)
    )


# ---------------------------------------------------------------- staff requests

def submit_leaves(requests: DataFrame, employees: DataFrame) -> DataFrame:
    """Leave requests with ``reason`` null when accepted as a pending leave.

    No date or overlap checks: end before start, overlaps and past dates are
    accepted.  Leave type null means paid; other values are compared exactly.
    """
    leaves = requests.where(F.col("kind") == "leave").join(
        employee_ids(employees).withColumn("_emp", F.lit(True)), "employee_id", "left"
    )
    reason = (
        F.when(F.col("_emp").isNull(), F.lit("not_employee"))
        .when(F.col("start_date").isNull() | F.col("end_date").isNull(), F.lit("missing_date"))
        .when(F.col("leave_type").isNotNull() & ~F.col("leave_type").isin(*LEAVE_TYPES), F.lit("invalid_type"))
    )
    return leaves.withColumn("reason", reason).withColumn(
        "type", F.coalesce(F.col("leave_type"), F.lit(DEFAULTS["leaves"]["type"]))
    ).withColumn("status", F.lit("pending")).drop("_emp")


def submit_advances(requests: DataFrame, employees: DataFrame) -> DataFrame:
    """Advance requests with ``reason`` null when accepted as a pending advance.

    Amounts must be positive and fit the column; there is no check against pay.
    The advance is dated on the request day.
    """
    adv = requests.where(F.col("kind") == "advance").join(
        employee_ids(employees).withColumn("_emp", F.lit(True)), "employee_id", "left"
    )
    reason = (
        F.when(F.col("_emp").isNull(), F.lit("not_employee"))
        .when(F.col("amount").isNull() | (F.col("amount") <= 0), F.lit("invalid_amount"))
        .when(F.col("amount") > float(MAX_ADVANCE), F.lit("amount_too_large"))
    )
    return (
        adv.withColumn("reason", reason)
        .withColumn("amount", F.when(F.col("reason").isNull(), F.round(F.col("amount"), 2).cast("decimal(10,2)")))
        .withColumn("request_date", F.to_date("ts"))
        .withColumn("status", F.lit("pending"))
        .drop("_emp")
    )


# ---------------------------------------------------------------- payouts

def decide_payout_requests(requests: DataFrame, limits: DataFrame) -> DataFrame:
    """Decision per payout request against ``limits`` (employee_id, unrounded ``_limit``).

    First that applies: invalid_amount (null or <= 0), unknown_employee (not in
    the register), exceeds_net (amount above the limit, compared exactly),
    amount_too_large (it does not fit the column); else accepted.  Requests never lower each other's limit.
    """
    df = requests.join(limits, "employee_id", "left")
    amount = F.col("amount").try_cast("decimal(38,10)")  # null when too large for any limit
    decision = (
        F.when(F.col("amount").isNull() | (F.col("amount") <= 0), F.lit("invalid_amount"))
        .when(F.col("employee_id").isNull() | F.col("_limit").isNull(), F.lit("unknown_employee"))
        .when(amount.isNull() | (amount > F.col("_limit")), F.lit("exceeds_net"))
        .when(F.col("amount") > float(MAX_ADVANCE), F.lit("amount_too_large"))
        .otherwise(F.lit("accepted"))
    )
    return df.select(
        "request_id",
        "employee_id",
        "amount",
        decision.alias("decision"),
        money(F.col("_limit")).alias("limit_net"),
        "ts",
    )


def accepted_payouts(decided: DataFrame, payouts: DataFrame) -> DataFrame:
    """Accepted requests as new pending payouts dated at the request time."""
    acc = decided.where(F.col("decision") == "accepted")
    return next_ids(acc, payouts).select(
        "id",
        "employee_id",
        F.round(F.col("amount"), 2).cast("decimal(10,2)").alias("amount"),
        F.col("ts").alias("payout_date"),
        F.lit("pending").alias("status"),
    )


def settle_advances(advances: DataFrame, pay_rows: DataFrame) -> DataFrame:
    """Mark every approved advance of a settled employee as deducted.

    Settled: approved total above 0 and the unrounded month-to-date net, which
    already subtracts those advances, at least that total.  The net therefore has
    to cover the advance twice — the established settlement rule, which delays
    settlement and can leave advances outstanding.
    """
    settled = (
        pay_rows.where((F.col("advance") > 0) & (F.col("_net") >= F.col("advance")))
        .select("employee_id")
        .withColumn("_settled", F.lit(True))
    )
    cols = advances.columns
    return (
        advances.join(settled, "employee_id", "left")
        .withColumn(
            "status",
            F.when(F.coalesce(F.col("_settled"), F.lit(False)) & (F.col("status") == "approved"), F.lit("deducted"))
            .otherwise(F.col("status")),
        )
        .select(*cols)
    )


# ---------------------------------------------------------------- employees, holidays, settings

def first_per_key(df: DataFrame, key: Column, order_col: str = "request_id") -> DataFrame:
    """Flag the row with the smallest ``order_col`` per key (map-side combined, skew-safe)."""
    firsts = df.where(key.isNotNull()).groupBy(key.alias("_key")).agg(F.min(order_col).alias("_first"))
    return (
        df.withColumn("_key", key)
        .join(firsts, "_key", "left")
        .withColumn("_is_first", F.col(order_col) == F.col("_first"))
        .drop("_key", "_first")
    )


def onboard_employees(employees: DataFrame, requests: DataFrame) -> DataFrame:
    """New-employee requests with ``reason`` null when accepted.

    Refused: username null, empty or over 50 characters, or equal ignoring case to
    a stored username or to an earlier accepted request's.  Accepted rows get an
    escaped name, role 'employee' and the schema defaults for missing terms.
    """
    key = F.lower(F.col("username"))
    taken = employees.where(F.col("username").isNotNull()).select(F.lower("username").alias("_key")).distinct()
    taken = taken.withColumn("_taken", F.lit(True))
    df = first_per_key(requests, key).withColumn("_key", key).join(taken, "_key", "left")
    reason = (
        F.when(F.col("username").isNull() | (F.length("username") == 0), F.lit("missing_username"))
        .when(F.length("username") > 50, F.lit("username_too_long"))
        .when(F.col("_taken").isNotNull(), F.lit("username_taken"))
        .when(~F.col("_is_first"), F.lit("duplicate_in_batch"))
    )
    d = DEFAULTS["employees"]
    return df.select(
        "request_id",
        "username",
        escape_special(F.col("name")).alias("name"),
        F.lit("employee").alias("role"),
        F.col("hourly_rate").cast("decimal(10,2)").alias("hourly_rate"),
        F.coalesce(F.col("start_time"), F.lit(d["start_time"])).alias("start_time"),
        F.coalesce(F.col("end_time"), F.lit(d["end_time"])).alias("end_time"),
        F.coalesce(F.col("ot_rate").cast("decimal(10,2)"), F.lit(d["ot_rate"]).cast("decimal(10,2)")).alias("ot_rate"),
        F.coalesce(F.col("holiday_rate").cast("decimal(10,2)"), F.lit(d["holiday_rate"]).cast("decimal(10,2)")).alias(
            "holiday_rate"
        ),
        F.coalesce(F.col("tax_rate").cast("decimal(5,2)"), F.lit(d["tax_rate"]).cast("decimal(5,2)")).alias("tax_rate"),
        reason.alias("reason"),
    )


EMPLOYEE_TERMS = ["start_time", "end_time", "ot_rate", "holiday_rate", "tax_rate"]


def update_employees(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply term changes (request_id, employee_id and the five terms) to employees.

    Only rows with role exactly 'employee' change; the last change per employee
    wins; username, name, role and hourly rate never change.
    """
    last = changes.groupBy("employee_id").agg(
        F.max_by(F.struct(*EMPLOYEE_TERMS), "request_id").alias("_new")
    )
    cols = employees.columns
    df = employees.join(last.withColumnRenamed("employee_id", "id"), "id", "left")
    hit = F.col("_new").isNotNull() & (F.col("role") == "employee")
    for c in EMPLOYEE_TERMS:
        df = df.withColumn(c, F.when(hit, F.col(f"_new.{c}").cast(employees.schema[c].dataType)).otherwise(F.col(c)))
    return df.select(*cols)


def delete_employees(tables: dict[str, DataFrame], ids: DataFrame) -> dict[str, DataFrame]:
    """Remove the listed employees' attendance, leaves, advances and payouts, then the employees.

    Child rows go whatever the employee's role, while an employee row is removed
    only when its role is exactly 'employee': deleting an admin's id strips the
    admin's rows but keeps the account.  Login history is untouched.
    """
    gone = ids.select(F.col("employee_id")).distinct()
    out = {}
    for name in ("attendance", "leaves", "advance_payments", "payouts"):
        out[name] = tables[name].join(gone, "employee_id", "left_anti")
    emp = tables["employees"]
    removable = emp.join(gone.withColumnRenamed("employee_id", "id"), "id", "left_semi").where(
        F.col("role") == "employee"
    )
    out["employees"] = emp.join(removable.select("id"), "id", "left_anti")
    return out


def add_holidays(holidays: DataFrame, new: DataFrame) -> DataFrame:
    """Holiday requests (request_id, holiday_date, description) with ``reason`` null when accepted.

    Refused: null date, a date already stored, or a date taken by an earlier request.
    """
    stored = holidays.select(F.col("holiday_date").alias("_d")).distinct().withColumn("_stored", F.lit(True))
    df = first_per_key(new, F.col("holiday_date")).join(stored, F.col("holiday_date") == F.col("_d"), "left")
    reason = (
        F.when(F.col("holiday_date").isNull(), F.lit("missing_date"))
        .when(F.col("_stored").isNotNull(), F.lit("date_taken"))
        .when(~F.col("_is_first"), F.lit("duplicate_in_batch"))
    )
    return df.select(
        "request_id", "holiday_date", escape_special(F.col("description")).alias("description"), reason.alias("reason")
    )


def upsert_settings(settings: DataFrame, changes: DataFrame) -> DataFrame:
    """Settings after a batch (request_id, setting_name, setting_value): last change per name wins."""
    last = changes.groupBy("setting_name").agg(F.max_by("setting_value", "request_id").alias("_new"))
    merged = settings.join(last, "setting_name", "full")
    return merged.select(
        "id",
        "setting_name",
        F.coalesce(F.col("_new").cast("decimal(5,2)"), F.col("setting_value")).alias("setting_value"),
    )


def seed_defaults(settings: DataFrame, employees: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Settings and employees with the defaults added where absent.

    The three contribution rates are added only under names not yet stored, and
    an 'admin' account (rate 0) only if no username equals 'admin' ignoring case.
    Stored rows never change, so running it again adds nothing.
    """
    from shiftwise.operators.pay import DEFAULT_RATES

    spark = settings.sparkSession
    wanted = spark.createDataFrame(
        [(i + 1, name, value) for i, (name, value) in enumerate(DEFAULT_RATES.items())],
        "request_id bigint, setting_name string, setting_value string",
    ).withColumn("setting_value", F.col("setting_value").cast("decimal(5,2)"))
    missing = wanted.join(settings.select("setting_name"), "setting_name", "left_anti")
    new_settings = next_ids(missing, settings).select("id", "setting_name", "setting_value")

    d = DEFAULTS["employees"]
    admin = spark.createDataFrame(
        [(1, "admin", "Administrator", "admin")], "request_id bigint, username string, name string, role string"
    ).select(
        "request_id",
        "username",
        "name",
        "role",
        F.lit("0.00").cast("decimal(10,2)").alias("hourly_rate"),
        F.lit(d["start_time"]).alias("start_time"),
        F.lit(d["end_time"]).alias("end_time"),
        F.lit(d["ot_rate"]).cast("decimal(10,2)").alias("ot_rate"),
        F.lit(d["holiday_rate"]).cast("decimal(10,2)").alias("holiday_rate"),
        F.lit(d["tax_rate"]).cast("decimal(5,2)").alias("tax_rate"),
    )
    taken = employees.where(F.lower("username") == "admin").select(F.lit("admin").alias("username")).distinct()
    admin = admin.join(taken, "username", "left_anti")
    new_admin = next_ids(admin, employees).select(*employees.columns)
    return settings.unionByName(new_settings), employees.unionByName(new_admin)
