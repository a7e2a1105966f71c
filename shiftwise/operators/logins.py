"""Login audit: classify attempts into audit rows and summarise failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftwise.functions.text import escape_special


def account_index(employees: DataFrame) -> DataFrame:
    """One row per lower-cased username: the role of the lowest employee id holding it."""
    return (
        employees.where(F.col("username").isNotNull())
        .groupBy(F.lower("username").alias("_login"))
        .agg(F.min_by("role", "id").alias("_role"), F.lit(True).alias("_matched"))
    )


def classify_logins(attempts: DataFrame, employees: DataFrame, distinct: bool = True) -> DataFrame:
    """Audit rows of login attempts.

    The typed username is escaped, then matched ignoring case (spaces and accents
    matter) against stored usernames; several matches take the lowest employee
    id.  role is the match's role or 'unknown'; status is 'success' only for a
    match with a correct password.  Redelivered attempts (same id) count once.
    """
    rows = attempts.dropDuplicates(["id"]) if distinct else attempts
    rows = rows.withColumn("username", escape_special(F.col("username")))
    rows = rows.withColumn("_login", F.lower("username")).join(account_index(employees), "_login", "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    return rows.select(
        "id",
        "username",
        "ts",
        F.when(matched, F.col("_role")).otherwise(F.lit("unknown")).alias("role"),
        F.when(matched & F.coalesce(F.col("password_ok"), F.lit(False)), F.lit("success"))
        .otherwise(F.lit("failure"))
        .alias("status"),
        "ip_address",
    )


def login_failure_summary(audit: DataFrame) -> DataFrame:
    """Per lower-cased login: attempts, failures, distinct addresses, first and last attempt."""
    return audit.groupBy(F.lower("username").alias("login")).agg(
        F.first("role").alias("role"),
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("status") == "failure", 1)).alias("failures"),
        F.countDistinct("ip_address").alias("distinct_ips"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def failed_login_bursts(audit: DataFrame, min_failures: int = 10, window: str = "10 minutes") -> DataFrame:
    """Per ten-minute window (aligned to whole hours) and address: bursts of failures."""
    fails = audit.where((F.col("status") == "failure") & F.col("ip_address").isNotNull())
    w = F.window(F.col("ts"), window)
    return (
        fails.groupBy(w.alias("w"), "ip_address")
        .agg(F.count(F.lit(1)).alias("failures"), F.countDistinct(F.lower("username")).alias("distinct_logins"))
        .where(F.col("failures") >= min_failures)
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "ip_address",
            "failures",
            "distinct_logins",
        )
    )
