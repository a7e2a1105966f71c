"""Login audit jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftwise.operators import logins
from shiftwise.operators.ranking import global_rank
from shiftwise.session import mark_complete, run_dir
from shiftwise.sources.sinks import read_table, write_table
from shiftwise.sources.tables import Tables, appended_path


def classify_logins(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Turn login attempts into audit rows and append them to the audit log table."""
    t = Tables(spark, data_dir)
    audit = logins.classify_logins(t.login_attempts, t.employees)
    out = out or run_dir(spark, "classify_logins")
    path = write_table(audit, appended_path(out, "audit_logs"))
    mark_complete(spark, out)
    return read_table(spark, path)


def audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole login audit trail, newest first, unpaged."""
    t = Tables(spark, data_dir)
    audit = logins.classify_logins(t.login_attempts, t.employees)
    return global_rank(audit, [F.col("ts").desc(), F.col("id").desc()])


def login_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per login name: attempts, failures and distinct addresses, for account-guessing review."""
    t = Tables(spark, data_dir)
    return logins.login_failure_summary(logins.classify_logins(t.login_attempts, t.employees))
