"""Constraint check of the stored tables.

Parquet enforces no keys, so the schema's rules become a query that lists every
(table, id, rule) that is broken.  The rules of single rows are worked out together,
keys by grouped counts; nothing is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftwise.sources.schemas import (
    ACTIONS,
    ADVANCE_STATUSES,
    LEAVE_STATUSES,
    LEAVE_TYPES,
    PAYOUT_STATUSES,
    ROLES,
)

CHILD_TABLES = ("attendance", "leaves", "advance_payments", "payouts")

# (table, column, allowed values) of the enumerated columns.
ENUMS = [
    ("employees", "role", ROLES),
    ("attendance", "action", ACTIONS),
    ("leaves", "type", LEAVE_TYPES),
    ("leaves", "status", LEAVE_STATUSES),
    ("advance_payments", "status", ADVANCE_STATUSES),
    ("payouts", "status", PAYOUT_STATUSES),
]

# (table, column, maximum characters) of the bounded text columns.
LENGTHS = [
    ("employees", "username", 50),
    ("employees", "name", 100),
    ("holidays", "description", 100),
    ("settings", "setting_name", 50),
]

# (table, column) pairs that must not be null.
NOT_NULL = [
    ("advance_payments", "amount"),
    ("advance_payments", "request_date"),
    ("payouts", "amount"),
    ("settings", "setting_value"),
]


# (table, SQL of the key, rule) of the keys besides ``id`` that two rows must not share.
UNIQUE = [
    ("employees", "lower(username)", "duplicate_username"),
    ("holidays", "holiday_date", "duplicate_holiday_date"),
    ("settings", "setting_name", "duplicate_setting_name"),
]


def _row_rules(table: str) -> dict[str, Column]:
    """Rules that a row of ``table`` breaks by itself; ``_known`` is null where its employee is missing."""
    broken = [("too_long", F.char_length(col) > limit) for name, col, limit in LENGTHS if name == table]
    broken += [("bad_value", ~F.col(col).isin(*allowed)) for name, col, allowed in ENUMS if name == table]
    broken += [("null_value", F.col(col).isNull()) for name, col in NOT_NULL if name == table]
    if table in CHILD_TABLES:
        broken.append(("missing_employee", F.col("employee_id").isNotNull() & F.col("_known").isNull()))
    rules: dict[str, Column] = {}
    for rule, cond in broken:
        cond = F.coalesce(cond, F.lit(False))
        rules[rule] = rules[rule] | cond if rule in rules else cond
    return rules


def _broken_rows(df: DataFrame, table: str, known: DataFrame) -> DataFrame:
    """All row rules of a table in one pass over it."""
    if table in CHILD_TABLES:
        df = df.join(known, "employee_id", "left")
    rules = F.array_compact(F.array(*(F.when(cond, F.lit(rule)) for rule, cond in _row_rules(table).items())))
    return df.select("id", F.explode(rules).alias("rule"))


def _duplicates(df: DataFrame, key: Column, rule: str) -> DataFrame:
    """Rows whose non-null ``key`` is shared with another row of the table."""
    keyed = df.select("id", key.alias("_k")).where(F.col("_k").isNotNull())
    shared = keyed.groupBy("_k").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return keyed.join(shared, "_k", "left_semi").select("id", F.lit(rule).alias("rule"))


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table_name, id, rule) that is broken.

    Each table is read once for the rules of single rows and once for its ids; the other keys
    belong to small tables.
    """
    known = tables["employees"].select(F.col("id").alias("employee_id")).distinct().withColumn("_known", F.lit(True))
    parts = []
    for name, df in tables.items():
        twice = df.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        found = [twice.select("id", F.lit("duplicate_id").alias("rule"))]
        if _row_rules(name):
            found.append(_broken_rows(df, name, known))
        found += [_duplicates(df, F.expr(key), rule) for table, key, rule in UNIQUE if table == name]
        parts += [rows.select(F.lit(name).alias("table_name"), "id", "rule") for rows in found]
    return reduce(DataFrame.unionByName, parts).distinct()
