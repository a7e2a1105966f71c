"""Properties of the clock rules and the maintenance jobs on generated input."""

from datetime import datetime, timedelta
from decimal import Decimal

from hypothesis import  settings
from hypothesis import strategies as st

from builders import employee, empty, holidays, table
from shiftwise.operators import ledgers
from shiftwise.operators.attendance import classify_punches, clock_state

START = datetime(2024, 3, 1, 6, 0)

# A generated punch: (employee 7 or 8, minutes after the previous punch, action, on site or not).
PUNCH = st.tuples(st.sampled_from([7, 8]), st.integers(0, 900), st.sampled_from(["in", "out", "break"]),
                  st.booleans())


def _classify(spark, rows, attendance=None):
    emps = table(spark, "employees", [employee(7), employee(8)])
    att = attendance if attendance is not None else empty(spark, "attendance")
    return classify_punches(table(spark, "punches", rows), emps, holidays(spark, []), clock_state(att))


def _changes(spark, rows):
    return spark.createDataFrame(
        [(i + 1, datetime(2024, 1, 1), t, tid, s) for i, (t, tid, s) in enumerate(rows)],
        "request_id bigint, ts timestamp_ntz, target string, target_id bigint, status string")


def test_confirming_payouts_twice_changes_nothing(spark):
    payouts = table(spark, "payouts", [(1, 7, Decimal("10.00"), datetime(2024, 1, 1), "pending"),
                                       (2, 7, Decimal("20.00"), datetime(2024, 1, 1), "completed"),
                                       (3, 8, Decimal("30.00"), datetime(2024, 1, 1), "pending")])
    changes = _changes(spark, [("payout", 1, "completed"), ("payout", 1, "completed"), ("payout", 9, "completed"),
                               ("payout", 3, "pending")])
    once = ledgers.confirm_payouts(payouts, changes)
    twice = ledgers.confirm_payouts(once, changes)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert {r.id: r.status for r in once.collect()} == {1: "completed", 2: "completed", 3: "pending"}


def test_rate_upsert_is_idempotent(spark):
    settings_df = table(spark, "settings", [(1, "etf_rate", Decimal("3.00"))])
    changes = spark.createDataFrame([(1, "etf_rate", Decimal("3.50")), (2, "bonus", Decimal("1.00"))],
                                    "request_id bigint, setting_name string, setting_value decimal(5,2)")
    once = ledgers.upsert_settings(settings_df, changes)
    twice = ledgers.upsert_settings(once, changes)
    assert _pairs(once) == _pairs(twice) == [("bonus", Decimal("1.00")), ("etf_rate", Decimal("3.50"))]


def _pairs(df):
    return sorted((r.setting_name, r.setting_value) for r in df.collect())


def test_deleting_twice_changes_nothing(spark):
    emps = table(spark, "employees", [employee(1, role="admin"), employee(2), employee(3)])
    att = table(spark, "attendance", [
        (10, 2, datetime(2024, 2, 5, 9), "in", Decimal(0), Decimal(0), False, False, None, None),
        (11, 3, datetime(2024, 2, 5, 9), "in", Decimal(0), Decimal(0), False, False, None, None)])
    tables = {"employees": emps, "attendance": att, "leaves": empty(spark, "leaves"),
              "advance_payments": empty(spark, "advance_payments"), "payouts": empty(spark, "payouts")}
    ids = spark.createDataFrame([(1,), (2,)], "employee_id bigint")
    once = ledgers.delete_employees(tables, ids)
    twice = ledgers.delete_employees(once, ids)
    for name in tables:
        assert sorted(map(tuple, once[name].collect())) == sorted(map(tuple, twice[name].collect()))
