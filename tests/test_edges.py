"""Edge cases of the clock, pay and login rules, on small built rows."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from builders import employee, empty, holidays, settings, table
from shiftwise.functions.periods import trailing_month
from shiftwise.operators import ledgers, pay
from shiftwise.operators.attendance import classify_punches, clock_state, shift_pairs
from shiftwise.operators.logins import classify_logins


def classify(spark, rows, emps=None, attendance=None):
    emps = emps or table(spark, "employees", [employee(7)])
    att = attendance if attendance is not None else empty(spark, "attendance")
    out = classify_punches(table(spark, "punches", rows), emps, holidays(spark, []), clock_state(att))
    return {r.id: r for r in out.collect()}


def test_same_second_pairs_with_earlier_in(spark):
    att = table(spark, "attendance", [
        (1, 7, datetime(2024, 2, 5, 8), "in", Decimal(0), Decimal(0), False, False, None, None),
        (2, 7, datetime(2024, 2, 5, 9), "in", Decimal(0), Decimal(0), False, False, None, None),
        (3, 7, datetime(2024, 2, 5, 9), "out", Decimal(0), Decimal(0), False, False, None, None),
        (4, 7, datetime(2024, 2, 6, 9), "out", Decimal(0), Decimal(0), False, False, None, None),
    ])
    pairs = {r.out_id: (r.in_id, r.duration_seconds) for r in shift_pairs(att).collect()}
    assert pairs == {3: (1, 3600), 4: (2, 86400)}


def test_trailing_month_clamps_to_month_end():
    assert trailing_month("2024-03-31")[0] == datetime(2024, 2, 29)


def test_default_rates_when_settings_empty(spark):
    r = pay.contribution_rates(empty(spark, "settings")).first()
    assert (r.etf_rate, r.epf_employee_rate, r.epf_employer_rate) == (Decimal("3.00"), Decimal("8.00"), Decimal("12.00"))


def test_no_punches_gives_negative_net(spark):
    emps = table(spark, "employees", [employee(7)])
    adv = table(spark, "advance_payments", [(1, 7, Decimal("100.00"), date(2024, 2, 1), "approved")])
    reg = pay.register_rows(pay.pay_over_period(emps, empty(spark, "attendance"), settings(spark), adv,
                                                empty(spark, "payouts"), trailing_month("2024-02-20"))).first()
    assert reg.regular_hours == Decimal("0.0000") and reg.net == Decimal("-100.00")


def test_delete_admin_keeps_account(spark):
    emps = table(spark, "employees", [employee(1, role="admin"), employee(2)])
    att = table(spark, "attendance", [
        (10, 1, datetime(2024, 2, 5, 9), "in", Decimal(0), Decimal(0), False, False, None, None),
        (11, 2, datetime(2024, 2, 5, 9), "in", Decimal(0), Decimal(0), False, False, None, None)])
    ids = spark.createDataFrame([(1,), (2,)], "employee_id bigint")
    tables = {"employees": emps, "attendance": att, "leaves": empty(spark, "leaves"),
              "advance_payments": empty(spark, "advance_payments"), "payouts": empty(spark, "payouts")}
    out = ledgers.delete_employees(tables, ids)
    assert [r.id for r in out["employees"].collect()] == [1]
    assert out["attendance"].count() == 0


def test_login_classification(spark):
    emps = table(spark, "employees", [employee(1, username="Alice", role="admin"), employee(2, username="alice")])
    # Made-up login attempts for the test.
    attempts = spark.createDataFrame(
        [(1, "ALICE", datetime(2024, 1, 1), True, "192.0.2.1"), (2, "bob", datetime(2024, 1, 1), True, None),
         (3, "alice", datetime(2024, 1, 1), False, "192.0.2.1"), (3, "alice", datetime(2024, 1, 1), False, "192.0.2.1"),
         (4, "a<b>", datetime(2024, 1, 1), True, "192.0.2.9")],
        "id bigint, username string, ts timestamp_ntz, password_ok boolean, ip_address string")
    got = {r.id: (r.username, r.role, r.status) for r in classify_logins(attempts, emps).collect()}
    assert got == {1: ("ALICE", "admin", "success"), 2: ("bob", "unknown", "failure"),
                   3: ("alice", "admin", "failure"), 4: ("a&#60;b&#62;", "unknown", "failure")}


def test_status_changes_last_valid_wins(spark):
    leaves = table(spark, "leaves", [(1, 7, date(2024, 1, 1), date(2024, 1, 2), "paid", "pending")])
    changes = spark.createDataFrame(
        [(1, datetime(2024, 1, 1), "leave", 1, "approved"), (2, datetime(2024, 1, 1), "leave", 1, "Rejected"),
         (3, datetime(2024, 1, 1), "leave", 1, "rejected"), (4, datetime(2024, 1, 1), "leave", 1, "cancelled"),
         (3, datetime(2024, 1, 1), "leave", 1, "rejected")],
        "request_id bigint, ts timestamp_ntz, target string, target_id bigint, status string")
    assert ledgers.set_leave_status(leaves, changes).first().status == "rejected"


def test_onboarding_refuses_taken_and_repeated_names(spark):
    emps = table(spark, "employees", [employee(1, username="ann")])
    reqs = spark.createDataFrame(
        [(1, "ANN", "x"), (2, "bo", 'B "&" <o>'), (3, "BO", "y"), (4, "", "z"), (5, "c" * 51, "w")],
        "request_id bigint, username string, name string",
    ).select("request_id", "username", "name", F.lit(None).cast("decimal(10,2)").alias("hourly_rate"),
             F.lit(None).cast("string").alias("start_time"), F.lit(None).cast("string").alias("end_time"),
             F.lit(None).cast("decimal(10,2)").alias("ot_rate"), F.lit(None).cast("decimal(10,2)").alias("holiday_rate"),
             F.lit(None).cast("decimal(5,2)").alias("tax_rate"))
    got = {r.request_id: (r.reason, r.name, r.end_time) for r in ledgers.onboard_employees(emps, reqs).collect()}
    assert got[1][0] == "username_taken" and got[3][0] == "duplicate_in_batch"
    assert got[4][0] == "missing_username" and got[5][0] == "username_too_long"
    assert got[2] == (None, "B &#34;&#38;&#34; &#60;o&#62;", "18:00:00")
