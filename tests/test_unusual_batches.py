"""Batches that bring late ids, nothing countable, huge amounts or very long leaves."""

import tempfile
from datetime import date, datetime
from decimal import Decimal

import builders as b
from shiftwise.operators.insights import monthly_activity
from shiftwise.operators.ledgers import decide_payout_requests
from shiftwise.operators.reports import duplicate_punches
from shiftwise.streaming.ledgers import stream_failed_login_alerts, stream_ledger_status_updates


def _write(df, folder, name):
    df.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def _tables(spark, punches=()):
    folder = tempfile.mkdtemp(prefix="run-")
    _write(b.table(spark, "employees", [b.employee(1), b.employee(2)]), folder, "employees")
    _write(b.holidays(spark, ["2026-01-26"]), folder, "holidays")
    _write(b.table(spark, "attendance", []), folder, "attendance")
    for name in ("leaves", "advance_payments", "payouts"):
        _write(b.table(spark, name, []), folder, name)
    return folder


def test_login_stream_without_failures_has_no_alerts(spark):
    folder, land = _tables(spark), tempfile.mkdtemp(prefix="run-")
    row = (1, "user1", datetime(2026, 1, 5, 9), True, "192.0.2.1")
    b.table(spark, "login_attempts", [row]).coalesce(1).write.mode("append").parquet(land)
    assert stream_failed_login_alerts(spark, folder, source_dir=land, glob="*.parquet").count() == 0


def test_ledger_stream_with_only_refused_changes(spark):
    folder, land = _tables(spark), tempfile.mkdtemp(prefix="run-")
    _write(b.table(spark, "leaves", [(7, 1, date(2026, 1, 5), date(2026, 1, 6), "paid", "pending")]), folder, "leaves")
    row = (1, datetime(2026, 1, 5, 9), "leave", 7, "cancelled")
    b.table(spark, "status_changes", [row]).coalesce(1).write.mode("append").parquet(land)
    got = stream_ledger_status_updates(spark, folder, source_dir=land, glob="*.parquet").collect()
    assert [tuple(r) for r in got] == [("leaves", 7, "pending")]


def test_huge_amounts_exceed_the_limit(spark):
    requests = spark.createDataFrame(
        [(i, 1, a, datetime(2026, 1, 5)) for i, a in enumerate([1e30, float("inf"), 5.0, None])],
        "request_id bigint, employee_id bigint, amount double, ts timestamp_ntz",
    )
    limits = spark.createDataFrame([(1, Decimal("100"))], "employee_id bigint, _limit decimal(20,6)")
    got = {r.request_id: r.decision for r in decide_payout_requests(requests, limits).collect()}
    assert got == {0: "exceeds_net", 1: "exceeds_net", 2: "accepted", 3: "invalid_amount"}


def test_leaves_of_any_length_count(spark):
    row = (1, 1, datetime(2026, 1, 5, 9), "in", None, None, False, False, None, None)
    leave = (1, 1, date(2025, 6, 1), date(9999, 12, 31), "paid", "approved")
    got = monthly_activity(
        b.table(spark, "attendance", [row]), b.table(spark, "employees", [b.employee(1)]), b.table(spark, "leaves", [leave])
    ).first()
    assert got.leave_days_next == 28
