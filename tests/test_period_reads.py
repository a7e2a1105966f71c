"""Jobs read only the months they need, with the same rows as when they read everything."""

import re
from datetime import date, datetime

import builders as b
import pytest
from shiftwise.operators import pay
from shiftwise.operators.reports import leave_overlaps


def test_requested_ranges_over_months_and_without_days(spark):
    rows = [(i, 1, datetime(2025, m, d, h), a, None, None, False, False, None, None)
            for i, (m, d, h, a) in enumerate([(10, 31, 22, "in"), (11, 1, 6, "out"), (11, 30, 9, "in"), (12, 1, 0, "out"), (12, 1, 1, "in")])]
    asked = [(1, date(2025, 10, 31), date(2025, 12, 1)), (1, date(2025, 11, 1), date(2025, 11, 30)), (1, date(2025, 12, 1), date(2025, 11, 1))]
    got = pay.requested_statements(
        b.table(spark, "employees", [b.employee(1)]), b.table(spark, "attendance", rows), b.settings(spark), b.empty(spark, "advance_payments"),
        spark.createDataFrame(asked, "employee_id long, start_date date, end_date date"),
    ).collect()
    found = {k: sorted(r.attendance_id for r in got if (1, r.start_date, r.end_date) == k and r.attendance_id is not None) for k in asked}
    assert found == {asked[0]: [0, 1, 2, 3], asked[1]: [1], asked[2]: []}
    assert len(got) == 6  # the range without days has a row without a punch


def test_overlaps_of_leaves_over_many_months(spark):
    spans = [(1, "2025-01-31", "9999-12-31"), (2, "2025-03-31", "2025-04-01"), (3, "2025-04-01", "2025-06-30"), (4, "2025-04-02", "2025-04-30"), (5, "2025-01-01", "2025-01-30")]
    leaves = b.table(spark, "leaves", [(i, 1, date.fromisoformat(s), date.fromisoformat(e), "paid", "approved") for i, s, e in spans])
    got = {(r.first_id, r.second_id): r.overlap_days for r in leave_overlaps(leaves).collect()}
    assert got == {(1, 2): 2, (1, 3): 91, (1, 4): 29, (2, 3): 1, (3, 4): 29}
