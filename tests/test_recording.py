"""Punch recording equals a plain per-employee loop over the same rules."""

import pandas as pd
import pytest

import bruteforce
from shiftwise.streaming.attendance import quarantined, recorded_rows, run_attendance_stream


def _compare(acc, rej, ba, br):
    m = acc.merge(ba, on="id", how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    assert ((m.overtime_hours.astype(float) * 100).round().astype(int) == m.ot).all()
    assert ((m.holiday_hours.astype(float) * 100).round().astype(int) == m.hol).all()
    assert (m.is_holiday_x == m.is_holiday_y).all() and (m.is_sunday_x == m.is_sunday_y).all()
    r = rej.merge(br, on="id", how="outer", indicator=True)
    assert (r["_merge"] == "both").all()
    assert (r.reason_x == r.reason_y).all()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stream_recording_matches_loop(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    out = run_attendance_stream(spark, d)
    acc = recorded_rows(spark, out).toPandas()
    rej = quarantined(spark, out).toPandas()
    ba, br = bruteforce.stream(d)
    _compare(acc, rej, ba, br)
