"""Jobs that chain recording and reporting agree with the parts run separately."""

import tempfile

import oracle
from shiftwise.operators.reports import clock_status
from shiftwise.streaming.attendance import live_status, recorded_rows, run_attendance_stream


def test_live_status_equals_status_over_stored_and_streamed_rows(spark, sf001):
    out = run_attendance_stream(spark, sf001)
    stored = spark.read.parquet(f"{sf001}/attendance.parquet")
    expected = clock_status(stored.unionByName(recorded_rows(spark, out)))
    assert sorted(map(tuple, live_status(spark, out).collect())) == sorted(map(tuple, expected.collect()))
