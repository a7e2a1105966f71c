"""Plan shape of the fact-table jobs, and independence from the session time zone."""

import pytest

import oracle
from shiftwise.functions.periods import trailing_month
from shiftwise.operators import pay, sequence
from shiftwise.operators.attendance import  shift_pairs
from shiftwise.operators.reports import recent_attendance
from shiftwise.sources.tables import Tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _unbounded_single_partition(plan: str) -> list[str]:
    """Single-partition exchanges that are not the final step of a global aggregate.

    A global aggregate (such as the one-row rate table) gathers one partial row
    per task into one partition, which is bounded; anything else funnels rows.
    """
    lines = plan.split("\n")
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            if not ("Aggregate" in child and "partial_" in child):
                bad.append(line.strip())
    return bad


def test_period_filters_reach_the_scan(spark, tiny, monkeypatch_conf):
    monkeypatch_conf("spark.sql.maxMetadataStringLength", "2000")  # print the filters in full
    t = Tables(spark, tiny)
    df = pay.period_hours(t.attendance, trailing_month("2025-12-20"))
    plan = _plan(df)
    assert "GreaterThanOrEqual(ts,2025-11-20T00:00)" in plan and "LessThan(ts,2025-12-21T00:00)" in plan
