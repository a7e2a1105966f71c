"""Small hand-built tables for unit tests, typed with the library's schemas."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from shiftwise.sources.schemas import schema


def table(spark, name, rows):
    return spark.createDataFrame(rows, schema(name))


def employee(id_, rate="500.00", end="18:00:00", ot="1.50", hol="2.00", tax="10.00", role="employee",
             username=None, name=None, start="09:00:00"):
    return (id_, username or f"user{id_}", name or f"Person {id_}", role, Decimal(rate), start, end, Decimal(ot),
            Decimal(hol), Decimal(tax))


def holidays(spark, days):
    return table(spark, "holidays", [(i + 1, date.fromisoformat(d), f"day {i}") for i, d in enumerate(days)])


def settings(spark, rates=(("etf_rate", "3.00"), ("epf_employee_rate", "8.00"), ("epf_employer_rate", "12.00"))):
    return table(spark, "settings", [(i + 1, n, Decimal(v)) for i, (n, v) in enumerate(rates)])


def empty(spark, name):
    return spark.createDataFrame([], schema(name))
