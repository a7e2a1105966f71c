"""Exact decimal arithmetic for hours and money.

Durations are summed as whole seconds and converted once.  Money is kept exact in
decimals and rounded half up (away from zero) to cents only at output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(20,2)"
EXACT = "decimal(24,6)"
HOURS4 = "decimal(12,4)"
HOURS2 = "decimal(12,2)"
STORED_HOURS = "decimal(5,2)"


def hours_from_seconds(seconds: Column) -> Column:
    """Seconds / 3600 rounded half up to 4 places, as DECIMAL(12,4); null counts 0."""
    exact = F.coalesce(seconds, F.lit(0)).cast("decimal(20,0)") / F.lit(3600).cast("decimal(4,0)")
    return F.round(exact, 4).cast(HOURS4)


def stored_hours(seconds: Column) -> Column:
    """Hours as stored on a clock-out: floor((seconds + 18) / 36) hundredths, DECIMAL(5,2)."""
    hundredths = F.floor((seconds + F.lit(18)) / F.lit(36))
    return (hundredths.cast("decimal(12,0)") * F.lit(0.01).cast("decimal(3,2)")).cast(STORED_HOURS)


def zero(col: Column) -> Column:
    """Null counts as 0."""
    return F.coalesce(col, F.lit(0))


def percent_of(amount: Column, rate: Column) -> Column:
    """``amount * rate / 100``, exact: the rate is multiplied by 0.01 instead of divided."""
    return (amount.cast(EXACT) * zero(rate).cast("decimal(7,2)") * F.lit(0.01).cast("decimal(3,2)")).cast(
        "decimal(32,10)"
    )


def money(col: Column) -> Column:
    """Round half up to cents, DECIMAL(20,2)."""
    return F.round(col, 2).cast(MONEY)


def money_text(col: Column) -> Column:
    """Printed amount: null as 0, rounded half away from zero to 2 places, comma thousands."""
    return F.format_number(F.round(zero(col).cast("decimal(38,10)"), 2), 2)
