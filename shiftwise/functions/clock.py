"""Clock arithmetic on wall-clock (zone-free) timestamps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)
DEFAULT_END_TIME = "18:00:00"


def ntz(value: datetime) -> Column:
    """A wall-clock timestamp literal, independent of the session and Python time zones."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00 on the same wall clock; no zone is involved."""
    return F.timestamp_diff("SECOND", ntz(_EPOCH), ts)


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in whole seconds."""
    return F.timestamp_diff("SECOND", start, end)


def time_of_day_seconds(hms: Column, default: str = DEFAULT_END_TIME) -> Column:
    """Seconds after midnight of an ``HH:mm:ss`` string; null or unreadable takes ``default``."""
    parts = F.split(F.coalesce(hms, F.lit(default)), ":")
    h = F.try_element_at(parts, F.lit(1)).try_cast("int")
    m = F.try_element_at(parts, F.lit(2)).try_cast("int")
    s = F.coalesce(F.try_element_at(parts, F.lit(3)).try_cast("int"), F.lit(0))
    dh, dm, ds = (int(x) for x in default.split(":"))
    parsed = h * 3600 + m * 60 + s
    return F.coalesce(parsed, F.lit(dh * 3600 + dm * 60 + ds))


def at_time_of_day(day_of: Column, seconds_after_midnight: Column) -> Column:
    """The timestamp on the date of ``day_of`` at the given seconds after midnight."""
    return F.timestamp_add("SECOND", seconds_after_midnight, F.to_date(day_of).cast("timestamp_ntz"))


def is_sunday(ts: Column) -> Column:
    return F.dayofweek(ts) == 1
