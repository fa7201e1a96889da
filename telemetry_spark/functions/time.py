"""Time bucketing over timestamp_ntz values.

A bucket is ``period`` whole units counted from a fixed origin, left-closed
and labelled by its start.  The origin 1900-01-01 00:00 is a Monday and the
start of a year, so weeks start on Monday and months, quarters and years
start on their first day.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ORIGIN = "1900-01-01 00:00:00"

# Resampling codes accepted by the series operators, mapped to a Spark
# datetime unit and a multiplier of that unit.
UNITS = {
    "S": ("SECOND", 1),
    "T": ("MINUTE", 1),
    "MIN": ("MINUTE", 1),
    "H": ("HOUR", 1),
    "D": ("DAY", 1),
    "W": ("DAY", 7),
    "M": ("MONTH", 1),
    "MS": ("MONTH", 1),
    "Q": ("MONTH", 3),
    "QS": ("MONTH", 3),
    "A": ("YEAR", 1),
    "Y": ("YEAR", 1),
    "AS": ("YEAR", 1),
    "YS": ("YEAR", 1),
}


def resolve_unit(code: str, period: int) -> tuple[str, int]:
    """The Spark unit and the number of those units in one bucket."""
    if not isinstance(period, int) or isinstance(period, bool) or period < 1:
        raise ValueError(f"period must be a positive integer, got {period!r}")
    key = str(code).strip().upper()
    if key not in UNITS:
        raise ValueError(f"unknown resample code {code!r}; use one of {sorted(UNITS)}")
    unit, mult = UNITS[key]
    return unit, mult * period


def time_bucket(dt: Column | str, code: str = "D", period: int = 1) -> Column:
    """Floor ``dt`` to the start of its bucket, keeping timestamp_ntz."""
    dt = F.col(dt) if isinstance(dt, str) else dt
    unit, n = resolve_unit(code, period)
    origin = F.lit(ORIGIN).cast("timestamp_ntz")
    whole = F.timestamp_diff(unit, origin, dt)  # cut towards the origin, so too late before it
    too_late = (dt < origin) & (F.timestamp_add(unit, whole, origin) > dt)
    diff = whole - F.when(too_late, 1).otherwise(0)
    if n == 1:
        start = diff
    else:
        start = diff - F.pmod(diff, F.lit(n).cast("long"))
    return F.timestamp_add(unit, start, origin)


def bound_literal(value) -> Column | None:
    """A range bound as a timestamp_ntz literal; a date means its midnight."""
    if value is None:
        return None
    if isinstance(value, _dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, _dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value).strip()
    return F.lit(text).cast("timestamp_ntz")


def in_time_range(df, lo: Column | None, hi: Column | None, upper_inclusive: bool = True, column: str = "dt"):
    """Keep rows of ``df`` with ``lo <= column <= hi`` (or ``< hi``).

    When the table is stored partitioned by calendar ``day`` of the time,
    the same range is stated on ``day`` too, so whole day folders outside
    the range are never listed or read.
    """
    if lo is not None:
        df = df.filter(F.col(column) >= lo)
    if hi is not None:
        df = df.filter(F.col(column) <= hi if upper_inclusive else F.col(column) < hi)
    if "day" in df.columns:
        if lo is not None:
            df = df.filter(F.col("day") >= F.to_date(lo))
        if hi is not None:
            df = df.filter(F.col("day") <= F.to_date(hi))
    return df
