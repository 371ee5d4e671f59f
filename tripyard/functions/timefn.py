"""Wall-clock time helpers for ``timestamp_ntz`` trip times.

Trip times carry no zone.  Spark's ``date_trunc`` passes through a zoned
timestamp and can move a time inside a daylight-saving gap, so truncation here
is interval arithmetic on the wall clock instead.
"""

from __future__ import annotations


from pyspark.sql import Column
from pyspark.sql import functions as F


WALL_CLOCK_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def wall_clock_micros(t: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 on the wall clock (no zone), as a long."""
    return F.timestamp_diff("MICROSECOND", F.expr(WALL_CLOCK_EPOCH), t)


def truncate_to_millis(t: Column) -> Column:
    """Drop the sub-millisecond part of a ``timestamp_ntz`` without any zone shift.

    Integer arithmetic on wall-clock microseconds; ``pmod`` keeps the
    remainder non-negative, so times before 1970 truncate the same way.  Most
    times are whole seconds already and skip the costly timestamp addition.
    """
    extra = F.pmod(wall_clock_micros(t), F.lit(1000))
    return F.when(extra == 0, t).otherwise(F.timestamp_add("MICROSECOND", -extra, t))


def truncate_to_hour(t: Column) -> Column:
    """Wall-clock hour of a ``timestamp_ntz``."""
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def month_start(t: Column) -> Column:
    """First day of the calendar month of a timestamp or date."""
    return F.trunc(F.to_date(t), "month")


def day_of_week_iso(t: Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return F.weekday(F.to_date(t)) + 1


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` as a double, fractions included."""
    return F.timestamp_diff("MICROSECOND", start, end) / 1e6


def month_index(year: Column, month: Column) -> Column:
    """Months since year 0, for month arithmetic: ``year * 12 + month``."""
    return year * 12 + month
