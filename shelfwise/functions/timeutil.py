"""UTC calendar arithmetic on timestamps, independent of the session time zone.

Feed timestamps are instants. Days and months are UTC days and months, so they are
computed from microseconds since the epoch instead of through the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of an instant."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def month_start(d: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC month of an instant."""
    return month_start(utc_day(ts))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """(end - start) in hours, as a double; negative when end is earlier."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(_MICROS_PER_HOUR))
