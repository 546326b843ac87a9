"""Calendar expressions: date keys, week numbers, day differences.

Timestamps are zone-less (``timestamp_ntz``); nothing here shifts time zones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType

# Default warehouse calendar, inclusive on both ends.
CALENDAR_START = dt.date(2016, 1, 1)
CALENDAR_END = dt.date(2018, 12, 31)


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(day: dt.date | str) -> Column:
    """Midnight of ``day`` as a zone-less timestamp literal."""
    return F.lit(str(day) + " 00:00:00").cast(TimestampNTZType())


def date_literal(day: dt.date | str) -> Column:
    return F.lit(str(day)).cast(DateType())


def as_timestamp(c: str | Column) -> Column:
    """Dates become midnight; timestamps stay as they are."""
    return _c(c).cast(TimestampNTZType())


def in_calendar(c: str | Column, start=CALENDAR_START, end=CALENDAR_END) -> Column:
    """True when the value lies between midnight of start and midnight of end.

    The end bound is midnight of the last day, so a later time on that day
    falls outside.  A date is taken at midnight.
    """
    ts = as_timestamp(c)
    return ts.between(ts_literal(start), ts_literal(end))


def date_key(c: str | Column, start=CALENDAR_START, end=CALENDAR_END) -> Column:
    """year*10000 + month*100 + day inside the calendar, else NULL."""
    ts = as_timestamp(c)
    key = F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)
    return F.when(in_calendar(ts, start, end), key).cast("int")


def calendar_part(c: str | Column, part: str, start=CALENDAR_START, end=CALENDAR_END) -> Column:
    """year, quarter or month of the value when it lies in the calendar, else NULL."""
    ts = as_timestamp(c)
    fn = {"year": F.year, "quarter": F.quarter, "month": F.month}[part]
    return F.when(in_calendar(ts, start, end), fn(ts)).cast("int")


def days_between(end: str | Column, start: str | Column) -> Column:
    """Calendar days from start to end, counting midnights crossed."""
    return F.datediff(F.to_date(_c(end)), F.to_date(_c(start)))


def week_of_year(d: str | Column) -> Column:
    """Week number with weeks starting on Sunday and January 1 in week 1 (1..54).

    This is not the ISO week that ``weekofyear`` returns.
    """
    d = _c(d)
    first = F.trunc(d, "year")
    return (F.floor((F.dayofyear(d) + F.dayofweek(first) - 2) / 7) + 1).cast("int")


def month_start(c: str | Column) -> Column:
    return F.trunc(F.to_date(_c(c)), "month")
