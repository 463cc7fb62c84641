"""Zone-free date and time helpers.

All inputs are timestamps without a zone or dates, and every expression here
stays in those types, so results never depend on the session time zone or on
daylight saving.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c: Column | str) -> Column:
    """First instant (00:00) of the calendar month, as timestamp_ntz."""
    return F.trunc(F.to_date(_col(c)), "month").cast("timestamp_ntz")


def next_month_start(c: Column | str) -> Column:
    return F.add_months(F.trunc(F.to_date(_col(c)), "month"), 1).cast("timestamp_ntz")


def hour_boundaries(start: Column | str, end: Column | str) -> Column:
    """Signed number of hour boundaries crossed from `start` to `end`.

    10:59 -> 11:01 is one hour.  Null when either side is null.
    """
    s, e = _col(start), _col(end)
    days = F.datediff(F.to_date(e), F.to_date(s)).cast("long")
    return days * 24 + F.hour(e).cast("long") - F.hour(s).cast("long")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from the date of `start` to the date of `end` (int)."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def date_lit(value: str | dt.date) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def iso_weekday(c: Column | str) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return F.weekday(F.to_date(_col(c))) + 1
