"""Reporting periods: a day, a Monday-to-Sunday ISO week or a calendar month.

A period is keyed by the date it starts on (``period_start``).  Weeks are keyed
by their Monday, so a week that straddles New Year belongs to one key only.
All helpers work on ``DATE`` values and never touch the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from sdkpulse.schema import GRAINS


def check_grain(grain: str) -> str:
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    return grain


def period_start(date: Column | str, grain: str) -> Column:
    """The first day of the period holding ``date``."""
    check_grain(grain)
    d = F.col(date) if isinstance(date, str) else date
    if grain == "day":
        return d
    if grain == "week":
        return F.trunc(d, "week")
    return F.trunc(d, "month")


def next_period_start(start: Column | str, grain: str) -> Column:
    """The first day after the period that starts on ``start``."""
    check_grain(grain)
    s = F.col(start) if isinstance(start, str) else start
    if grain == "day":
        return F.date_add(s, 1)
    if grain == "week":
        return F.date_add(s, 7)
    return F.add_months(s, 1)


def period_bounds(grain: str, target: dt.date) -> tuple[dt.date, dt.date]:
    """Half-open ``[start, end)`` of the period holding ``target``."""
    check_grain(grain)
    if grain == "day":
        return target, target + dt.timedelta(days=1)
    if grain == "week":
        start = target - dt.timedelta(days=target.weekday())
        return start, start + dt.timedelta(days=7)
    start = target.replace(day=1)
    end = (start.replace(year=start.year + 1, month=1) if start.month == 12
           else start.replace(month=start.month + 1))
    return start, end


def expiry_cutoff(as_of: dt.date, keep_months: int) -> dt.date:
    """First day a registry row must be on to survive ``keep_months`` of retention.

    The first of the month ``keep_months`` before ``as_of``'s month, plus
    ``day(as_of) - 1`` days.  A day past the end of that month rolls into the
    next month: 2016-02-29 less 36 months is 2013-03-01.
    """
    months = as_of.year * 12 + (as_of.month - 1) - keep_months
    first = dt.date(months // 12, months % 12 + 1, 1)
    return first + dt.timedelta(days=as_of.day - 1)


def expiry_cutoff_col(as_of: Column, keep_months: int) -> Column:
    """Column form of :func:`expiry_cutoff`, for one cutoff per row."""
    return F.date_add(F.add_months(F.trunc(as_of, "month"), -keep_months), F.dayofmonth(as_of) - 1)


def to_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)
