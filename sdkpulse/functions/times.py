"""Compact ``yyyyMMddHHmmss`` times, parsed and printed from their parts.

Parsing and printing go through the numeric parts of the value so that the
session time zone can never move a wall-clock time (a daylight-saving gap would
otherwise shift 02:30 to 03:30).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fourteen digits whose seconds are 00-59; the date itself is checked on parse.
COMPACT_TIME_PATTERN = r"\A[0-9]{12}[0-5][0-9]\z"


def parse_compact_time(text: Column) -> Column:
    """TIMESTAMP_NTZ of a 14-digit time, or NULL if it is not a real date and time."""

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    ts = F.try_make_timestamp_ntz(
        part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), part(13, 2)
    )
    return F.when(text.rlike(COMPACT_TIME_PATTERN), ts)


def format_compact_time(ts: Column) -> Column:
    """The 14-digit text of a TIMESTAMP_NTZ value."""
    return F.concat(
        F.lpad(F.year(ts).cast("string"), 4, "0"),
        F.lpad(F.month(ts).cast("string"), 2, "0"),
        F.lpad(F.dayofmonth(ts).cast("string"), 2, "0"),
        F.lpad(F.hour(ts).cast("string"), 2, "0"),
        F.lpad(F.minute(ts).cast("string"), 2, "0"),
        F.lpad(F.second(ts).cast("string"), 2, "0"),
    )


def two_digits(n: Column) -> Column:
    return F.lpad(n.cast("string"), 2, "0")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (TIMESTAMP_NTZ), free of any time zone.

    Built from the calendar day and the clock parts, which Spark reads from a
    zone-free value as they are; subtracting the values directly lets a
    session zone with daylight saving add or drop an hour.
    """

    def clock(ts: Column) -> Column:
        return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)

    days = F.datediff(end.cast("date"), start.cast("date")).cast("long")
    return days * 86400 + (clock(end) - clock(start)).cast("long")
