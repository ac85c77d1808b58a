"""Tagging and selecting events by reporting period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sdkpulse.functions.periods import period_bounds, period_start, to_date


def with_period(df: DataFrame, grain: str, date_col: str = "log_date") -> DataFrame:
    """Add ``period_start``: the day, the ISO week's Monday or the month's first day."""
    return df.withColumn("period_start", period_start(F.col(date_col), grain))


def select_period(
    events: DataFrame,
    grain: str,
    as_of: dt.date | str,
    target: dt.date | str | None = None,
) -> DataFrame:
    """Events of the day, week or month holding ``target``, before ``as_of``.

    ``target`` defaults to the day before ``as_of``, so a run on a given day
    reports yesterday's period.  The filter is a range on ``log_date`` itself,
    so a clean log partitioned by ``log_date`` reads only the period's days.
    An empty period gives an empty DataFrame.
    """
    as_of = to_date(as_of)
    target = to_date(target) if target is not None else as_of - dt.timedelta(days=1)
    start, end = period_bounds(grain, target)
    end = min(end, as_of)
    selected = events.filter(
        (F.col("log_date") >= F.lit(start)) & (F.col("log_date") < F.lit(end))
    )
    return with_period(selected, grain)
