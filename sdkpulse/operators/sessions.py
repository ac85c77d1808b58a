"""One row per session and day, and the session reports that follow from it.

A session that goes on over several days has a row for each, as has an id that
several users share.  So any day, week or month can be reported from the rows of
its days, without the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sdkpulse import schema as S
from sdkpulse.functions.times import seconds_between
from sdkpulse.operators import usage
from sdkpulse.operators.periods import with_period

SESSION_KEYS = ("log_date", "appkey", "token", "session")


def session_rows(events: DataFrame) -> DataFrame:
    """First and last times and activity of each (day, app, user, session), repeats of rows included."""

    def rows(*commands: str):
        return F.count(F.when(F.col("cmd").isin(*commands), 1))

    return events.groupBy(*SESSION_KEYS).agg(
        F.min("utc_ts").alias("first_utc"), F.max("utc_ts").alias("last_utc"), F.min("local_ts").alias("first_local"),
        rows(S.PAGEVIEW, S.STARTSESS).alias("page_views"), rows(S.EVENT).alias("component_touches"),
        F.count(F.lit(1)).alias("events"),
    )


def user_sessions(sessions: DataFrame, grain: str = "day") -> DataFrame:
    """Active users and sessions per app and period."""
    return usage.user_sessions(sessions, grain)


def sessions_per_user(sessions: DataFrame, grain: str = "day") -> DataFrame:
    """Sessions of each user per app and period."""
    return usage.sessions_per_user(sessions, grain)


def frequency(sessions: DataFrame, grain: str = "day") -> DataFrame:
    """Users per app and period by their exact number of sessions."""
    return usage.frequency(sessions, grain)


def hour_sessions(sessions: DataFrame, grain: str = "day") -> DataFrame:
    """Sessions per app and period by the local hour of their start."""
    return usage.hour_sessions(sessions.withColumnRenamed("first_local", "local_ts"), grain)


def session_durations(sessions: DataFrame, grain: str = "day") -> DataFrame:
    """Seconds from first to last time of every session of positive length; ids that users share are one session."""
    keys = ["period_start", "appkey", "session"]
    spans = with_period(sessions, grain).groupBy(*keys).agg(F.min("first_utc").alias("first"), F.max("last_utc").alias("last"))
    return spans.select(*keys, seconds_between(F.col("first"), F.col("last")).alias("seconds")).filter("seconds > 0")


def session_length(sessions: DataFrame, grain: str = "day") -> DataFrame:
    """Sessions per app and period by exact length in seconds."""
    return session_durations(sessions, grain).groupBy("period_start", "appkey", "seconds").agg(F.count(F.lit(1)).alias("sessions"))


def page_views(sessions: DataFrame, grain: str = "day") -> DataFrame:
    """Page views per app and period."""
    viewed = with_period(sessions.filter("page_views > 0"), grain)
    return viewed.groupBy("period_start", "appkey").agg(F.sum("page_views").alias("page_views"))
