"""App-level usage reports: users, sessions, frequency, hours, durations, page views.

Every report groups by ``period_start`` (from ``log_date``) and ``appkey``, and
optionally by more columns (``by``), so distribution and component reports
are the same code with a longer key.  Distinct counts are computed in steps
that each end in a partial aggregate: first the distinct (key, token,
session) rows, hashed on all of them, then per user, then per group.  A hot
app or user therefore never lands in a single task, and no step shuffles
more than one row per group per map task beyond the distinct rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sdkpulse import schema as S
from sdkpulse.functions.times import seconds_between
from sdkpulse.operators.periods import with_period


def _keyed(events: DataFrame, grain: str, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    keys = ["period_start", "appkey", *by]
    return with_period(events, grain), keys


def sessions_per_user(events: DataFrame, grain: str = "day", by: Sequence[str] = ()) -> DataFrame:
    """Distinct sessions of each user per period and app (plus ``by``)."""
    df, keys = _keyed(events, grain, by)
    pairs = df.select(*keys, "token", "session").distinct()
    return pairs.groupBy(*keys, "token").agg(F.count(F.lit(1)).alias("sessions"))


def user_sessions(events: DataFrame, grain: str = "day", by: Sequence[str] = ()) -> DataFrame:
    """Active users (distinct tokens) and sessions (distinct token, session pairs).

    With ``by`` a user or session seen under two values counts under both.
    Weekly and monthly figures come from the events, never from daily sums.
    """
    keys = ["period_start", "appkey", *by]
    per_user = sessions_per_user(events, grain, by)
    return per_user.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("users"), F.sum("sessions").alias("sessions")
    )


def frequency(events: DataFrame, grain: str = "day", by: Sequence[str] = ()) -> DataFrame:
    """Users per exact number of sessions in the period; no bins."""
    keys = ["period_start", "appkey", *by]
    per_user = sessions_per_user(events, grain, by)
    return per_user.groupBy(*keys, "sessions").agg(F.count(F.lit(1)).alias("users"))


def hour_sessions(events: DataFrame, grain: str = "day", by: Sequence[str] = ()) -> DataFrame:
    """Sessions by hour (0-23) of their least local time in the period.

    A session is keyed by its id within the app, token ignored, so an id two
    users share counts once.
    """
    df, keys = _keyed(events, grain, by)
    first = df.groupBy(*keys, "session").agg(F.min("local_ts").alias("first_local"))
    return first.groupBy(*keys, F.hour("first_local").alias("hour")).agg(
        F.count(F.lit(1)).alias("sessions")
    )


def session_durations(events: DataFrame, grain: str = "day", by: Sequence[str] = ()) -> DataFrame:
    """Seconds from the first to the last UTC time of each session in the period.

    Token is not part of the key; zero-length sessions are left out; a session
    spanning two periods is cut at the boundary.  The difference is taken from
    the zone-free parts, so daylight saving never adds or loses an hour.
    """
    df, keys = _keyed(events, grain, by)
    spans = df.groupBy(*keys, "session").agg(
        F.min("utc_ts").alias("first_utc"), F.max("utc_ts").alias("last_utc")
    )
    seconds = seconds_between(F.col("first_utc"), F.col("last_utc"))
    return spans.select(*keys, "session", seconds.alias("seconds")).filter(F.col("seconds") > 0)


def session_length(events: DataFrame, grain: str = "day", by: Sequence[str] = ()) -> DataFrame:
    """Sessions per exact length in seconds; no bins, no zero lengths."""
    keys = ["period_start", "appkey", *by]
    return (
        session_durations(events, grain, by)
        .groupBy(*keys, "seconds")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )


def page_views(events: DataFrame, grain: str = "day", by: Sequence[str] = ()) -> DataFrame:
    """PAGEVIEW and STARTSESS rows per period and app, repeats included."""
    df, keys = _keyed(events.filter(F.col("cmd").isin(S.PAGEVIEW, S.STARTSESS)), grain, by)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("page_views"))


def session_depth(events: DataFrame, grain: str = "day") -> DataFrame:
    """Sessions by number of page views (PAGEVIEW and STARTSESS rows) in the period.

    Each (token, session) with at least one row in the period counts once;
    sessions with no page view are in the ``page_views = 0`` bucket.
    """
    df, keys = _keyed(events, grain, ())
    is_view = F.col("cmd").isin(S.PAGEVIEW, S.STARTSESS)
    per_session = df.groupBy(*keys, "token", "session").agg(
        F.count(F.when(is_view, 1)).alias("page_views")
    )
    return per_session.groupBy(*keys, "page_views").agg(F.count(F.lit(1)).alias("sessions"))


def appversion_adoption(events: DataFrame, grain: str = "day") -> DataFrame:
    """Share of each app's active users seen on each app version in the period.

    A user seen on two versions counts for both, so shares can sum above 1.
    """
    by_version = user_sessions(events, grain, ["appversion"])
    totals = user_sessions(events, grain).select(
        "period_start", "appkey", F.col("users").alias("app_users")
    )
    return by_version.join(totals, ["period_start", "appkey"]).select(
        "period_start", "appkey", "appversion", "users", "app_users",
        (F.col("users") / F.col("app_users")).alias("share"),
    )


def session_time_summary(events: DataFrame, grain: str = "day") -> DataFrame:
    """Timed sessions, total, mean and longest length per period and app."""
    return (
        session_durations(events, grain)
        .groupBy("period_start", "appkey")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("seconds").alias("total_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
        .select(
            "period_start", "appkey", "sessions", "total_seconds",
            (F.col("total_seconds") / F.col("sessions")).alias("avg_seconds"),
            "max_seconds",
        )
    )


def new_users(registry: DataFrame, grain: str = "day", by: Sequence[str] = ()) -> DataFrame:
    """Registry rows whose ``first_date`` falls in the period, per app (plus ``by``)."""
    df = with_period(registry, grain, "first_date")
    keys = ["period_start", "appkey", *by]
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("new_users"))


def app_keys(events: DataFrame, grain: str = "day") -> DataFrame:
    """Distinct apps seen in each period."""
    return with_period(events, grain).select("period_start", "appkey").distinct()


def component_keys(events: DataFrame, grain: str = "day") -> DataFrame:
    """Distinct (app, component) pairs touched in each period."""
    return (
        with_period(events.filter(F.col("cmd") == S.EVENT), grain)
        .select("period_start", "appkey", "componentkey")
        .distinct()
    )
