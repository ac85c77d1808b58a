"""Report jobs over the cleaned archive: usage, distributions, components, insights.

Each job takes ``grain`` (``day``, ``week`` or ``month``; default ``day``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sdkpulse.jobs.common import (
    archive_first_day,
    archive_last_day,
    clean_archive,
    merged_registry,
)
from sdkpulse import schema as S
from sdkpulse.functions.periods import period_bounds
from sdkpulse.operators import components as C
from sdkpulse.operators import insights as I
from sdkpulse.operators import journeys as J
from sdkpulse.operators import usage as U
from sdkpulse.operators.cleaning import normalize_dimensions
from sdkpulse.operators.forecast import return_scores
from sdkpulse.operators.periods import select_period
from sdkpulse.sources import tables
from sdkpulse.sources.reports import hour_report_lines


def _events(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned archive: normalised, one session end per session and day."""
    return clean_archive(spark, folder)


def _touches(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned EVENT rows.  Only session ends are de-duplicated, so EVENT rows
    need normalising only and the plan never reads session ends."""
    events = tables.app_events(spark, folder).filter(F.col("cmd") == S.EVENT)
    return normalize_dimensions(events)


def _page_events(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned PAGEVIEW and STARTSESS rows, normalised, without reading session ends."""
    events = tables.app_events(spark, folder).filter(F.col("cmd").isin(S.PAGEVIEW, S.STARTSESS))
    return normalize_dimensions(events)


def _session_keys(spark: SparkSession, folder: str) -> DataFrame:
    """(log_date, appkey, token, session) of every archive row.

    Keeping one session end per (day, app, token, session) never removes such
    a key and normalisation never changes one, so reports that only count
    distinct users and sessions read the keys straight from the archive: one
    pruned scan instead of the cleaning union.
    """
    return tables.app_events(spark, folder).select("log_date", "appkey", "token", "session")


# Core usage reports ------------------------------------------------------------

def period_select(spark: SparkSession, folder: str, grain: str = "day",
                  as_of: dt.date | str | None = None, target: dt.date | str | None = None) -> DataFrame:
    """Events of one period before ``as_of`` (default: the day after the archive ends)."""
    as_of = as_of or archive_last_day(spark, folder) + dt.timedelta(days=1)
    return select_period(_events(spark, folder), grain, as_of, target)


def app_keys(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
    """Apps seen per period, from the archive as stored."""
    return U.app_keys(tables.app_events(spark, folder), grain)


def component_keys(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
    """(app, component) pairs touched per period, from the archive as stored."""
    return U.component_keys(tables.app_events(spark, folder), grain)


def user_sessions(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
    """Active users (distinct tokens) and sessions (distinct token, session pairs) per app and period."""
    return U.user_sessions(_session_keys(spark, folder), grain)


def sessions_per_user(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
    """Distinct sessions of each user of each app per period."""
    return U.sessions_per_user(_session_keys(spark, folder), grain)


def frequency(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
    """Users per app and period by their exact number of sessions."""
    return U.frequency(_session_keys(spark, folder), grain)


def hour_sessions(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
    """Sessions per app and period by local hour of their first event."""
    return U.hour_sessions(_events(spark, folder), grain)


def session_durations(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
    """Seconds from first to last UTC time of every session of positive length."""
    return U.session_durations(_events(spark, folder), grain)


def session_length(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
    """Sessions per app and period by exact length in seconds."""
    return U.session_length(_events(spark, folder), grain)


def page_views(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
    """PAGEVIEW and STARTSESS rows per app and period."""
    return U.page_views(_page_events(spark, folder), grain)


def session_time_summary(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
    """Timed sessions, total, mean and longest length per app and period."""
    return U.session_time_summary(_events(spark, folder), grain)


def session_depth(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
    """Sessions per number of page views in the session, per app and period."""
    return U.session_depth(_events(spark, folder), grain)


def appversion_adoption(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
    """Share of each app's active users on each app version, per period."""
    return U.appversion_adoption(_events(spark, folder), grain)


def new_users(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
    """Users first seen in the period, from the registry merged as of the archive's end."""
    return U.new_users(merged_registry(spark, folder), grain)


def usage_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Users and sessions of every day, week and month of the archive in one plan."""
    return I.usage_all_grains(_session_keys(spark, folder))


# Distributions -------------------------------------------------------------------

def _distribution(dim: str):
    def job(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
        return U.user_sessions(_events(spark, folder), grain, [dim])

    job.__name__ = f"{dim}_distribution"
    job.__doc__ = f"Users and sessions per {dim} for each app and period."
    return job


device_distribution = _distribution("device")
country_distribution = _distribution("country")
language_distribution = _distribution("language")
osversion_distribution = _distribution("osversion")
resolution_distribution = _distribution("resolution")
appversion_distribution = _distribution("appversion")


def country_new_users(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
    """New users per app, period and the country of their first event."""
    return U.new_users(merged_registry(spark, folder), grain, ["country"])


def country_hour_sessions(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
    """Sessions by local hour of day per app, country and period."""
    return U.hour_sessions(_events(spark, folder), grain, ["country"])


def country_session_durations(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
    """Session lengths per app, country and period (a session per country it was seen in)."""
    return U.session_durations(_events(spark, folder), grain, ["country"])


def country_session_length(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
    """Session-length histogram per app, country and period."""
    return U.session_length(_events(spark, folder), grain, ["country"])


def country_page_views(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
    """Page views per app, country and period."""
    return U.page_views(_page_events(spark, folder), grain, ["country"])


# Components --------------------------------------------------------------------

def component_user_sessions(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
    """Users and sessions that touched each component, per app and period."""
    return C.component_user_sessions(_touches(spark, folder), grain)


def component_sessions_per_user(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
    """Distinct sessions in which each user touched each component."""
    return C.component_sessions_per_user(_touches(spark, folder), grain)


def component_frequency(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
    """Users per component by exact number of sessions that touched it."""
    return C.component_frequency(_touches(spark, folder), grain)


def component_hour_sessions(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
    """Sessions per component by local hour of their first touch of it."""
    return C.component_hour_sessions(_touches(spark, folder), grain)


def component_new_users(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
    """Users first seen on each component in the period."""
    return C.component_new_users(merged_registry(spark, folder, component=True), grain)


def _component_distribution(dim: str):
    def job(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
        return C.component_user_sessions(_touches(spark, folder), grain, [dim])

    job.__name__ = f"component_{dim}_distribution"
    job.__doc__ = f"Users and sessions per component and {dim} for each app and period."
    return job


component_device_distribution = _component_distribution("device")
component_country_distribution = _component_distribution("country")
component_language_distribution = _component_distribution("language")
component_osversion_distribution = _component_distribution("osversion")
component_resolution_distribution = _component_distribution("resolution")
component_appversion_distribution = _component_distribution("appversion")


# Insights -------------------------------------------------------------------------

def returning_users(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
    """Active users split into new and returning ones by first-seen date."""
    return I.returning_users(_session_keys(spark, folder), merged_registry(spark, folder), grain)


def new_user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly cohorts of new users and how many are active each later week."""
    since = archive_first_day(spark, folder)
    return I.new_user_retention(_session_keys(spark, folder), merged_registry(spark, folder), since)


def stickiness(spark: SparkSession, folder: str) -> DataFrame:
    """Average daily over monthly active users per app and month."""
    return I.stickiness(_session_keys(spark, folder))


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Daily, 7-day and 28-day active users per app for every date of the archive."""
    return I.rolling_active_users(_session_keys(spark, folder))


def top_components(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
    """The ten most used components per app and period with their share of sessions."""
    return I.top_components(_events(spark, folder), grain)


def app_overview(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
    """Dashboard row per app and period: users, sessions, new users, page views, session time."""
    return I.app_overview(_events(spark, folder), merged_registry(spark, folder), grain)


def session_length_quantiles(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
    """Approximate median, 90th and 99th percentile session length per app and period."""
    return I.session_length_quantiles(_events(spark, folder), grain)


def approx_active_users(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
    """Estimated users and sessions per app and period (HyperLogLog++ sketches)."""
    return I.approx_users(_session_keys(spark, folder), grain)


def approx_component_users(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
    """Estimated users and sessions per component, app and period."""
    return I.approx_users(_touches(spark, folder), grain, ("componentkey",))


def approx_country_users(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
    """Estimated users and sessions per country, app and period."""
    return I.approx_users(_events(spark, folder), grain, ("country",))


def report_export(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
    """Hour-of-day report as the dashboard's ``folder, value`` text lines."""
    return hour_report_lines(U.hour_sessions(_events(spark, folder), grain), grain)


def component_flow(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
    """How often one component is touched right after another in the same session."""
    return J.component_flow(_touches(spark, folder), grain)


def user_profiles(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    """First and last day seen, activity totals and latest device of every app user."""
    as_of = as_of or archive_last_day(spark, folder)
    return J.user_profiles(merged_registry(spark, folder, as_of=as_of), _events(spark, folder), as_of)


def usage_breakdown(spark: SparkSession, folder: str, grain: str = "month") -> DataFrame:
    """Users and sessions of each app by every dimension and every pair of dimensions."""
    return I.usage_breakdown(_events(spark, folder), grain)


def performance_snapshot(spark: SparkSession, folder: str, grain: str = "day") -> DataFrame:
    """Each app's users, sessions, new users, page views and session time against the period before."""
    first, last = (period_bounds(grain, day)[0] for day in (archive_first_day(spark, folder), archive_last_day(spark, folder)))
    return I.performance_snapshot(app_overview(spark, folder, grain), grain, first, last)


def return_forecast(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    """How likely each app user is to come back within two weeks of ``as_of`` (default: the archive's last day)."""
    as_of = as_of or archive_last_day(spark, folder)
    return return_scores(merged_registry(spark, folder, as_of=as_of), _session_keys(spark, folder), as_of)
