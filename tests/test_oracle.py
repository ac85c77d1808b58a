"""Every job with a DuckDB restatement gives the same rows as it, on clean and odd data."""

from __future__ import annotations

import os

import pytest

from sdkpulse.jobs import ingest, ingest_sql, registry, registry_sql, reports, reports_sql
from sdkpulse.jobs.sql_common import at_grain
from tests.oracle import assert_same, connect

CASES = {
    "user_profiles": (reports.user_profiles, registry_sql.USER_PROFILES),
    "component_flow": (reports.component_flow, reports_sql.COMPONENT_FLOW),
    "raw_log_scan": (ingest.raw_log_scan, ingest_sql.RAW_LOG_SCAN),
    "grade_log_lines": (ingest.grade_log_lines, ingest_sql.GRADE_LOG_LINES),
    "log_quality": (ingest.log_quality, ingest_sql.LOG_QUALITY),
    "log_quality_by_app": (ingest.log_quality_by_app, ingest_sql.LOG_QUALITY_BY_APP),
    "quarantine_lines": (ingest.quarantine_lines, ingest_sql.QUARANTINE_LINES),
    "log_count": (ingest.log_count, ingest_sql.LOG_COUNT),
    "late_log_lines": (ingest.late_log_lines, ingest_sql.LATE_LOG_LINES),
    "log_ingest_daily": (ingest.log_ingest_daily, ingest_sql.LOG_INGEST_DAILY),
    "clean_events": (ingest.clean_events, ingest_sql.CLEAN_EVENTS),
    "clean_log_export": (ingest.clean_log_export, ingest_sql.CLEAN_LOG_EXPORT),
    "registry_import": (registry.registry_import, registry_sql.REGISTRY_IMPORT),
    "component_registry_import": (registry.component_registry_import, registry_sql.COMPONENT_REGISTRY_IMPORT),
    "registry_rejects": (registry.registry_rejects, registry_sql.REGISTRY_REJECTS),
    "component_registry_rejects": (registry.component_registry_rejects, registry_sql.COMPONENT_REGISTRY_REJECTS),
    "expire_registry": (registry.expire_registry, registry_sql.EXPIRE_REGISTRY),
    "app_registry_merge": (registry.app_registry_merge, registry_sql.APP_REGISTRY_MERGE),
    "component_registry_merge": (registry.component_registry_merge, registry_sql.COMPONENT_REGISTRY_MERGE),
    "registry_export": (registry.registry_export, registry_sql.REGISTRY_EXPORT),
    "component_registry_export": (registry.component_registry_export, registry_sql.COMPONENT_REGISTRY_EXPORT),
    "hourly_registry_merge": (registry.hourly_registry_merge, registry_sql.HOURLY_REGISTRY_MERGE),
    "today_snapshot": (registry.today_snapshot, registry_sql.TODAY_SNAPSHOT),
    "period_select": (reports.period_select, reports_sql.PERIOD_SELECT),
    "app_keys": (reports.app_keys, reports_sql.APP_KEYS),
    "component_keys": (reports.component_keys, reports_sql.COMPONENT_KEYS),
    "user_sessions": (reports.user_sessions, reports_sql.USER_SESSIONS),
    "sessions_per_user": (reports.sessions_per_user, reports_sql.SESSIONS_PER_USER),
    "frequency": (reports.frequency, reports_sql.FREQUENCY),
    "hour_sessions": (reports.hour_sessions, reports_sql.HOUR_SESSIONS),
    "session_durations": (reports.session_durations, reports_sql.SESSION_DURATIONS),
    "session_length": (reports.session_length, reports_sql.SESSION_LENGTH),
    "session_time_summary": (reports.session_time_summary, reports_sql.SESSION_TIME_SUMMARY),
    "page_views": (reports.page_views, reports_sql.PAGE_VIEWS),
    "new_users": (reports.new_users, reports_sql.NEW_USERS),
    "usage_backfill": (reports.usage_backfill, reports_sql.USAGE_BACKFILL),
    "report_export": (reports.report_export, reports_sql.REPORT_EXPORT),
    "device_distribution": (reports.device_distribution, reports_sql.DEVICE_DISTRIBUTION),
    "country_distribution": (reports.country_distribution, reports_sql.COUNTRY_DISTRIBUTION),
    "language_distribution": (reports.language_distribution, reports_sql.LANGUAGE_DISTRIBUTION),
    "osversion_distribution": (reports.osversion_distribution, reports_sql.OSVERSION_DISTRIBUTION),
    "resolution_distribution": (reports.resolution_distribution, reports_sql.RESOLUTION_DISTRIBUTION),
    "appversion_distribution": (reports.appversion_distribution, reports_sql.APPVERSION_DISTRIBUTION),
    "country_new_users": (reports.country_new_users, reports_sql.COUNTRY_NEW_USERS),
    "country_hour_sessions": (reports.country_hour_sessions, reports_sql.COUNTRY_HOUR_SESSIONS),
    "country_session_durations": (reports.country_session_durations, reports_sql.COUNTRY_SESSION_DURATIONS),
    "country_session_length": (reports.country_session_length, reports_sql.COUNTRY_SESSION_LENGTH),
    "country_page_views": (reports.country_page_views, reports_sql.COUNTRY_PAGE_VIEWS),
    "component_user_sessions": (reports.component_user_sessions, reports_sql.COMPONENT_USER_SESSIONS),
    "component_sessions_per_user": (reports.component_sessions_per_user, reports_sql.COMPONENT_SESSIONS_PER_USER),
    "component_frequency": (reports.component_frequency, reports_sql.COMPONENT_FREQUENCY),
    "component_hour_sessions": (reports.component_hour_sessions, reports_sql.COMPONENT_HOUR_SESSIONS),
    "component_new_users": (reports.component_new_users, reports_sql.COMPONENT_NEW_USERS),
    "component_device_distribution": (reports.component_device_distribution, reports_sql.COMPONENT_DEVICE_DISTRIBUTION),
    "component_country_distribution": (reports.component_country_distribution, reports_sql.COMPONENT_COUNTRY_DISTRIBUTION),
    "component_language_distribution": (reports.component_language_distribution, reports_sql.COMPONENT_LANGUAGE_DISTRIBUTION),
    "component_osversion_distribution": (reports.component_osversion_distribution, reports_sql.COMPONENT_OSVERSION_DISTRIBUTION),
    "component_resolution_distribution": (reports.component_resolution_distribution, reports_sql.COMPONENT_RESOLUTION_DISTRIBUTION),
    "component_appversion_distribution": (reports.component_appversion_distribution, reports_sql.COMPONENT_APPVERSION_DISTRIBUTION),
    "returning_users": (reports.returning_users, reports_sql.RETURNING_USERS),
    "new_user_retention": (reports.new_user_retention, reports_sql.NEW_USER_RETENTION),
    "stickiness": (reports.stickiness, reports_sql.STICKINESS),
    "rolling_active_users": (reports.rolling_active_users, reports_sql.ROLLING_ACTIVE_USERS),
    "top_components": (reports.top_components, reports_sql.TOP_COMPONENTS),
    "app_overview": (reports.app_overview, reports_sql.APP_OVERVIEW),
    "usage_breakdown": (reports.usage_breakdown, at_grain(reports_sql.USAGE_BREAKDOWN, "month")),
    "performance_snapshot": (reports.performance_snapshot, reports_sql.PERFORMANCE_SNAPSHOT),
    "session_depth": (reports.session_depth, reports_sql.SESSION_DEPTH),
    "appversion_adoption": (reports.appversion_adoption, reports_sql.APPVERSION_ADOPTION),
}

# Reports whose job takes a grain, checked at week and month too.
GRAINED = [
    "user_sessions", "sessions_per_user", "frequency", "hour_sessions", "session_durations",
    "session_length", "page_views", "new_users", "country_distribution", "component_hour_sessions",
    "component_frequency", "component_new_users", "returning_users", "top_components", "app_overview",
    "country_session_durations", "session_time_summary", "session_depth", "performance_snapshot", "appversion_adoption",
]


def _folders():
    root = os.environ["TEST_DATA_DIR"]
    out = [f"{root}/sf0.01"]
    if os.path.isdir(f"{root}/odd"):
        out.append(f"{root}/odd")
    return out


@pytest.fixture(scope="module", params=_folders(), ids=lambda p: p.rsplit("/", 1)[-1])
def folder(request):
    return request.param


@pytest.fixture(scope="module")
def con(folder):
    return connect(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_restatement(spark, folder, con, name):
    job, sql = CASES[name]
    n = assert_same(job(spark, folder), con, at_grain(sql, "day"))
    assert n > 0


@pytest.mark.parametrize("grain", ["week", "month"])
@pytest.mark.parametrize("name", GRAINED)
def test_matches_restatement_at_grain(spark, folder, con, name, grain):
    job, sql = CASES[name]
    assert_same(job(spark, folder, grain=grain), con, at_grain(sql, grain))
