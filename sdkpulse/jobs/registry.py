"""Registry jobs: import, expire, merge, export, replay, and today's new users."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sdkpulse.functions.periods import to_date
from sdkpulse.jobs.common import (
    KEEP_MONTHS,
    archive_first_day,
    archive_last_day,
    clean_archive,
    ingested_lines,
    merged_registry,
    newest_file_day,
    stored_registry,
)
from sdkpulse.operators.ingest import parse_log_lines, valid_events
from sdkpulse.operators.registry import (
    expire_registry as expire,
    import_registry,
    registry_lines,
)
from sdkpulse.operators.usage import page_views, user_sessions
from sdkpulse.plans.replay import replay_registry
from sdkpulse.plans.snapshot import todays_new_users
from sdkpulse.sources import storage, tables
from sdkpulse.sources.registry_store import publish_registry


def registry_import(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted, typed rows of the stored app-user registry."""
    return stored_registry(spark, folder)


def registry_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Stored app-user registry rows that fail validation, fields as stored."""
    return import_registry(tables.app_registry_fields(spark, folder))[1]


def component_registry_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Stored component-user registry rows that fail validation, fields as stored."""
    return import_registry(tables.component_registry_fields(spark, folder), component=True)[1]


def component_registry_import(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted, typed rows of the stored component-user registry."""
    return stored_registry(spark, folder, component=True)


def expire_registry(spark: SparkSession, folder: str, as_of: dt.date | str = "2024-03-31",
                    keep_months: int = KEEP_MONTHS) -> DataFrame:
    """Imported app-user registry rows still inside the retention window at ``as_of``."""
    return expire(stored_registry(spark, folder), to_date(as_of), keep_months)


def _merge_and_publish(spark: SparkSession, folder: str, component: bool,
                       as_of: dt.date | str | None, store: str | None) -> DataFrame:
    as_of = to_date(as_of) if as_of else archive_last_day(spark, folder)
    merged = merged_registry(spark, folder, component, as_of)
    name = "component-registry" if component else "app-registry"
    root = store or storage.job_folder(spark, name)
    return publish_registry(spark, merged, root, as_of, component)


def app_registry_merge(spark: SparkSession, folder: str, as_of: dt.date | str | None = None,
                       store: str | None = None) -> DataFrame:
    """Merge the archive into the stored app-user registry and publish it as of ``as_of``."""
    return _merge_and_publish(spark, folder, False, as_of, store)


def component_registry_merge(spark: SparkSession, folder: str, as_of: dt.date | str | None = None,
                             store: str | None = None) -> DataFrame:
    """Merge the archive's EVENT rows into the component-user registry and publish it."""
    return _merge_and_publish(spark, folder, True, as_of, store)


def registry_export(spark: SparkSession, folder: str) -> DataFrame:
    """The merged app-user registry in the stored 14-field tab-separated layout."""
    return registry_lines(merged_registry(spark, folder))


def component_registry_export(spark: SparkSession, folder: str) -> DataFrame:
    """The merged component-user registry in the stored 15-field layout."""
    return registry_lines(merged_registry(spark, folder, component=True), component=True)


def _replay(spark: SparkSession, folder: str, component: bool, store: str | None) -> DataFrame:
    name = "component-registry-replay" if component else "app-registry-replay"
    return replay_registry(
        spark,
        stored=stored_registry(spark, folder, component),
        events=clean_archive(spark, folder),
        first_day=archive_first_day(spark, folder),
        last_day=archive_last_day(spark, folder),
        root=store or storage.job_folder(spark, name),
        keep_months=KEEP_MONTHS,
        component=component,
    )


def registry_rebuild_daily(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Replay the daily app-user registry update over every archive day, expiring each day."""
    return _replay(spark, folder, False, store)


def component_registry_rebuild_daily(spark: SparkSession, folder: str,
                                     store: str | None = None) -> DataFrame:
    """Replay the daily component-user registry update over every archive day."""
    return _replay(spark, folder, True, store)


def hourly_registry_merge(spark: SparkSession, folder: str, day: dt.date | str | None = None) -> DataFrame:
    """Users first seen today in the files so far; nothing is published."""
    day = to_date(day) if day else newest_file_day(spark, folder)
    events = clean_archive(spark, folder).unionByName(ingested_lines(spark, folder))
    return todays_new_users(stored_registry(spark, folder), events, day, KEEP_MONTHS)


def today_snapshot(spark: SparkSession, folder: str, day: dt.date | str | None = None) -> DataFrame:
    """Users, sessions, page views and new users of each app today, from the files so far."""
    day = to_date(day) if day else newest_file_day(spark, folder)
    lines = ingested_lines(spark, folder)
    # Distinct users, sessions and page views are the same before and after
    # keeping one session end per day, so today's counts read the valid lines.
    today = valid_events(parse_log_lines(tables.log_lines(spark, folder))).filter(
        F.col("log_date") == F.lit(day))
    new = (
        todays_new_users(stored_registry(spark, folder), clean_archive(spark, folder).unionByName(lines),
                         day, KEEP_MONTHS)
        .groupBy("appkey").agg(F.count(F.lit(1)).alias("new_users"))
    )
    usage = user_sessions(today, "day").join(page_views(today, "day"), ["period_start", "appkey"], "left")
    return usage.join(new, "appkey", "left").select(
        "appkey", "users", "sessions",
        F.coalesce("page_views", F.lit(0).cast("long")).alias("page_views"),
        F.coalesce("new_users", F.lit(0).cast("long")).alias("new_users"),
    )
