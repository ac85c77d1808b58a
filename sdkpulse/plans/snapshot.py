"""Today's first-seen users, merged on the fly without publishing a registry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sdkpulse.operators.ingest import ingest_log_lines
from sdkpulse.operators.registry import expire_registry, merge_registry
from sdkpulse.operators.usage import page_views, user_sessions
from sdkpulse.sources.registry_store import read_registry
from sdkpulse.sources.reports import write_period


def todays_new_users(
    registry: DataFrame, events: DataFrame, day: dt.date, keep_months: int = 36
) -> DataFrame:
    """Registry rows whose first-seen date is ``day`` after merging events up to it.

    The stored registry is expired as of ``day`` and merged with every event
    row logged on or before ``day``; the result is only read, never
    published, so it can run every other hour over the day's files so far.
    """
    events = events.filter(F.col("log_date") <= F.lit(day))
    merged = merge_registry(expire_registry(registry, day, keep_months), events)
    return merged.filter(F.col("first_date") == F.lit(day))


def refresh_today(
    spark: SparkSession, lines: DataFrame, day: dt.date, registry_root: str, out: str,
    keep_months: int = 36,
) -> DataFrame:
    """Refresh today's snapshot from the files so far and write it under ``out``.

    Meant to run every other hour: it reads only today's raw lines and the
    registry version published by the last daily batch (the newest on or
    before yesterday), never the history, and publishes nothing to the
    registry.  The snapshot replaces ``out``'s partition for ``day``.
    Returns the snapshot as written.
    """
    today = ingest_log_lines(lines).filter(F.col("log_date") == F.lit(day))
    registry = read_registry(spark, registry_root, day - dt.timedelta(days=1))
    new = todays_new_users(registry, today, day, keep_months) if registry is not None else (
        merge_registry(None, today).filter(F.col("first_date") == F.lit(day)))
    per_app = new.groupBy("appkey").agg(F.count(F.lit(1)).alias("new_users"))
    usage = user_sessions(today, "day").join(page_views(today, "day"), ["period_start", "appkey"], "left")
    snapshot = usage.join(per_app, "appkey", "left").select(
        "period_start", "appkey", "users", "sessions",
        F.coalesce("page_views", F.lit(0).cast("long")).alias("page_views"),
        F.coalesce("new_users", F.lit(0).cast("long")).alias("new_users"),
    )
    write_period(snapshot, out, "period_start", day)
    return spark.read.schema(snapshot.schema).parquet(out).filter(F.col("period_start") == F.lit(day))
