"""The twelve usage reports of any periods, as published lines and the dashboard's text files.

``<store>/lines`` holds every published report line, partitioned by grain and
period; ``<store>/text`` the same as one text file for each report and period.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from itertools import chain
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sdkpulse import schema as S
from sdkpulse.functions.periods import period_bounds
from sdkpulse.operators import components as C
from sdkpulse.operators import sessions as T
from sdkpulse.operators import usage as U
from sdkpulse.plans.concurrent import run_together
from sdkpulse.sources import storage
from sdkpulse.sources.reports import REPORT_FILES, output_lines, period_folder, period_path, write_report_text

LINES_SCHEMA = "output string, value string, grain string, period_start date"


class Activity(NamedTuple):
    """The rows that usage reports count, each kind once for each way in which reports group it."""

    sessions: DataFrame
    visits: DataFrame
    touches: DataFrame
    #: Session rows and touches for the reports that tell sessions apart by their id alone.
    sessions_by_id: DataFrame
    touches_by_id: DataFrame


def dealt_activity(spark: SparkSession, sessions: DataFrame, events: DataFrame) -> Activity:
    """The activity of stored ``sessions`` and ``events`` that are dealt by user, kept for many reports.

    Repeats within a day are left out, and rows lie where reports of any period
    need them, so that these move only their counts.  The caller lets go of them.
    """
    visits = events.select("log_date", "appkey", "token", "session", "device", "country").distinct()
    touches = events.filter(F.col("cmd") == S.EVENT).groupBy("cmd", "log_date", "appkey", "componentkey", "token", "session").agg(F.min("local_ts").alias("local_ts"))
    visits, touches = keep_rows(spark, visits, touches)
    spans = sessions.select("log_date", "appkey", "session", "first_utc", "last_utc", "first_local")
    firsts = touches.select("cmd", "log_date", "appkey", "componentkey", "session", "local_ts")
    return Activity(sessions, visits, touches, *keep_rows(spark, *[rows.repartition("appkey", "session") for rows in (spans, firsts)]))


def keep_rows(spark: SparkSession, *rows: DataFrame) -> list[DataFrame]:
    """The same rows, worked out now and kept on the executors' disks; plans made from then on know how they are dealt."""
    kept = [r.persist(StorageLevel.DISK_ONLY) for r in rows]
    run_together(spark, *[r.count for r in kept])
    return kept


def period_reports(sessions: DataFrame, events: DataFrame, app_registry: DataFrame, component_registry: DataFrame,
                   grain: str) -> dict[str, DataFrame]:
    """The twelve reports of every period of the session rows, clean events and registry rows given.

    Six come from the session rows alone.
    """
    touches = events.filter(F.col("cmd") == S.EVENT)
    return activity_reports(Activity(sessions, events, touches, sessions, touches), app_registry, component_registry, grain)


def activity_reports(activity: Activity, app_registry: DataFrame, component_registry: DataFrame, grain: str) -> dict[str, DataFrame]:
    """The twelve reports of every period of the activity and registry rows given."""
    return {
        "new_users": U.new_users(app_registry, grain),
        "user_sessions": T.user_sessions(activity.sessions, grain),
        "frequency": T.frequency(activity.sessions, grain),
        "hour_sessions": T.hour_sessions(activity.sessions_by_id, grain),
        "session_length": T.session_length(activity.sessions_by_id, grain),
        "page_views": T.page_views(activity.sessions, grain),
        "device_distribution": U.user_sessions(activity.visits, grain, ["device"]),
        "country_distribution": U.user_sessions(activity.visits, grain, ["country"]),
        "component_new_users": C.component_new_users(component_registry, grain),
        "component_user_sessions": C.component_user_sessions(activity.touches, grain),
        "component_frequency": C.component_frequency(activity.touches, grain),
        "component_hour_sessions": C.component_hour_sessions(activity.touches_by_id, grain),
    }


def periods_of(days: list[dt.date], grain: str) -> list[dt.date]:
    """The first days of the periods that hold the given days."""
    return sorted({period_bounds(grain, day)[0] for day in days})


def lines_of(reports: dict[str, DataFrame], grain: str, starts: list[dt.date]) -> DataFrame:
    """``output, value, grain, period_start`` for each line of the reports in the given periods."""
    parts = []
    for name, rows in reports.items():
        rows = rows.filter(F.col("period_start").isin(starts))
        parts.append(output_lines(name, rows, F.lit(grain).alias("grain"), F.col("period_start")))
    return reduce(DataFrame.unionByName, parts)


def read_lines(spark: SparkSession, store: str) -> DataFrame:
    """All published report lines; none if nothing has been published."""
    if not storage.exists(spark, f"{store}/lines"):
        return spark.createDataFrame([], LINES_SCHEMA)
    return spark.read.schema(LINES_SCHEMA).parquet(f"{store}/lines")


def with_path(lines: DataFrame) -> DataFrame:
    """``path, value``: each line with the dashboard's file that it belongs to."""
    files = F.create_map(*[F.lit(x) for x in chain(*REPORT_FILES.items())])
    folder = F.coalesce(*[F.when(F.col("grain") == g, period_folder(F.col("period_start"), g)) for g in S.GRAINS])
    lines = lines.filter(F.col("output").isin(*REPORT_FILES) & F.col("grain").isin(*S.GRAINS))
    return lines.select(F.concat_ws("/", folder, files[F.col("output")]).alias("path"), "value")


def publish(spark: SparkSession, store: str, lines: DataFrame, periods: dict[str, list[dt.date]]) -> DataFrame:
    """Publish the lines of whole periods, replacing what was published of them, also by nothing.

    Other periods stay as they are.  Everything is worked out aside first, so a
    failed run publishes nothing.  Returns the lines.
    """
    staged = storage.job_folder(spark, "report-lines")
    lines.repartition("grain", "period_start").write.partitionBy("grain", "period_start").parquet(staged)
    done = spark.read.schema(LINES_SCHEMA).parquet(staged)
    # A staged file holds lines of one period, so they need not be dealt out again.
    (
        done.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("grain", "period_start").parquet(f"{store}/lines")
    )
    expected = []
    for grain, starts in periods.items():
        new, held = (set(storage.list_dirs(spark, f"{root}/grain={grain}")) for root in (staged, f"{store}/lines"))
        for start in starts:
            folder = f"period_start={start.isoformat()}"
            if folder in held - new:
                done.limit(0).select("output", "value").write.mode("overwrite").parquet(f"{store}/lines/grain={grain}/{folder}")
            if grain in S.GRAINS:  # a day that is not over has no text
                expected += [f"{period_path(start, grain)}/{file}" for file in REPORT_FILES.values()]
    write_report_text(spark, with_path(done), f"{store}/text", expected)
    return done
