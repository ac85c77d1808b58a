"""Report sinks: Parquet or tab-separated text, one partition per period.

Writes replace only the periods present in the report (dynamic partition
overwrite), so a re-run or a backfill of some periods leaves the others as
they were.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sdkpulse.functions.periods import check_grain
from sdkpulse.functions.times import two_digits
from sdkpulse.sources import storage


#: The dashboard's file of each usage report, within its period's folder.
REPORT_FILES = {
    "new_users": "perform/newuser",
    "user_sessions": "perform/usersession",
    "frequency": "perform/frequency",
    "hour_sessions": "perform/hoursession",
    "session_length": "perform/sessionlength",
    "page_views": "perform/pageview",
    "device_distribution": "distribute/device",
    "country_distribution": "distribute/country",
    "component_new_users": "component/componentnewuser",
    "component_user_sessions": "component/componentusersession",
    "component_frequency": "component/componentfrequency",
    "component_hour_sessions": "component/componenthoursession",
}


def write_report(report: DataFrame, path: str, fmt: str = "parquet", partition: str = "period_start") -> None:
    """Write a report partitioned by period, replacing only the periods written.

    ``fmt`` is ``parquet`` or ``tsv`` (headerless, tab-separated).
    """
    writer = (
        report.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
    )
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "tsv":
        writer.option("sep", "\t").option("header", "false").csv(path)
    else:
        raise ValueError(f"unknown report format {fmt!r}")


def write_period(report: DataFrame, path: str, partition: str, value: dt.date) -> None:
    """Write the rows of one period, replacing what the report holds of it.

    A period without rows replaces the old ones too: its folder then holds an
    empty file with the report's columns.
    """
    rows = report.filter(F.col(partition) == F.lit(value)).drop(partition)
    rows.hint("rebalance").write.mode("overwrite").parquet(f"{path}/{partition}={value.isoformat()}")


def period_folder(start: Column, grain: str) -> Column:
    """``daily/yyyy/MM/dd``, ``weekly/YYYY/ww`` (ISO week year and week) or ``monthly/yyyy/MM``."""
    check_grain(grain)
    year = F.lpad(F.year(start).cast("string"), 4, "0")
    if grain == "day":
        return F.concat_ws("/", F.lit("daily"), year, two_digits(F.month(start)),
                           two_digits(F.dayofmonth(start)))
    if grain == "week":
        week_year = F.lpad(F.extract(F.lit("YEAROFWEEK"), start).cast("string"), 4, "0")
        return F.concat_ws("/", F.lit("weekly"), week_year, two_digits(F.weekofyear(start)))
    return F.concat_ws("/", F.lit("monthly"), year, two_digits(F.month(start)))


def hour_report_lines(hours: DataFrame, grain: str) -> DataFrame:
    """``folder, value`` lines of an hour-of-day report: appkey, two-digit hour, sessions."""
    value = F.concat_ws("\t", F.col("appkey"), two_digits(F.col("hour")), F.col("sessions").cast("string"))
    return hours.select(period_folder(F.col("period_start"), grain).alias("folder"), value.alias("value"))


def period_path(start: dt.date, grain: str) -> str:
    """:func:`period_folder` of one date."""
    if check_grain(grain) == "week":
        year, week, _ = start.isocalendar()
        return f"weekly/{year:04d}/{week:02d}"
    return f"daily/{start:%Y/%m/%d}" if grain == "day" else f"monthly/{start:%Y/%m}"


def output_lines(name: str, rows: DataFrame, *also: Column) -> DataFrame:
    """``output, value`` and the columns in ``also`` for each row of an output."""
    return rows.select(F.lit(name).alias("output"), tabbed(rows).alias("value"), *also)


def tabbed(rows: DataFrame) -> Column:
    """The fields of a report row but for the period's date, separated by tabs: hours with two digits, null as nothing."""
    fields = [two_digits(F.col(c)) if c == "hour" else F.col(c).cast("string")
              for c in rows.columns if c not in ("period_start", "log_date")]
    return F.concat_ws("\t", *[F.coalesce(f, F.lit("")) for f in fields])


def write_report_text(spark: SparkSession, lines: DataFrame, root: str, expected: Iterable[str] = ()) -> list[str]:
    """Write lines, each after the path or folder it belongs to, as one text file for each path under ``root``.

    All lines are written aside first, by one job; only then does each file move
    to its place, in one step.  So a file holds the old report or the new one,
    also if the run is stopped.  Files in ``expected`` that have no lines become
    empty.  Returns the paths written.
    """
    staged = storage.job_folder(spark, "report-text")
    lines.toDF("path", "value").repartition(spark.sparkContext.defaultParallelism, "path").write.partitionBy("path").option("lineSep", "\n").text(staged)
    found = {unquote(folder.removeprefix("path=")): file for folder, file in storage.written_files(spark, staged).items()}
    storage.put_files(spark, {file: f"{root}/{path}" for path, file in found.items()})
    emptied = sorted(set(expected) - set(found))
    for path in emptied:
        storage.write_marker(spark, f"{root}/{path}")
    return sorted([*found, *emptied])
