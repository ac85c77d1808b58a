"""Inputs shared by the jobs: cleaned archive events, merged registries, default dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sdkpulse.operators.ingest import clean_event_rows, ingest_log_lines
from sdkpulse.operators.registry import expire_registry, import_registry, merge_registry
from sdkpulse.sources import tables
from sdkpulse.sources.raw_logs import collector_file_lines, read_raw_logs, with_log_date

KEEP_MONTHS = 36


def clean_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Clean events of the archive (``app_events``)."""
    return clean_event_rows(tables.app_events(spark, folder))


def archive_last_day(spark: SparkSession, folder: str) -> dt.date:
    """The last log date of the archive, the default ``as_of`` of registry merges."""
    return tables.app_events(spark, folder).agg(F.max("log_date")).first()[0]


def archive_first_day(spark: SparkSession, folder: str) -> dt.date:
    return tables.app_events(spark, folder).agg(F.min("log_date")).first()[0]


def raw_lines(spark: SparkSession, folder: str, files: str | None = None) -> DataFrame:
    """Raw lines with their log date: of the collectors' text files under ``files``, or else of the table ``log_lines``."""
    if files:
        return read_raw_logs(spark, files, line_end=None)
    return with_log_date(tables.log_lines(spark, folder))


def later_lines(spark: SparkSession, folder: str, files: str | None = None) -> DataFrame:
    """Raw lines of files that came after ``log_lines``: text files under ``files``, or else those of the table ``log_files``."""
    return read_raw_logs(spark, files, line_end=None) if files else collector_file_lines(tables.log_files(spark, folder))


def newest_file_day(spark: SparkSession, folder: str, files: str | None = None) -> dt.date:
    """The newest log date among raw log files, the default "today"."""
    return raw_lines(spark, folder, files).agg(F.max("log_date")).first()[0]


def ingested_lines(spark: SparkSession, folder: str, files: str | None = None) -> DataFrame:
    """Clean events of the raw log lines."""
    return ingest_log_lines(raw_lines(spark, folder, files))


def stored_registry(spark: SparkSession, folder: str, component: bool = False) -> DataFrame:
    fields = (tables.component_registry_fields if component else tables.app_registry_fields)(
        spark, folder
    )
    return import_registry(fields, component)[0]


def merged_registry(
    spark: SparkSession, folder: str, component: bool = False,
    as_of: dt.date | None = None, keep_months: int = KEEP_MONTHS,
) -> DataFrame:
    """Stored registry, expired as of ``as_of``, merged with archive events up to it."""
    as_of = as_of or archive_last_day(spark, folder)
    events = clean_archive(spark, folder).filter(F.col("log_date") <= F.lit(as_of))
    stored = expire_registry(stored_registry(spark, folder, component), as_of, keep_months)
    return merge_registry(stored, events, component)
