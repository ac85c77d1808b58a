"""Jobs over raw SDK log lines and the event archive: scan, grade, count, clean."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sdkpulse.jobs.common import clean_archive, ingested_lines
from sdkpulse.operators import ingest
from sdkpulse.sources import tables
from sdkpulse.sources.clean_log import clean_log_lines
from sdkpulse.sources.raw_logs import collector_file_lines, with_log_date


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.parse_log_lines(tables.log_lines(spark, folder))


def raw_log_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line with its file, line number and the log date from the file name."""
    return with_log_date(tables.log_lines(spark, folder)).select("path", "line_no", "log_date", "value")


def raw_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the collector files, numbered within its file."""
    return collector_file_lines(tables.log_files(spark, folder))


def grade_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Level and error of every raw line."""
    return ingest.grade_log_lines(tables.log_lines(spark, folder))


def log_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per log date, level and error."""
    return ingest.log_quality(_parsed(spark, folder))


def log_quality_by_app(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per log date, app key as sent and level, with the level's share of the app's lines."""
    return ingest.log_quality_by_app(_parsed(spark, folder))


def quarantine_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines with their level and error."""
    return ingest.quarantine_lines(_parsed(spark, folder))


def log_count(spark: SparkSession, folder: str) -> DataFrame:
    """Valid raw lines per log date and app."""
    return ingest.log_count(_parsed(spark, folder)).select("log_date", "appkey", "logs")


def late_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines and sessions per file date, app and days of lateness."""
    return ingest.late_log_lines(_parsed(spark, folder))


def log_ingest_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The clean event log of the raw lines."""
    return ingested_lines(spark, folder)


def clean_events(spark: SparkSession, folder: str) -> DataFrame:
    """The archive's events, normalised, with one session end per session and day."""
    return clean_archive(spark, folder)


def clean_log_export(spark: SparkSession, folder: str) -> DataFrame:
    """The archive's clean events as double-pipe text lines."""
    return clean_log_lines(clean_archive(spark, folder))
