"""The input tables of a deployment, stored as Parquet in one folder.

``log_lines``           raw SDK lines with their file path and line number
``app_events``          typed events of earlier days (the archive)
``app_registry``        stored first-seen registry of app users (text fields)
``component_registry``  the same for component users
``log_files``           whole collector files with their path
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sdkpulse import schema as S
from sdkpulse.sources import storage


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_lines").select("path", "line_no", "value")


def log_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_files").select("path", "content")


def app_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "app_events")


def _registry_fields(spark: SparkSession, folder: str, name: str, fields: list[str]) -> DataFrame:
    """A stored registry's text fields; a missing registry is an empty one."""
    if not storage.exists(spark, f"{folder.rstrip('/')}/{name}.parquet"):
        return spark.createDataFrame([], ", ".join(f"{f} string" for f in fields))
    return read_table(spark, folder, name)


def app_registry_fields(spark: SparkSession, folder: str) -> DataFrame:
    return _registry_fields(spark, folder, "app_registry", S.APP_REGISTRY_TSV_FIELDS)


def component_registry_fields(spark: SparkSession, folder: str) -> DataFrame:
    return _registry_fields(spark, folder, "component_registry", S.COMPONENT_REGISTRY_TSV_FIELDS)
