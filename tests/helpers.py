"""Small inputs built inside tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from sdkpulse.schema import RAW_LINES_SCHEMA


def raw_lines(spark: SparkSession, files: dict[str, list[str]]) -> DataFrame:
    """Raw lines of the given files (name -> lines), numbered from 1."""
    rows = [(path, i + 1, line) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, RAW_LINES_SCHEMA)


def day_file(day: str, collector: str = "c1") -> str:
    d = dt.date.fromisoformat(day)
    return f"input/{d:%Y}/{d:%m}/{collector}.sdk_android_log.{day}.txt"


def rows(df: DataFrame, *cols: str) -> set:
    return {tuple(r[c] for c in cols) for r in df.collect()}
