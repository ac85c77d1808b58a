"""Raw log lines to graded lines, the clean event log, and line counts.

These are the table-level forms of the SDK log parser: every rule is a column
expression, so one scan grades, types and normalises all lines in a single
whole-stage-codegen pipeline, and only session-end rows are shuffled (to keep
the latest per session and day).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sdkpulse import schema as S
from sdkpulse.functions.grading import grade, parsed_columns, split_fields
from sdkpulse.functions.times import parse_compact_time
from sdkpulse.operators.cleaning import keep_latest_session_end, normalize_dimensions
from sdkpulse.sources.raw_logs import with_log_date

GRADED_COLUMNS = ("path", "line_no", "log_date", "value", "level", "error")


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Split, type and grade raw lines.

    Input: ``path, line_no, value`` and optionally ``log_date`` (taken from the
    file name when absent).  Output: those columns, ``level`` and ``error``,
    and the positional fields typed as event columns (dimensions as sent).
    """
    df = lines if "log_date" in lines.columns else with_log_date(lines)
    value = F.coalesce(F.col("value"), F.lit(""))
    df = df.select("path", "line_no", "log_date", "value", split_fields(value).alias("fields"))
    raw = parsed_columns(F.col("value"))
    df = df.select(
        "path", "line_no", "log_date", "value", "fields",
        *[c.alias(n) for n, c in raw.items()],
    )
    df = df.withColumn("utc_ts", parse_compact_time(F.col("utctime"))).withColumn(
        "local_ts", parse_compact_time(F.col("localtime"))
    )
    names = {n: F.col(n) for n in (*raw.keys(), "utc_ts", "local_ts")}
    # The grade comes out of a generator: a later filter on it cannot be pushed
    # below the generator, where Catalyst would inline the split fields into
    # every rule and split each line dozens of times.
    graded = F.inline(F.array(grade(F.coalesce(F.col("value"), F.lit("")), names)))
    return df.select(
        *GRADED_COLUMNS[:4],
        *[c for c in S.EVENT_COLUMNS if c != "log_date"],
        graded,
    ).select(*GRADED_COLUMNS, *[c for c in S.EVENT_COLUMNS if c != "log_date"])


def grade_log_lines(lines: DataFrame) -> DataFrame:
    """``path, line_no, log_date, level, error`` for every raw line."""
    return parse_log_lines(lines).select("path", "line_no", "log_date", "level", "error")


def _is_valid() -> Column:
    return F.col("level").isin(*S.VALID_LEVELS)


def quarantine_lines(parsed: DataFrame) -> DataFrame:
    """Every MALFORMED or WASTE line, unchanged, with why it was rejected."""
    return parsed.filter(~_is_valid()).select(
        "path", "line_no", "log_date", "value", "level", "error"
    )


def valid_events(parsed: DataFrame) -> DataFrame:
    """Typed rows of the CLEAN and WELLFORMED lines, dimensions as sent."""
    return parsed.filter(_is_valid()).select(*S.EVENT_COLUMNS)


def log_quality(parsed: DataFrame) -> DataFrame:
    """Lines per log date, level and error (error NULL for kept lines)."""
    return parsed.groupBy("log_date", "level", "error").agg(F.count(F.lit(1)).alias("lines"))


def log_quality_by_app(parsed: DataFrame) -> DataFrame:
    """Lines per log date, app key as sent and level, with the level's share.

    The app key is the second ``||`` field exactly as sent (NULL when the line
    has fewer than two fields), so apps whose SDK sends bad data stand out.
    """
    fields = F.split(F.coalesce(F.col("value"), F.lit("")), r"\|\|", 3)
    counted = (
        parsed.select("log_date", F.get(fields, 1).alias("appkey"), "level")
        .groupBy("log_date", "appkey", "level")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    # One row per (date, app, level) is at most four rows per app and day, so
    # the window's groups stay small however many lines an app sends.
    total = F.sum("lines").over(Window.partitionBy("log_date", "appkey"))
    return counted.withColumn("bad_share", F.col("lines") / total)


def log_count(parsed: DataFrame) -> DataFrame:
    """Valid raw lines per log date and app, before any de-duplication."""
    return (
        parsed.filter(_is_valid())
        .groupBy("log_date", "appkey")
        .agg(F.count(F.lit(1)).alias("logs"))
    )


def late_log_lines(parsed: DataFrame) -> DataFrame:
    """Valid lines per file date, app and days of lateness of their UTC time.

    ``lag_days`` is the file date minus the date of ``utc_ts``.  Sessions are
    distinct (token, session) pairs, counted in two steps so that a hot app's
    pairs spread over all tasks before the final count.
    """
    rows = parsed.filter(_is_valid()).select(
        "log_date", "appkey", "token", "session",
        F.datediff("log_date", F.to_date("utc_ts")).alias("lag_days"),
    )
    pairs = rows.groupBy("log_date", "appkey", "lag_days", "token", "session").agg(
        F.count(F.lit(1)).alias("lines")
    )
    return pairs.groupBy("log_date", "appkey", "lag_days").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("sessions")
    )


def ingest_log_lines(lines: DataFrame) -> DataFrame:
    """The clean event log of raw lines: valid rows, normalised, one session end per day."""
    return clean_event_rows(valid_events(parse_log_lines(lines)))


def clean_event_rows(events: DataFrame) -> DataFrame:
    """Normalise dimensions and keep the latest ENDSESS per (day, app, token, session)."""
    return keep_latest_session_end(normalize_dimensions(events))
