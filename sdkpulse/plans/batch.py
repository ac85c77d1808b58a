"""The daily batch and the weekly or monthly batch, written to a store folder.

Layout under ``store``::

    _parsed/log_date=...          graded, typed raw lines of each day (parsed once)
    clean/log_date=...            clean event log (Parquet)
    sessions/log_date=...         one row per session of each day
    quarantine/log_date=...       rejected raw lines
    registry/app                  published app-user registry versions
    registry/component            published component-user registry versions
    reports/<grain>/<name>/...    one Parquet report per name, by period
    lines/grain=.../period_start=...   the same reports as lines
    text/<period's folder>/...    the twelve usage reports as the dashboard's text files

Every write replaces only the partitions (days, periods, versions) of this
run, so re-running a day or a period is idempotent and leaves the rest intact.
Raw input is never deleted.
"""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sdkpulse.functions.periods import expiry_cutoff, period_bounds
from sdkpulse.operators import usage as U
from sdkpulse.operators.ingest import (
    clean_event_rows,
    log_count,
    parse_log_lines,
    quarantine_lines,
    valid_events,
)
from sdkpulse.operators.registry import expire_registry, merge_registry, update_stored
from sdkpulse.operators.sessions import session_rows
from sdkpulse.plans.concurrent import run_together
from sdkpulse.plans.publish import period_reports, publish, read_lines
from sdkpulse.sources.clean_log import read_clean_log, write_clean_day
from sdkpulse.sources.registry_store import publish_registry, published_versions, read_registry, registry_buckets
from sdkpulse.sources.reports import REPORT_FILES, output_lines, write_period
from sdkpulse.sources.session_table import read_sessions

#: What a daily batch reports besides the twelve usage reports.
DAILY_OUTPUTS = ("log_count", "app_keys", "component_keys")
#: An output of a run: its name, path, and the partition that the run wrote.
Output = tuple[str, str, str, dt.date]


def registry_root(store: str, component: bool) -> str:
    return f"{store}/registry/{'component' if component else 'app'}"


def write_reports(spark: SparkSession, store: str, reports: dict[str, DataFrame], grain: str, start: dt.date) -> list[Output]:
    """Write the reports of one period side by side, then their lines, then the dashboard's texts."""

    def write(name: str, rows: DataFrame) -> tuple[Output, DataFrame]:
        day = "log_date" if "log_date" in rows.columns else "period_start"
        path = f"{store}/reports/{grain}/{name}"
        write_period(rows, path, day, start)
        stored = spark.read.schema(rows.drop(day).schema).parquet(f"{path}/{day}={start.isoformat()}")
        return (name, path, day, start), output_lines(name, stored, F.lit(grain).alias("grain"), F.lit(start).alias("period_start"))

    written = run_together(spark, *[partial(write, name, rows) for name, rows in reports.items()])
    publish(spark, store, reduce(DataFrame.unionByName, [lines for _, lines in written]), {grain: [start]})
    return [output for output, _ in written]


def summary(spark: SparkSession, outputs: list[Output]) -> DataFrame:
    """One row per output: its name, path and rows written for this run."""
    parts = [
        spark.read.parquet(path).filter(F.col(col) == F.lit(value))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("output"), F.lit(path).alias("path"), "rows")
        for name, path, col, value in outputs
    ]
    return reduce(DataFrame.unionByName, parts)


def ensure_registry(spark: SparkSession, root: str, as_of: dt.date, stored: DataFrame,
                    history: DataFrame, keep_months: int, component: bool) -> None:
    """Publish the registry as of exactly ``as_of``, built from history, unless it has been.

    An older version would lack the users first seen since, so it never stands in.
    """
    if as_of not in published_versions(spark, root):
        events = history.filter(F.col("log_date") <= F.lit(as_of))
        publish_registry(spark, merge_registry(expire_registry(stored, as_of, keep_months), events, component), root, as_of, component)


def run_daily(
    spark: SparkSession, lines: DataFrame, day: dt.date, store: str,
    stored_app: DataFrame, stored_component: DataFrame, history: DataFrame,
    keep_months: int = 36, component_keep_months: int = 36, previous: dt.date | None = None,
) -> list[Output]:
    """Run the daily batch for the file date ``day``; returns what it wrote.

    ``lines`` are raw lines (``path, line_no, value``) of the day's files.  The
    registries continue from the version of ``previous``, by default the day
    before; if it has not been published, they are built from the stored
    registries and ``history``, the clean log before ``day``.  A day without
    lines gives outputs without rows.
    """
    previous = previous or day - dt.timedelta(days=1)
    tomorrow = day + dt.timedelta(days=1)
    # Parse the day's raw text once; every later step reads typed columns.
    staged = f"{store}/_parsed"
    write_period(parse_log_lines(lines), staged, "log_date", day)
    parsed = spark.read.parquet(f"{staged}/log_date={day.isoformat()}").withColumn("log_date", F.lit(day))
    # Quarantine rejects, publish the clean log of the day and its sessions.
    run_together(
        spark,
        partial(write_period, quarantine_lines(parsed), f"{store}/quarantine", "log_date", day),
        partial(write_clean_day, clean_event_rows(valid_events(parsed)), f"{store}/clean", day),
    )
    todays = read_clean_log(spark, f"{store}/clean", day, tomorrow)
    write_period(session_rows(todays), f"{store}/sessions", "log_date", day)
    sessions = read_sessions(spark, f"{store}/sessions", day, tomorrow)

    def merge(component: bool, stored: DataFrame, months: int) -> DataFrame:
        root = registry_root(store, component)
        if previous in published_versions(spark, root):
            kept = read_registry(spark, root, previous, component, since=expiry_cutoff(day, months))
            merged = update_stored(kept, todays, registry_buckets(spark, root), component)
        else:
            merged = merge_registry(expire_registry(stored, day, months), history.unionByName(todays), component)
        publish_registry(spark, merged, root, day, component)
        return read_registry(spark, root, day, component, since=day, until=tomorrow)

    registries = run_together(spark, partial(merge, False, stored_app, keep_months), partial(merge, True, stored_component, component_keep_months))
    reports = {
        # Lines are counted before any de-duplication.
        "log_count": log_count(parsed),
        "app_keys": U.app_keys(sessions, "day"),
        "component_keys": U.component_keys(todays, "day"),
        **period_reports(sessions, todays, *registries, "day"),
    }
    outputs = [("quarantine", f"{store}/quarantine", "log_date", day), ("clean_log", f"{store}/clean", "log_date", day)]
    return outputs + write_reports(spark, store, reports, "day", day)


def run_period(
    spark: SparkSession, grain: str, target: dt.date, store: str,
    stored_app: DataFrame, stored_component: DataFrame, keep_months: int = 36, component_keep_months: int = 36,
) -> list[Output]:
    """Recompute the twelve reports of the week or month holding ``target``.

    They come from the store's session rows and clean log of every day of the
    period, never from daily figures; new users from the registries as of the
    period's last day, of which only the period is read.
    """
    start, end = period_bounds(grain, target)
    last = end - dt.timedelta(days=1)
    history = read_clean_log(spark, f"{store}/clean", None, end)

    def registry(component: bool, stored: DataFrame, months: int) -> DataFrame:
        root = registry_root(store, component)
        ensure_registry(spark, root, last, stored, history, months, component)
        return read_registry(spark, root, last, component, since=start, until=end)

    registries = run_together(spark, partial(registry, False, stored_app, keep_months), partial(registry, True, stored_component, component_keep_months))
    sessions = read_sessions(spark, f"{store}/sessions", start, end)
    events = read_clean_log(spark, f"{store}/clean", start, end)
    return write_reports(spark, store, period_reports(sessions, events, *registries, grain), grain, start)


def published_lines(spark: SparkSession, store: str, grain: str, days: list[dt.date]) -> DataFrame:
    """``period_start, output, value`` for each report line of the given periods."""
    lines = read_lines(spark, store).filter((F.col("grain") == grain) & F.col("period_start").isin(days))
    return lines.select("period_start", "output", "value")
