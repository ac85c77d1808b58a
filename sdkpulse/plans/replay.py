"""Day-by-day replay of the registry update, publishing one version per day.

Each day drops stored users whose first-seen date falls before that day's
retention cutoff, then merges that day's clean events.  Every day's registry
is published, and a stopped replay resumes after the last published day.

Days are replayed two weeks at a time in one Spark job.  Within that span no row
first seen in it can expire (retention is counted in months), so only
rows of the registry the span started from can drop out, each on the first
day whose cutoff passes its first-seen date.  Each key's registry row on day
``j`` then follows from that starting row and the key's least event row of
each day up to ``j``:

* no starting row: the least event row so far;
* before the starting row's expiry day: the lesser of it and those events;
* from its expiry day on: if an event before that day was already less, the
  least event so far (the row had been replaced and never expires); else the
  least event from the expiry day on (the row and the events it had absorbed
  are dropped together).

So a span costs one shuffle and one write of the registry instead of fourteen of
each.  Few rows change within a span, so each is stored once with the days on
which it was in the registry (``since`` up to, but not including, ``until``),
and a day's registry is the rows of its span that were in it on that day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sdkpulse import schema as S
from sdkpulse.functions.periods import expiry_cutoff
from sdkpulse.operators.registry import FIRST_ROW_ORDER, first_seen_rows
from sdkpulse.sources import storage
from sdkpulse.sources.clean_log import read_clean_log, write_clean_log

DAYS_PER_JOB = 14
#: Has a folder for each day whose registry is complete.
PUBLISHED = "_published"
#: Has the rows of each span, by its first day.
SPANS = "spans"


def replayed_days(spark: SparkSession, root: str) -> list[dt.date]:
    """The days whose registry a replay has completed under ``root``."""
    return [dt.date.fromisoformat(name) for name in storage.list_dirs(spark, f"{root}/{PUBLISHED}")]


def read_replayed(spark: SparkSession, root: str, day: dt.date, component: bool = False) -> DataFrame:
    """The registry of one replayed day."""
    span = max(name for name in storage.list_dirs(spark, f"{root}/{SPANS}") if name <= day.isoformat())
    schema = S.registry_schema(component).add("since", "date").add("until", "date")
    rows = spark.read.schema(schema).parquet(f"{root}/{SPANS}/{span}")
    return rows.filter((F.col("since") <= F.lit(day)) & (F.col("until") > F.lit(day))).drop("since", "until")


def _row(cols: tuple[str, ...]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def _least(a: Column, b: Column) -> Column:
    return F.when(a.isNull(), b).when(b.isNull(), a).when(b < a, b).otherwise(a)


def replay_days(
    start: DataFrame, events: DataFrame, days: list[dt.date], keep_months: int, component: bool,
) -> DataFrame:
    """Registry rows of the consecutive ``days``, each with the days ``since`` and ``until`` which it was in the registry.

    ``start`` is the registry before the first day; ``events`` the clean events
    of those days.  Requires that rows first seen on these days cannot expire
    on them, which holds whenever the span is shorter than ``keep_months``.
    """
    if expiry_cutoff(days[-1], keep_months) > days[0]:
        raise ValueError("days span more than the retention window; replay fewer days per job")
    keys = S.registry_keys(component)
    values = FIRST_ROW_ORDER
    cutoffs = [expiry_cutoff(d, keep_months) for d in days]
    # Index (1-based) of the first day whose cutoff passes a first-seen date; k+1 if none.
    f = F.col("first_date")
    expiry = F.lit(len(days) + 1)
    for i in range(len(days), 0, -1):
        expiry = F.when(f < F.lit(cutoffs[i - 1]), F.lit(i)).otherwise(expiry)
    index = F.lit(0)
    for i, d in enumerate(days, start=1):
        index = F.when(F.col("log_date") == F.lit(d), F.lit(i)).otherwise(index)

    stored = start.select(*keys, F.lit(0).alias("i"), expiry.alias("x"), _row(values).alias("r"))
    daily = (
        first_seen_rows(events, component)
        .withColumn("log_date", F.col("first_date"))
        .select(*keys, index.alias("i"), _row(values).alias("r"))
        .groupBy(*keys, "i")
        .agg(F.min("r").alias("r"))
        .withColumn("x", F.lit(None).cast("int"))
    )
    grouped = stored.unionByName(daily).groupBy(*keys).agg(
        F.max(F.when(F.col("i") == 0, F.col("r"))).alias("s0"),
        F.max(F.when(F.col("i") == 0, F.col("x"))).alias("x"),
        F.collect_list(F.when(F.col("i") > 0, F.struct("i", "r"))).alias("ev"),
    )

    def least_events(lo: Column, hi: Column) -> Column:
        picked = F.filter("ev", lambda v: (v["i"] >= lo) & (v["i"] <= hi))
        return F.array_min(F.transform(picked, lambda v: v["r"]))

    s0, x = F.col("s0"), F.col("x")
    states = []
    for j, d in enumerate(days, start=1):
        so_far = least_events(F.lit(1), F.lit(j))
        before_expiry = least_events(F.lit(1), x - 1)
        replaced = before_expiry.isNotNull() & (before_expiry < s0)
        state = (
            F.when(s0.isNull(), so_far)
            .when(F.lit(j) < x, _least(s0, so_far))
            .when(replaced, so_far)
            .otherwise(least_events(x, F.lit(j)))
        )
        states.append(F.struct(F.lit(d).alias("since"), state.alias("row")))
    by_day = grouped.select(*keys, F.array(*states).alias("states"))
    changes = by_day.select(*keys, F.filter(
        "states", lambda s, i: (i == 0) | ~s["row"].eqNullSafe(F.get(F.col("states"), i - 1)["row"])).alias("changes"))
    end = F.lit(days[-1] + dt.timedelta(days=1))
    spells = changes.select(*keys, F.inline(F.transform("changes", lambda s, i: F.struct(
        s["since"].alias("since"), F.coalesce(F.get(F.col("changes"), i + 1)["since"], end).alias("until"), s["row"].alias("row")))))
    return spells.filter(F.col("row").isNotNull()).select(*keys, *[F.col("row")[c].alias(c) for c in S.REGISTRY_VALUES], "since", "until")


def replay_registry(
    spark: SparkSession,
    stored: DataFrame,
    events: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
    root: str,
    keep_months: int = 36,
    component: bool = False,
) -> DataFrame:
    """The registry after replaying the days ``first_day..last_day`` in order.

    ``root`` holds the registry of each day, marked once complete, and, under ``_clean``, the events of the
    days still to replay, written once partitioned by day so that each job
    reads only its days.  If versions already exist under ``root`` the replay
    resumes after the newest one.
    """
    done = [d for d in replayed_days(spark, root) if first_day <= d <= last_day]
    if done:
        state = read_replayed(spark, root, done[-1], component)
        day = done[-1] + dt.timedelta(days=1)
    else:
        state = stored
        day = first_day
    clean_path = f"{root}/_clean"
    if day <= last_day:
        write_clean_log(
            events.filter((F.col("log_date") >= F.lit(day)) & (F.col("log_date") <= F.lit(last_day))),
            clean_path,
        )
    while day <= last_day:
        days = [day + dt.timedelta(days=i) for i in range(DAYS_PER_JOB) if day + dt.timedelta(days=i) <= last_day]
        todays = read_clean_log(spark, clean_path, days[0], days[-1] + dt.timedelta(days=1))
        rows = replay_days(state.select(*S.registry_columns(component)), todays, days, keep_months, component)
        rows.write.mode("overwrite").parquet(f"{root}/{SPANS}/{day.isoformat()}")
        for d in days:
            storage.write_marker(spark, f"{root}/{PUBLISHED}/{d.isoformat()}/_DONE")
        state = read_replayed(spark, root, days[-1], component)
        day = days[-1] + dt.timedelta(days=1)
    return state
