"""Reports built on top of the core ones: retention, stickiness, rolling actives, rankings."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sdkpulse import schema as S
from sdkpulse.functions.periods import next_period_start, period_start
from sdkpulse.operators.components import component_user_sessions
from sdkpulse.operators.periods import with_period
from sdkpulse.operators.usage import (
    new_users,
    page_views,
    session_durations,
    user_sessions,
)


#: Measures of :func:`app_overview` that are compared from period to period.
MEASURES = ("users", "sessions", "new_users", "page_views", "total_seconds")


def returning_users(events: DataFrame, registry: DataFrame, grain: str = "day") -> DataFrame:
    """Active users split into new (first seen in the period) and returning ones.

    Active tokens whose first-seen date is after the period (late arrivals) are
    neither, so ``new_users + returning_users <= users``.  The join is on
    (appkey, token) between the period's distinct users and the registry.
    """
    active = with_period(events, grain).select("period_start", "appkey", "token").distinct()
    seen = registry.select("appkey", "token", "first_date")
    joined = active.join(seen, ["appkey", "token"], "left")
    start = F.col("period_start")
    is_new = (F.col("first_date") >= start) & (F.col("first_date") < next_period_start(start, grain))
    is_returning = F.col("first_date") < start
    return joined.groupBy("period_start", "appkey").agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(is_new, 1)).alias("new_users"),
        F.count(F.when(is_returning, 1)).alias("returning_users"),
    )


def new_user_retention(
    events: DataFrame, registry: DataFrame, since: dt.date | str = "2024-01-01"
) -> DataFrame:
    """Weekly cohorts: of the users first seen in a week, how many are active k weeks on.

    A cohort is (appkey, Monday of the first-seen week) for first-seen dates
    from ``since``.  Week ``k`` starts ``7k`` days after the cohort's Monday.
    Each user contributes one row per active week, so the join is between
    the registry and the distinct (app, user, week) rows, both hashed on
    (appkey, token).
    """
    cohorts = registry.filter(F.col("first_date") >= F.lit(since)).select(
        "appkey", "token", period_start(F.col("first_date"), "week").alias("cohort_week")
    )
    sizes = cohorts.groupBy("appkey", "cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    weeks = events.select(
        "appkey", "token", period_start(F.col("log_date"), "week").alias("active_week")
    ).distinct()
    offset = (F.datediff("active_week", "cohort_week") / 7).cast("int")
    active = (
        cohorts.join(weeks, ["appkey", "token"])
        .filter(F.col("active_week") >= F.col("cohort_week"))
        .groupBy("appkey", "cohort_week", offset.alias("week_offset"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return active.join(sizes, ["appkey", "cohort_week"]).select(
        "appkey", "cohort_week", "week_offset", "cohort_users", "active_users"
    )


def stickiness(events: DataFrame) -> DataFrame:
    """Average daily active users over monthly active users, per app and month."""
    daily = events.select("log_date", "appkey", "token").distinct()
    per_day = daily.groupBy("log_date", "appkey").agg(F.count(F.lit(1)).alias("dau"))
    per_month = (
        with_period(per_day, "month")
        .groupBy("period_start", "appkey")
        .agg(F.count(F.lit(1)).alias("active_days"), F.avg("dau").alias("avg_daily_users"))
    )
    monthly = (
        with_period(daily, "month")
        .select("period_start", "appkey", "token")
        .distinct()
        .groupBy("period_start", "appkey")
        .agg(F.count(F.lit(1)).alias("monthly_users"))
    )
    return per_month.join(monthly, ["period_start", "appkey"]).select(
        "period_start", "appkey", "active_days", "avg_daily_users", "monthly_users",
        (F.col("avg_daily_users") / F.col("monthly_users")).alias("stickiness"),
    )


ROLLING_WINDOWS = ((1, "dau"), (7, "wau7"), (28, "mau28"))


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Daily, 7-day and 28-day active users per app for every date of the input.

    A row exists for each date present in the input and each app with events
    in the 28 days ending on it; windows count the days that exist.

    Each user day ``t`` covers dates ``[t, min(t + w, next active day))`` of a
    ``w``-day window, so a user is counted once per covered date without
    listing the dates: it adds +1 at ``t`` and -1 where its cover ends, and a
    running sum per app over the change dates gives the count.  The work is
    linear in user days, never ``w`` times larger, and every window runs over
    one user's active days or one app's change dates, never raw events.  The
    distinct user days are computed once and reused by every branch.
    """
    active = events.select("appkey", "token", "log_date").distinct()
    nxt = F.lead("log_date").over(Window.partitionBy("appkey", "token").orderBy("log_date"))
    with_next = active.select("appkey", "log_date", nxt.alias("next_day"))
    changes = []
    for days, name in ROLLING_WINDOWS:
        stop = F.date_add("log_date", days)
        stop = F.when(F.col("next_day").isNotNull() & (F.col("next_day") < stop), F.col("next_day")).otherwise(stop)
        changes.append(F.struct(F.col("log_date").alias("at"), F.lit(name).alias("w"), F.lit(1).alias("d")))
        changes.append(F.struct(stop.alias("at"), F.lit(name).alias("w"), F.lit(-1).alias("d")))
    deltas = (
        with_next.select("appkey", F.inline(F.array(*changes)))
        .groupBy("appkey", "at")
        .agg(*[F.sum(F.when(F.col("w") == name, F.col("d")).otherwise(0)).alias(name)
               for _, name in ROLLING_WINDOWS])
        .withColumn("_mark", F.lit(0))
    )
    # Dates an app reports on: present dates within 28 days after one of its active days.
    present = active.select("log_date").distinct()
    app_days = active.select("appkey", "log_date").distinct()
    marks = (
        app_days.select("appkey", F.explode(F.sequence("log_date", F.date_add("log_date", 27))).alias("at"))
        .distinct()
        .join(present.withColumnRenamed("log_date", "at"), "at", "left_semi")
        .select("appkey", "at", *[F.lit(0).alias(name) for _, name in ROLLING_WINDOWS], F.lit(1).alias("_mark"))
    )
    running = Window.partitionBy("appkey").orderBy("at", "_mark").rowsBetween(Window.unboundedPreceding, 0)
    summed = deltas.unionByName(marks).select(
        "appkey", "at", "_mark",
        *[F.sum(name).over(running).cast("long").alias(name) for _, name in ROLLING_WINDOWS],
    )
    return summed.filter(F.col("_mark") == 1).select(
        F.col("at").alias("log_date"), "appkey", "dau", "wau7", "mau28"
    )


def top_components(events: DataFrame, grain: str = "day", top: int = 10) -> DataFrame:
    """The ``top`` components of each app and period by sessions, with their share.

    Ranked by sessions, then users (both descending), then component key; the
    window runs over one app's per-component totals, already aggregated.
    """
    comps = component_user_sessions(events, grain)
    order = Window.partitionBy("period_start", "appkey").orderBy(
        F.desc("sessions"), F.desc("users"), F.asc_nulls_last("componentkey")
    )
    ranked = comps.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    apps = user_sessions(events, grain).select(
        "period_start", "appkey", F.col("sessions").alias("app_sessions")
    )
    return ranked.join(apps, ["period_start", "appkey"]).select(
        "period_start", "appkey", F.col("rank").cast("int").alias("rank"), "componentkey",
        "sessions", "users", (F.col("sessions") / F.col("app_sessions")).alias("share"),
    )


def app_overview(events: DataFrame, registry: DataFrame, grain: str = "day") -> DataFrame:
    """One row per app and period: users, sessions, new users, page views, session time."""
    keys = ["period_start", "appkey"]
    timed = session_durations(events, grain).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("timed_sessions"), F.sum("seconds").alias("total_seconds")
    )
    out = (
        user_sessions(events, grain)
        .join(new_users(registry, grain), keys, "left")
        .join(page_views(events, grain), keys, "left")
        .join(timed, keys, "left")
    )
    zero = F.lit(0).cast("long")
    return out.select(
        *keys, "users", "sessions",
        F.coalesce("new_users", zero).alias("new_users"),
        F.coalesce("page_views", zero).alias("page_views"),
        F.coalesce("timed_sessions", zero).alias("timed_sessions"),
        F.coalesce("total_seconds", zero).alias("total_seconds"),
    )


def usage_breakdown(events: DataFrame, grain: str = "month") -> DataFrame:
    """Users and sessions by no, one and two dimensions, for every choice of them at once.

    Dimensions that are not chosen are null; normalised events have a value for
    each.  The events are read once, and reduced to the distinct sessions under
    each combination.  These are brought together by user before they are spread
    over the choices, so each user is counted in place and only counts move on.
    """
    keys = ["period_start", "appkey"]
    seen = with_period(events, grain).select(*keys, *S.DIMENSIONS, "token", "session").distinct().repartition(*keys, "token")
    chosen = [c for n in range(3) for c in combinations(S.DIMENSIONS, n)]
    choices = F.array(*[F.struct(*[(F.col(d) if d in c else F.lit(None).cast("string")).alias(d) for d in S.DIMENSIONS]) for c in chosen])
    pairs = seen.select(*keys, "token", "session", F.inline(choices)).distinct()
    per_user = pairs.groupBy(*keys, *S.DIMENSIONS, "token").agg(F.count(F.lit(1)).alias("sessions"))
    return per_user.groupBy(*keys, *S.DIMENSIONS).agg(F.count(F.lit(1)).alias("users"), F.sum("sessions").alias("sessions"))


def performance_snapshot(overview: DataFrame, grain: str, first: dt.date, last: dt.date) -> DataFrame:
    """Each measure of an app in a period and in the one before, and its relative change.

    ``overview`` is :func:`app_overview`; ``first`` and ``last`` are the periods
    that bound it.  An app that falls silent is listed once more, with value 0.
    """
    measures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("long").alias("n")) for m in MEASURES])
    rows = overview.select("period_start", "appkey", F.inline(measures))
    now = rows.select("period_start", "appkey", "measure", F.col("n").alias("value"), F.lit(0).cast("long").alias("previous"))
    then = rows.select(next_period_start("period_start", grain).alias("period_start"), "appkey", "measure", F.lit(0).cast("long").alias("value"), F.col("n").alias("previous"))
    both = now.unionByName(then).groupBy("period_start", "appkey", "measure").agg(F.sum("value").alias("value"), F.sum("previous").alias("previous"))
    change = F.try_divide(F.col("value") - F.col("previous"), F.col("previous"))
    return both.filter((F.col("period_start") > F.lit(first)) & (F.col("period_start") <= F.lit(last))).withColumn("change", change)


def session_length_quantiles(
    events: DataFrame, grain: str = "day", accuracy: int = 10000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of session length per app.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot app's
    sessions are summarised in every map task before one small merge; its
    rank error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy)
    return (
        session_durations(events, grain)
        .groupBy("period_start", "appkey")
        .agg(F.count(F.lit(1)).alias("sessions"), q.alias("q"))
        .select(
            "period_start", "appkey", "sessions",
            F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
        )
    )


def approx_users(
    events: DataFrame, grain: str = "day", by: tuple[str, ...] = (), log_size: int = 14
) -> DataFrame:
    """Estimated distinct users and sessions per period and app (plus ``by``).

    HyperLogLog sketches merge across tasks, so a long range or a hot app
    costs one sketch per group per task and no shuffle of distinct values.
    A sketch has at most ``2 ** log_size`` slots (an error of 0.7 % at 14) and
    is as small as its group while that is small.
    A session is the 64-bit hash of its (token, session) pair.
    """
    df = with_period(events, grain)
    return df.groupBy("period_start", "appkey", *by).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("token", log_size)).cast("double").alias("users_est"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("token", "session"), log_size))
        .cast("double")
        .alias("sessions_est"),
    )


def usage_all_grains(events: DataFrame) -> DataFrame:
    """Users and sessions for every day, week and month, in one plan.

    The distinct (day, app, token, session) rows are computed once and rolled
    up to weeks and months from there, not from daily counts.
    """
    pairs = events.select("log_date", "appkey", "token", "session").distinct()
    out = None
    for grain in S.GRAINS:
        g = user_sessions(pairs, grain).select(
            F.lit(grain).alias("grain"), "period_start", "appkey", "users", "sessions"
        )
        out = g if out is None else out.unionByName(g)
    return out
