"""Exact users and sessions of any range of weeks, from small counts that add up.

Someone active in several weeks of a range must count once.  So an active week
is stored with the one in which the same user was last active before: the user
counts in the first of their weeks in a range, which is the one whose previous
week lies before it.  Counts by app and pair of weeks are all that any range
needs, however many users there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sdkpulse.operators.periods import with_period


def week_steps(sessions: DataFrame) -> DataFrame:
    """``appkey, previous, week, users, sessions``: how many are active in ``week`` and were last so in ``previous`` (null: never before)."""
    weeks = with_period(sessions, "week").select(F.col("period_start").alias("week"), "appkey", "token", "session").distinct()

    def steps(rows: DataFrame, keys: list[str], counts: list) -> DataFrame:
        # A user or a session has one row for each of its weeks.
        before = F.lag("week").over(Window.partitionBy("appkey", *keys).orderBy("week"))
        return rows.select("appkey", before.alias("previous"), "week", *counts)

    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    users = steps(weeks.select("week", "appkey", "token").distinct(), ["token"], [one.alias("users"), none.alias("sessions")])
    own = steps(weeks, ["token", "session"], [none.alias("users"), one.alias("sessions")])
    return users.unionByName(own).groupBy("appkey", "previous", "week").agg(F.sum("users").alias("users"), F.sum("sessions").alias("sessions"))


def range_users(steps: DataFrame) -> DataFrame:
    """Users and sessions of each app in every range of whole weeks between the first and the last one of ``steps``."""
    first, last = steps.agg(F.min("week"), F.max("week")).first()
    week = F.expr("INTERVAL 7 DAYS")
    counts = [F.sum(c).alias(c) for c in ("users", "sessions")]
    # Ranges that start after the previous week and by this one first meet the user here...
    earliest = F.coalesce(F.date_add("previous", 7), F.lit(first))
    started = steps.withColumn("from_week", F.explode(F.sequence(earliest, F.col("week"), week)))
    started = started.groupBy("from_week", "week", "appkey").agg(*counts)
    # ...wherever they end from here on.
    ended = started.withColumn("to_week", F.explode(F.sequence(F.col("week"), F.lit(last), week)))
    return ended.groupBy("from_week", "to_week", "appkey").agg(*counts)
