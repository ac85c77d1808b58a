"""How likely each user is to come back, learned from who came back before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Days within which a user comes back.
HORIZON = 14
#: Earlier days, a horizon apart, from which is learned what users did next.
LESSONS = 3
#: A group of users counts as if so many average ones belonged to it.
PRIOR_USERS = 20
GROUP = ["quiet", "visits"]


def _magnitude(number: Column) -> Column:
    """0 for 0, 1 for 1, 2 for 2-3, 3 for 4-7 and so on."""
    return F.ceil(F.log2(number + 1)).cast("int")


def _situations(registry: DataFrame, events: DataFrame, days: list[dt.date]) -> DataFrame:
    """Each user known on each of ``days``: how long they have been quiet, how often they came, and whether they came back."""
    visits = events.select("appkey", "token", "log_date", "session").distinct().groupBy("appkey", "token", "log_date").agg(F.count(F.lit(1)).alias("n"))
    day = F.explode(F.array(*[F.lit(d) for d in days])).alias("day")
    past = F.col("log_date") <= F.col("day")
    seen = visits.select("*", day).groupBy("appkey", "token", "day").agg(
        F.max(F.when(past, F.col("log_date"))).alias("last"), F.sum(F.when(past, F.col("n"))).alias("n"),
        F.max(~past & (F.col("log_date") <= F.date_add("day", HORIZON))).alias("came_back"),
    )
    known = registry.select("appkey", "token", "first_date", day).filter(F.col("first_date") <= F.col("day")).drop("first_date")
    # Users without a visit in the log are a group of their own.
    return known.join(seen, ["appkey", "token", "day"], "left").select(
        "appkey", "token", "day", F.coalesce(_magnitude(F.datediff("day", "last")), F.lit(-1)).alias("quiet"),
        F.coalesce(_magnitude(F.col("n")), F.lit(0)).alias("visits"), F.coalesce("came_back", F.lit(False)).cast("double").alias("came_back"),
    )


def return_scores(registry: DataFrame, events: DataFrame, as_of: dt.date) -> DataFrame:
    """``appkey, token, score`` for each registry row: the likelihood of an event in the two weeks after ``as_of``.

    A score is the share of earlier users in the same situation who came back,
    drawn towards the share of all where few were.  Later events are ignored.
    """
    lessons = [as_of - dt.timedelta(days=HORIZON * i) for i in range(1, LESSONS + 1)]
    events = events.filter(F.col("log_date") <= F.lit(as_of))
    learned = _situations(registry, events, lessons).groupBy(*GROUP).agg(F.sum("came_back").alias("back"), F.count(F.lit(1)).alias("users"))
    # One row for each situation, a hundred at most.
    back, users = learned.agg(F.sum("back"), F.sum("users")).first()
    average = back / users if users else 0.5
    share = (F.col("back") + F.lit(average * PRIOR_USERS)) / (F.col("users") + PRIOR_USERS)
    now = _situations(registry, events, [as_of])
    return now.join(learned.select(*GROUP, share.alias("score")), GROUP, "left").select("appkey", "token", F.coalesce("score", F.lit(average)).alias("score"))
