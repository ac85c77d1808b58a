"""Cleaning of typed events: dimension normalisation and session-end de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sdkpulse import schema as S
from sdkpulse.functions.dimensions import normalize_dimension

END_KEYS = ("log_date", "appkey", "token", "session")


def normalize_dimensions(events: DataFrame) -> DataFrame:
    """Replace each of the six dimensions by its normalised value."""
    return events.select(
        *[
            normalize_dimension(F.col(c), c).alias(c) if c in S.DIMENSIONS else F.col(c)
            for c in events.columns
        ]
    )


def keep_latest_session_end(events: DataFrame, *also: str) -> DataFrame:
    """Keep one ENDSESS row per (log_date, appkey, token, session) and columns in ``also``; keep every other row.

    The kept row is the greatest by ``utc_ts``, then ``local_ts``, then the
    dimensions in line order (code-point order), so the choice never depends on
    arrival order.  Only ENDSESS rows are shuffled, and the arg-max is a
    partial aggregate, so a session that repeats its end a million times costs
    one row per map task.  ``cmd`` is a grouping key (always ENDSESS) so that a
    later filter on ``cmd`` prunes this branch entirely.
    """
    others = events.filter(F.col("cmd").isNull() | (F.col("cmd") != S.ENDSESS))
    ends = events.filter(F.col("cmd") == S.ENDSESS)
    order = ("utc_ts", "local_ts", *S.DIMENSIONS, "componentkey")
    latest = ends.groupBy("cmd", *END_KEYS, *also).agg(
        F.max(F.struct(*[F.col(c) for c in order])).alias("_latest")
    )
    latest = latest.select(
        *[
            F.col(c) if c in ("cmd", *END_KEYS) else F.col("_latest")[c].alias(c)
            for c in S.EVENT_COLUMNS
        ]
    )
    return others.select(*S.EVENT_COLUMNS).unionByName(latest)
