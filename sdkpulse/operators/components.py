"""Component-level reports: the usage reports over EVENT rows, keyed by component."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sdkpulse import schema as S
from sdkpulse.operators import usage


def _touches(events: DataFrame) -> DataFrame:
    return events.filter(F.col("cmd") == S.EVENT)


def component_user_sessions(
    events: DataFrame, grain: str = "day", by: Sequence[str] = ()
) -> DataFrame:
    """Users and sessions that touched each component (plus ``by``) per app and period."""
    return usage.user_sessions(_touches(events), grain, ["componentkey", *by])


def component_sessions_per_user(events: DataFrame, grain: str = "day") -> DataFrame:
    """Distinct sessions, not events, in which each user touched each component."""
    return usage.sessions_per_user(_touches(events), grain, ["componentkey"])


def component_frequency(events: DataFrame, grain: str = "day") -> DataFrame:
    """Users per component by exact number of sessions that touched it."""
    return usage.frequency(_touches(events), grain, ["componentkey"])


def component_hour_sessions(events: DataFrame, grain: str = "day") -> DataFrame:
    """Sessions per component by local hour of their first touch of that component."""
    return usage.hour_sessions(_touches(events), grain, ["componentkey"])


def component_new_users(registry: DataFrame, grain: str = "day") -> DataFrame:
    """Component registry rows first seen in the period."""
    return usage.new_users(registry, grain, ["componentkey"])
