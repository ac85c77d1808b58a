"""The daily and the period batch: outputs match the jobs, re-runs are idempotent."""

from __future__ import annotations

import datetime as dt


def _same(a, b):
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def _summary(df):
    return {r.output: r.rows for r in df.collect()}


def test_refresh_before_the_first_file_of_a_day(spark, sf0001, scratch):
    from sdkpulse.plans.snapshot import refresh_today
    from sdkpulse.sources import tables

    lines = tables.log_lines(spark, sf0001)
    assert refresh_today(spark, lines, dt.date(2024, 4, 20), f"{scratch}/registry", f"{scratch}/today").count() == 0
