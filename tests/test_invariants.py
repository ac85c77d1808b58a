"""Laws that tie the reports together, on the bundled sf0.01 archive."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sdkpulse.jobs.common import clean_archive, stored_registry
from sdkpulse.operators import components as C
from sdkpulse.operators import insights as I
from sdkpulse.operators import usage as U
from sdkpulse.operators.ingest import ingest_log_lines, parse_log_lines, valid_events
from sdkpulse.operators.periods import with_period
from sdkpulse.operators.registry import merge_registry
from sdkpulse.sources import tables


@pytest.fixture(scope="module")
def events(spark, sf001):
    return clean_archive(spark, sf001).cache()


def _same(a, b):
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


@pytest.mark.parametrize("grain", ["day", "week", "month"])
def test_frequency_adds_up_to_users_and_sessions(events, grain):
    totals = U.frequency(events, grain).groupBy("period_start", "appkey").agg(
        F.sum("users").alias("users"), F.sum(F.col("sessions") * F.col("users")).alias("sessions"))
    _same(totals, U.user_sessions(events, grain).select("period_start", "appkey", "users", "sessions"))


def test_component_frequency_adds_up(events):
    totals = C.component_frequency(events, "week").groupBy("period_start", "appkey", "componentkey").agg(
        F.sum("users").alias("users"), F.sum(F.col("sessions") * F.col("users")).alias("sessions"))
    _same(totals, C.component_user_sessions(events, "week"))


def test_hour_sessions_add_up_to_distinct_session_ids(events):
    totals = U.hour_sessions(events, "month").groupBy("period_start", "appkey").agg(F.sum("sessions"))
    ids = with_period(events, "month").groupBy("period_start", "appkey").agg(F.countDistinct("session"))
    _same(totals, ids)


def test_weekly_users_are_not_sums_of_daily(events):
    weekly = {(r.period_start, r.appkey): r.users for r in U.user_sessions(events, "week").collect()}
    daily = U.user_sessions(events, "day").withColumn("w", F.trunc("period_start", "week"))
    summed = {(r.w, r.appkey): r.s for r in daily.groupBy("w", "appkey").agg(F.sum("users").alias("s")).collect()}
    assert all(weekly[k] <= summed[k] for k in weekly)
    assert any(weekly[k] < summed[k] for k in weekly)


def test_clean_rows_are_valid_lines_less_surplus_session_ends(spark, sf001):
    valid = valid_events(parse_log_lines(tables.log_lines(spark, sf001)))
    ends = valid.filter("cmd = 'ENDSESS'")
    surplus = ends.count() - ends.select("log_date", "appkey", "token", "session").distinct().count()
    assert ingest_log_lines(tables.log_lines(spark, sf001)).count() == valid.count() - surplus


def test_merging_twice_changes_nothing(spark, sf001, events):
    once = merge_registry(stored_registry(spark, sf001), events)
    _same(merge_registry(once, events), once)


def test_day_by_day_merge_equals_one_merge(spark, sf001, events):
    days = [r[0] for r in events.select("log_date").distinct().orderBy("log_date").collect()][:10]
    step = stored_registry(spark, sf001)
    for d in days:
        step = merge_registry(step, events.filter(F.col("log_date") == F.lit(d)))
    one = merge_registry(stored_registry(spark, sf001), events.filter(F.col("log_date").isin(days)))
    _same(step, one)


def test_repartitioning_changes_no_result(events):
    shuffled = events.repartition(13, "token")
    _same(U.session_length(shuffled, "week"), U.session_length(events, "week"))
    _same(I.top_components(shuffled, "month"), I.top_components(events, "month"))


def test_rolling_windows_are_nested(events):
    bad = I.rolling_active_users(events).filter("dau > wau7 OR wau7 > mau28 OR mau28 < 1")
    assert bad.count() == 0


def test_new_plus_returning_at_most_users(spark, sf001, events):
    reg = merge_registry(stored_registry(spark, sf001), events)
    out = I.returning_users(events, reg, "week")
    assert out.filter("new_users + returning_users > users").count() == 0


def test_country_new_users_add_up(spark, sf001, events):
    reg = merge_registry(stored_registry(spark, sf001), events)
    by_country = U.new_users(reg, "month", ["country"]).groupBy("period_start", "appkey").agg(F.sum("new_users"))
    _same(by_country, U.new_users(reg, "month"))


def test_approximate_counts_within_tolerance(events):
    exact = U.user_sessions(events, "week")
    est = I.approx_users(events, "week")
    joined = exact.join(est, ["period_start", "appkey"]).collect()
    assert len(joined) == exact.count() == est.count()
    for r in joined:
        for e, x in ((r.users_est, r.users), (r.sessions_est, r.sessions)):
            assert e >= 0
            assert abs(e - x) <= (2 if x < 40 else 0.05 * x)


def test_quantiles_are_ranked_values(events):
    q = I.session_length_quantiles(events, "month").collect()
    durations = U.session_durations(events, "month").collect()
    by_app: dict = {}
    for d in durations:
        by_app.setdefault((d.period_start, d.appkey), []).append(d.seconds)
    for r in q:
        values = sorted(by_app[(r.period_start, r.appkey)])
        n = len(values)
        assert r.sessions == n and r.p50 <= r.p90 <= r.p99
        for p, qq in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == p]
            assert ranks and min(abs(k - qq * n) for k in ranks) <= 0.01 * n + 1


def test_stickiness_in_unit_interval(events):
    assert I.stickiness(events).filter("stickiness <= 0 OR stickiness > 1").count() == 0


def test_retention_week_zero_covers_cohort(spark, sf001, events):
    reg = merge_registry(stored_registry(spark, sf001), events)
    r = I.new_user_retention(events, reg, dt.date(2024, 1, 1))
    assert r.filter("active_users > cohort_users OR week_offset < 0").count() == 0
