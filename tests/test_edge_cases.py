"""Edge cases of grading, sessions, periods, expiry and first-seen order."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sdkpulse.functions.periods import expiry_cutoff
from sdkpulse.operators import ingest
from sdkpulse.operators import usage as U
from sdkpulse.operators.registry import expire_registry, merge_registry
from sdkpulse.sources.reports import hour_report_lines
from tests.helpers import day_file, raw_lines, rows

TAIL = "||kr||ko||m1||4.1||720x1280||1.0"


def line(cmd, app, session, utc, token, local=None, tail=TAIL, component=None):
    comp = f"||{component}" if component else ""
    return f"{cmd}||{app}{comp}||{session}||{utc}||{local or utc}||{token}{tail}"


def events_of(spark, files):
    return ingest.ingest_log_lines(raw_lines(spark, files))


def grades(spark, values):
    parsed = ingest.parse_log_lines(raw_lines(spark, {day_file("2024-03-05"): values}))
    return [(r.level, r.error) for r in parsed.orderBy("line_no").collect()]


def test_every_grading_rule(spark):
    # Made-up lines, each deliberately broken to hit one grading rule.
    ok = line("PAGEVIEW", "app1", "s", "20240305010000", "t")
    ev = line("EVENT", "app1", "s", "20240305010000", "t", component="c1")
    cases = [
        ("", ("WASTE", "EMPTYLINE")),
        ("   ", ("MALFORMED", "ERRORCMD")),
        ("pageview||app1||s", ("MALFORMED", "ERRORCMD")),
        (ok.rsplit("||", 1)[0], ("WASTE", "ERRORFIELDCOUNT")),
        (ev.replace("||c1", ""), ("WASTE", "ERRORFIELDCOUNT")),
        (ok.replace("PAGEVIEW||", "PAGEVIEW ||"), ("MALFORMED", "ERRORCMD")),
        (ok.replace("app1", " app1"), ("MALFORMED", "ERRORAPPKEY")),
        (ok.replace("app1", "NULL"), ("MALFORMED", "ERRORAPPKEY")),
        (ev.replace("||c1||", "||c-1||"), ("MALFORMED", "ERRORCOMPONENTKEY")),
        (ev.replace("||c1||", "||||"), ("MALFORMED", "ERRORCOMPONENTKEY")),
        (ok.replace("||s||", "||NULL||"), ("MALFORMED", "ERRORSESSION")),
        (ok.replace("20240305010000", "20240231000000", 1), ("MALFORMED", "ERRORTIME")),
        (ok.replace("20240305010000", "20240305010060", 1), ("MALFORMED", "ERRORTIME")),
        (ok.replace("20240305010000", "2024030501000", 1), ("MALFORMED", "ERRORTIME")),
        (ok.replace("20240305010000", "20240305010000x", 1), ("MALFORMED", "ERRORTIME")),
        (ok.replace("||t||", "||||"), ("MALFORMED", "ERRORTOKEN")),
        (ok.replace("||m1||", "||NULL||"), ("WELLFORMED", None)),
        (ok.replace("||kr||", "||null||"), ("CLEAN", None)),
        (ok + "||beta", ("CLEAN", None)),
        (ok + "\r", ("CLEAN", None)),
        (ok, ("CLEAN", None)),
        (ev, ("CLEAN", None)),
    ]
    assert grades(spark, [c[0] for c in cases]) == [c[1] for c in cases]


def test_surplus_fields_fold_into_appversion_and_null_country_is_unknown(spark):
    value = line("PAGEVIEW", "app1", "s", "20240305010000", "t").replace("||kr||", "||null||") + "||Beta"
    e = events_of(spark, {day_file("2024-03-05"): [value]}).collect()[0]
    assert (e.country, e.appversion) == ("UNKNOWN", "1.0//beta")


def test_shared_session_id_counts_per_token_for_users_once_for_hours(spark):
    ev = events_of(spark, {day_file("2024-03-05"): [
        line("STARTSESS", "app1", "s", "20240305010000", "t1"),
        line("STARTSESS", "app1", "s", "20240305020000", "t2"),
    ]})
    assert rows(U.user_sessions(ev), "users", "sessions") == {(2, 2)}
    assert rows(U.hour_sessions(ev), "hour", "sessions") == {(1, 1)}


def test_session_across_midnight_is_cut_daily_and_whole_weekly(spark):
    ev = events_of(spark, {
        day_file("2024-03-05"): [line("STARTSESS", "app1", "s", "20240305235950", "t")],
        day_file("2024-03-06"): [line("ENDSESS", "app1", "s", "20240306000010", "t")],
    })
    assert rows(U.user_sessions(ev, "day"), "period_start", "sessions") == {
        (dt.date(2024, 3, 5), 1), (dt.date(2024, 3, 6), 1)}
    assert U.session_length(ev, "day").count() == 0
    assert rows(U.session_length(ev, "week"), "period_start", "seconds", "sessions") == {
        (dt.date(2024, 3, 4), 20, 1)}


def test_week_keyed_by_monday_across_new_year(spark):
    reg = spark.createDataFrame([("a", "t", dt.date(2014, 12, 29))], "appkey string, token string, first_date date")
    assert rows(U.new_users(reg, "week"), "period_start", "new_users") == {(dt.date(2014, 12, 29), 1)}
    hours = spark.createDataFrame([(dt.date(2014, 12, 29), "a", 5, 3)],
                                  "period_start date, appkey string, hour int, sessions long")
    assert rows(hour_report_lines(hours, "week"), "folder", "value") == {("weekly/2015/01", "a\t05\t3")}


def test_odd_ids_and_resolutions_are_counted(spark):
    ev = events_of(spark, {day_file("2024-03-05"): [
        line("STARTSESS", "app1", "s", "20240305010000", "a.b", tail="||kr||ko||m1||4.1||720*1280||1.0"),
    ]})
    assert rows(U.user_sessions(ev, by=["resolution"]), "resolution", "users") == {("720*1280", 1)}
    assert rows(U.new_users(merge_registry(None, ev)), "new_users") == {(1,)}


def test_expiry_cutoff_rolls_past_month_end(spark):
    assert expiry_cutoff(dt.date(2016, 2, 29), 36) == dt.date(2013, 3, 1)
    assert expiry_cutoff(dt.date(2024, 3, 31), 36) == dt.date(2021, 3, 31)
    reg = spark.createDataFrame([("a", "t1", dt.date(2013, 3, 1)), ("a", "t2", dt.date(2013, 2, 28))],
                                "appkey string, token string, first_date date")
    assert rows(expire_registry(reg, "2016-02-29", 36), "token") == {("t1",)}


def test_later_file_with_earlier_time_moves_first_date(spark):
    first = events_of(spark, {day_file("2024-03-05"): [line("STARTSESS", "app1", "s", "20240305100000", "t")]})
    reg = merge_registry(None, first)
    later = events_of(spark, {day_file("2024-03-06"): [line("STARTSESS", "app1", "s0", "20240305090000", "t")]})
    merged = merge_registry(reg, later)
    assert rows(merged, "first_date", "token") == {
        (dt.date(2024, 3, 6), "t")}


def test_same_token_in_two_apps_is_new_in_each(spark):
    ev = events_of(spark, {day_file("2024-03-05"): [
        line("STARTSESS", "app1", "s", "20240305010000", "t"),
        line("STARTSESS", "app2", "s", "20240305010000", "t"),
    ]})
    assert rows(U.new_users(merge_registry(None, ev)), "appkey", "new_users") == {("app1", 1), ("app2", 1)}


def test_latest_session_end_ties_broken_by_local_time_then_dimensions(spark):
    ev = events_of(spark, {day_file("2024-03-05"): [
        line("ENDSESS", "app1", "s", "20240305010000", "t", local="20240305020000"),
        line("ENDSESS", "app1", "s", "20240305010000", "t", local="20240305030000"),
        line("ENDSESS", "app1", "s", "20240305010000", "t", local="20240305030000",
             tail="||us||ko||m1||4.1||720x1280||1.0"),
        line("ENDSESS", "app1", "s", "20240305005959", "t", local="20240305090000"),
    ]})
    kept = ev.collect()
    assert len(kept) == 1
    assert (kept[0].local_ts, kept[0].country) == (dt.datetime(2024, 3, 5, 3), "US")


def test_exact_repeats_of_other_commands_stay(spark):
    v = line("PAGEVIEW", "app1", "s", "20240305010000", "t")
    ev = events_of(spark, {day_file("2024-03-05"): [v, v, v]})
    assert ev.count() == 3
    assert rows(U.page_views(ev), "page_views") == {(3,)}


def test_durations_ignore_daylight_saving(spark):
    ev = events_of(spark, {day_file("2024-03-10"): [
        line("STARTSESS", "app1", "s", "20240310013000", "t"),
        line("ENDSESS", "app1", "s", "20240310033000", "t"),
    ]})
    assert rows(U.session_durations(ev), "seconds") == {(7200,)}
    assert ev.filter(F.hour("utc_ts") == 1).count() == 1


def test_stream_keeps_lines_of_files_without_a_date(spark, sf0001, scratch):
    from sdkpulse.streaming.ingest_stream import ingest_batch, read_ingested

    lines = spark.read.parquet(f"{sf0001}/log_lines.parquet").where("value like 'PAGEVIEW%'").limit(200)
    undated = lines.withColumn("path", F.lit("input/2024/04/c1.sdk_ios_log.txt"))
    both = lines.unionByName(undated)
    ingest_batch(spark, both, 0, scratch)
    got, expected = read_ingested(spark, scratch), ingest.ingest_log_lines(both)
    assert got.where("log_date is null").count() > 0
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


def test_stream_rewrites_only_session_ends_of_a_day_it_touches_again(spark, scratch):
    from pathlib import Path

    from sdkpulse.streaming.ingest_stream import ingest_batch, read_ingested

    # Made up for the test: the second file has a later end of the same session.
    first = raw_lines(spark, {day_file("2024-04-01", "c1"): [
        line("PAGEVIEW", "app1", "s", "20240401010000", "t"), line("ENDSESS", "app1", "s", "20240401020000", "t")]})
    second = raw_lines(spark, {day_file("2024-04-01", "c2"): [
        line("PAGEVIEW", "app1", "s", "20240401023000", "t"), line("ENDSESS", "app1", "s", "20240401030000", "t")]})
    ingest_batch(spark, first, 0, scratch)
    before = {p for p in Path(scratch, "clean").rglob("part-*") if "PAGEVIEW" in str(spark.read.parquet(str(p)).collect())}
    ingest_batch(spark, second, 1, scratch)
    assert before and all(p.exists() for p in before)
    expected = ingest.ingest_log_lines(first.unionByName(second))
    assert sorted(map(str, read_ingested(spark, scratch).collect())) == sorted(map(str, expected.collect()))


@pytest.mark.parametrize("name", ["user_sessions", "component_user_sessions", "country_distribution"])
def test_estimates_stay_close_to_exact_counts(spark, sf0001, name):
    from sdkpulse.jobs import reports

    estimate = {"user_sessions": "approx_active_users", "component_user_sessions": "approx_component_users",
                "country_distribution": "approx_country_users"}[name]
    exact, near = getattr(reports, name)(spark, sf0001, grain="month"), getattr(reports, estimate)(spark, sf0001, grain="month")
    keys = [c for c in exact.columns if c in near.columns and c not in ("users", "sessions")]
    joined = exact.join(near, [exact[k].eqNullSafe(near[k]) for k in keys])
    assert joined.count() == exact.count() == near.count()
    for count in ("users", "sessions"):
        off = F.abs(F.col(count) - F.col(f"{count}_est")) > F.greatest(0.05 * F.col(count), F.lit(2))
        assert joined.where(off).count() == 0
