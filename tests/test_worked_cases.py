"""Hand-worked cases: one small day file whose every report was worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from sdkpulse.operators import components as C
from sdkpulse.operators import ingest
from sdkpulse.operators import usage as U
from sdkpulse.operators.registry import merge_registry
from tests.helpers import day_file, raw_lines, rows

# Made-up SDK lines for one app, "shop", on 2024-03-05; the last two are broken.
LINES = [
    "STARTSESS||shop||s1||20240305005950||20240305095950||u1||kr||KO||m1||4.1||720x1280||1.0",
    "PAGEVIEW||shop||s1||20240305010000||20240305100000||u1||kr||KO||m1||4.1||720x1280||1.0",
    "EVENT||shop||cart||s1||20240305010010||20240305100010||u1||kr||KO||m1||4.1||720x1280||1.0",
    "ENDSESS||shop||s1||20240305010020||20240305100020||u1||kr||KO||m1||4.1||720x1280||1.0",
    "ENDSESS||shop||s1||20240305010050||20240305100050||u1||kr||KO||m1||4.1||720x1280||1.0",
    "STARTSESS||shop||s2||20240305050000||20240305140000||u1||kr||KO||m2||4.1||720x1280||1.0",
    "EVENT||shop||cart||s3||20240305060000||20240305010000||u2||NULL||en||m1||4.1||720x1280||1.0",
    "PAGEVIEW||bad-key||s4||20240305060000||20240305010000||u3||us||en||m1||4.1||720x1280||1.0",
    "PAGEVIEW||shop||s5",
]


@pytest.fixture(scope="module")
def parsed(spark):
    return ingest.parse_log_lines(raw_lines(spark, {day_file("2024-03-05"): LINES})).cache()


@pytest.fixture(scope="module")
def events(parsed):
    return ingest.clean_event_rows(ingest.valid_events(parsed)).cache()


D = dt.date(2024, 3, 5)


def test_log_quality(parsed):
    got = rows(ingest.log_quality(parsed), "level", "error", "lines")
    assert got == {("CLEAN", None, 6), ("WELLFORMED", None, 1),
                   ("MALFORMED", "ERRORAPPKEY", 1), ("WASTE", "ERRORFIELDCOUNT", 1)}


def test_log_count_and_clean_rows(parsed, events):
    assert rows(ingest.log_count(parsed), "log_date", "appkey", "logs") == {(D, "shop", 7)}
    assert events.count() == 6
    ends = events.filter("cmd = 'ENDSESS'").collect()
    assert [e.utc_ts for e in ends] == [dt.datetime(2024, 3, 5, 1, 0, 50)]


def test_app_reports(spark, events):
    assert rows(U.user_sessions(events), "appkey", "users", "sessions") == {("shop", 2, 3)}
    assert rows(U.page_views(events), "appkey", "page_views") == {("shop", 3)}
    assert rows(U.frequency(events), "sessions", "users") == {(1, 1), (2, 1)}
    assert rows(U.hour_sessions(events), "hour", "sessions") == {(1, 1), (9, 1), (14, 1)}
    assert rows(U.session_length(events), "seconds", "sessions") == {(60, 1)}
    new = U.new_users(merge_registry(None, events))
    assert rows(new, "appkey", "new_users") == {("shop", 2)}


def test_distributions(events):
    assert rows(U.user_sessions(events, by=["device"]), "device", "users", "sessions") == {
        ("M1", 2, 2), ("M2", 1, 1)}
    assert rows(U.user_sessions(events, by=["country"]), "country", "users", "sessions") == {
        ("KR", 1, 2), ("UNKNOWN", 1, 1)}


def test_component_reports(events):
    assert rows(C.component_user_sessions(events), "componentkey", "users", "sessions") == {
        ("cart", 2, 2)}
    comp_new = C.component_new_users(merge_registry(None, events, component=True))
    assert rows(comp_new, "componentkey", "new_users") == {("cart", 2)}
    assert rows(C.component_frequency(events), "componentkey", "sessions", "users") == {("cart", 1, 2)}
    assert rows(C.component_hour_sessions(events), "componentkey", "hour", "sessions") == {
        ("cart", 1, 1), ("cart", 10, 1)}
