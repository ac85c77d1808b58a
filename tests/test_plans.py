"""Plan shape: partition pruning, pushed filters, no Python in the hot path, no single-task steps."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from tests.test_oracle import CASES


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(CASES))
def test_no_python_and_no_single_partition(spark, sf0001, name):
    plan = _plan(CASES[name][0](spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "SinglePartition"):
        assert bad not in plan, f"{name} plans {bad}"


def test_events_only_report_prunes_session_end_branch(spark, sf0001):
    from sdkpulse.jobs import reports

    plan = _plan(reports.component_user_sessions(spark, sf0001))
    assert "ENDSESS" not in plan and "EVENT" in plan


def test_distinct_counts_spread_a_hot_user_before_counting(spark, sf0001):
    from sdkpulse.jobs import reports

    plan = _plan(reports.user_sessions(spark, sf0001, "week"))
    # Pairs are hashed on every key column, so one user's sessions spread over all tasks...
    keys = [m.group(1) for m in re.finditer(r"hashpartitioning\(([^)]*)\)", plan)]
    assert any(all(f"{c}#" in k for c in ("period_start", "appkey", "token", "session")) for k in keys)
    # ...and each later step aggregates map-side before its shuffle.
    assert plan.count("partial_count") >= 2


def test_registry_merge_takes_a_partial_arg_min_before_shuffling(spark, sf0001):
    from sdkpulse.jobs.common import merged_registry

    plan = _plan(merged_registry(spark, sf0001))
    partial = plan.index("partial_min(struct")
    exchange = plan.index("Exchange hashpartitioning(appkey")
    # The tree prints top-down: the partial aggregate sits below (after) the exchange.
    assert exchange < partial


def test_breakdown_moves_only_counts_after_spreading_over_the_choices(spark, sf0001):
    from sdkpulse.jobs import reports

    above = re.split("Generate|Expand", _plan(reports.usage_breakdown(spark, sf0001)), maxsplit=1)[0]
    assert above.count("Exchange") == 1


def test_reports_of_dealt_activity_move_only_counts(spark):
    from sdkpulse import schema as S
    from sdkpulse.operators.sessions import session_rows
    from sdkpulse.plans.publish import activity_reports, dealt_activity, keep_rows, period_reports

    def event(i: int) -> tuple:
        """Events made up for the test: users, apps and session ids repeat within days and over them."""
        row = {
            "log_date": dt.date(2024, 1, 30) + dt.timedelta(days=i % 5), "appkey": f"app{i % 3}", "token": f"u{i % 7}", "session": f"s{i % 11}",
            "cmd": (S.EVENT, S.PAGEVIEW, S.STARTSESS)[i % 13 % 3], "componentkey": f"c{i % 2}" if i % 13 % 3 == 0 else None,
            "utc_ts": dt.datetime(2024, 1, 30, i % 24, i % 60), "local_ts": dt.datetime(2024, 1, 30, (i * 5) % 24, i % 60),
        }
        return tuple(row.get(f.name, f"{f.name}{i % 4}") for f in S.EVENTS_SCHEMA)

    events = spark.createDataFrame([event(i) for i in range(600)], S.EVENTS_SCHEMA)
    app_registry, component_registry = (spark.createDataFrame([], S.registry_schema(component)) for component in (False, True))
    [dealt] = keep_rows(spark, events.repartition("appkey", "token"))
    [sessions] = keep_rows(spark, session_rows(dealt))
    activity = dealt_activity(spark, sessions, dealt)
    try:
        for grain in S.GRAINS:
            plain = period_reports(session_rows(events), events, app_registry, component_registry, grain)
            for name, report in activity_reports(activity, app_registry, component_registry, grain).items():
                assert sorted(map(str, report.collect())) == sorted(map(str, plain[name].collect())), (grain, name)
                own_plan = _plan(report).split("InMemoryRelation")[0]
                assert not re.search(r"Exchange hashpartitioning\([^)]*(token|session)#", own_plan), (grain, name)
    finally:
        for rows in {dealt, sessions, *activity}:
            rows.unpersist()
