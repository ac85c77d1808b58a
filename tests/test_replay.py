"""Day-by-day registry replay: resumes from the last published day and matches a fresh run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sdkpulse.jobs.common import clean_archive, stored_registry
from sdkpulse.operators.registry import expire_registry, merge_registry
from sdkpulse.plans.replay import SPANS, read_replayed, replay_registry, replayed_days


def test_replay_resumes_where_it_stopped(spark, sf0001, scratch):
    events = clean_archive(spark, sf0001)
    stored = stored_registry(spark, sf0001)
    first = dt.date(2024, 1, 1)

    def run(root, days):
        return replay_registry(spark, stored, events, first, first + dt.timedelta(days=days - 1), root)

    run(f"{scratch}/resumed", 5)
    assert replayed_days(spark, f"{scratch}/resumed")[-1] == dt.date(2024, 1, 5)
    resumed = run(f"{scratch}/resumed", 10)
    fresh = run(f"{scratch}/fresh", 10)
    assert len(replayed_days(spark, f"{scratch}/resumed")) == 10
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, fresh.collect()))


def test_every_day_can_be_read_though_unchanged_rows_are_stored_once(spark, sf0001, scratch):
    events, state = clean_archive(spark, sf0001), stored_registry(spark, sf0001, component=True)
    days = [dt.date(2024, 1, d) for d in range(1, 8)]
    last = replay_registry(spark, state, events, days[0], days[-1], scratch, 30, component=True)
    for day in days:
        merged = merge_registry(expire_registry(state, day, 30), events.where(F.col("log_date") == F.lit(day)), component=True)
        rows = merged.collect()
        state = spark.createDataFrame(rows, merged.schema)
        assert sorted(map(str, read_replayed(spark, scratch, day, component=True).collect())) == sorted(map(str, rows))
    assert spark.read.parquet(f"{scratch}/{SPANS}/*").count() < 2 * last.count()
