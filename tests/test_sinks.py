"""Sources and sinks: raw text scans, partition-replacing writes, registry round trips."""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from sdkpulse.jobs.common import merged_registry
from sdkpulse.operators.registry import import_registry, registry_fields_from_lines, registry_lines
from sdkpulse.sources import storage
from sdkpulse.sources.raw_logs import read_raw_logs
from sdkpulse.sources.registry_store import publish_registry, read_registry, read_registry_tsv
from sdkpulse.sources.reports import write_period, write_report, write_report_text
from tests.helpers import rows


def _write(path: str, lines: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write("\n".join(lines) + "\n")


def test_raw_scan_keeps_lines_and_numbers_them_per_file(spark, scratch):
    # Made-up collector files: odd lines (empty, blanks, carriage return) on purpose.
    a = [f"PAGEVIEW||app||s{i}||x" if i % 7 else "" for i in range(1, 400)] + ["  ", "end\r"]
    b = ["ENDSESS||app||s||20240301000000", "x"]
    _write(f"{scratch}/input/2024/03/c1.sdk_android_log.2024-03-01.txt", a)
    _write(f"{scratch}/input/2024/03/c2.sdk_ios_log.2024-03-02.txt", b)
    _write(f"{scratch}/input/2024/03/notes.txt", ["not a log"])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = read_raw_logs(spark, f"{scratch}/input")
        found = {(r.path.rsplit("/", 1)[-1], r.line_no, r.value, r.log_date) for r in got.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = {("c1.sdk_android_log.2024-03-01.txt", i + 1, v, dt.date(2024, 3, 1)) for i, v in enumerate(a)}
    want |= {("c2.sdk_ios_log.2024-03-02.txt", i + 1, v, dt.date(2024, 3, 2)) for i, v in enumerate(b)}
    assert found == want


def test_report_write_replaces_only_its_periods(spark, scratch):
    path = f"{scratch}/report"
    a = spark.createDataFrame([(dt.date(2024, 1, 1), "x", 1), (dt.date(2024, 1, 2), "x", 2)],
                              "period_start date, appkey string, users long")
    write_report(a, path)
    write_report(spark.createDataFrame([(dt.date(2024, 1, 2), "y", 5)], a.schema), path)
    assert rows(spark.read.parquet(path), "period_start", "appkey", "users") == {
        (dt.date(2024, 1, 1), "x", 1), (dt.date(2024, 1, 2), "y", 5)}
    write_report(a, f"{scratch}/tsv", fmt="tsv")
    text = spark.read.text(f"{scratch}/tsv/period_start=2024-01-01").collect()
    assert [r.value for r in text] == ["x\t1"]


def test_report_text_goes_under_period_folders(spark, scratch):
    lines = spark.createDataFrame([("daily/2024/01/01", "a\t00\t1"), ("daily/2024/01/02", "a\t05\t2")],
                                  "folder string, value string")
    assert write_report_text(spark, lines, f"{scratch}/text") == ["daily/2024/01/01", "daily/2024/01/02"]
    assert [r.value for r in spark.read.text(f"{scratch}/text/daily/2024/01/02").collect()] == ["a\t05\t2"]


def _untrimmed_dims_equal(df):
    cond = F.lit(True)
    for d in ("country", "language", "device", "osversion", "resolution", "appversion"):
        cond = cond & (F.col(d) == F.regexp_replace(d, r"\A[\x00-\x20]+|[\x00-\x20]+\z", ""))
    return df.filter(cond)


def test_files_move_to_new_places_faster_than_they_replace_others(spark, scratch):
    def put(wave: str, files: int = 200) -> float:
        spark.range(files).select(F.col("id").cast("string").alias("value"), F.col("id").alias("n")).repartition(4).write.partitionBy("n").text(f"{scratch}/{wave}")
        moves = {file: f"{scratch}/landing/{name}.txt" for name, file in storage.written_files(spark, f"{scratch}/{wave}").items()}
        start = time.perf_counter()
        storage.put_files(spark, moves)
        return time.perf_counter() - start

    put("warm-up", 20)
    new, replaced = put("new"), put("again")
    assert spark.read.text(f"{scratch}/landing").distinct().count() == 200
    assert new < 0.6 * replaced


def test_registry_export_imports_back(spark, sf0001, scratch):
    # Import trims stored fields, so only values without surrounding blanks come back unchanged.
    reg = _untrimmed_dims_equal(merged_registry(spark, sf0001))
    lines = registry_lines(reg)
    lines.write.mode("overwrite").text(f"{scratch}/tsv")
    back, rejected = read_registry_tsv(spark, f"{scratch}/tsv")
    passing = reg.filter(F.col("token").rlike(r"\A[a-zA-Z0-9_-]*\z") & F.col("resolution").rlike(r"\A[a-zA-Z0-9]*\z"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, passing.collect()))
    assert back.count() + rejected.count() == reg.count()


def test_component_registry_export_round_trip(spark, sf0001):
    reg = _untrimmed_dims_equal(merged_registry(spark, sf0001, component=True))
    back, _ = import_registry(registry_fields_from_lines(registry_lines(reg, True), True), True)
    assert back.count() > 0
    assert back.subtract(reg).count() == 0


def test_missing_registry_reads_as_empty(spark, scratch):
    accepted, rejected = read_registry_tsv(spark, f"{scratch}/nothing-here")
    assert accepted.count() == 0 and rejected.count() == 0
    assert read_registry(spark, f"{scratch}/no-versions") is None


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_registry_versions(spark, sf0001, scratch):
    reg = merged_registry(spark, sf0001)
    root = f"{scratch}/registry"
    publish_registry(spark, reg.limit(5), root, "2024-03-30")
    publish_registry(spark, reg.limit(7), root, "2024-03-31")
    # A repeated merge takes the place of the earlier one.
    publish_registry(spark, reg, root, "2024-03-31")
    # A version without its marker is incomplete and never read.
    name = next(t.name for t in spark.catalog.listTables() if spark.table(t.name).inputFiles() and root in spark.table(t.name).inputFiles()[0])
    spark.table(name).withColumn("as_of", F.lit(dt.date(2024, 4, 1))).write.insertInto(name)
    assert sorted(map(tuple, read_registry(spark, root).collect())) == sorted(map(tuple, reg.collect()))
    assert read_registry(spark, root, "2024-03-30").count() == 5
    # Another session finds the versions by the files alone.
    other = spark.newSession()
    spark.sql(f"DROP TABLE {name}")
    assert read_registry(other, root, "2024-03-31").count() == reg.count()
    publish_registry(spark, reg.limit(0), root, "2024-04-02")
    assert read_registry(spark, root).count() == 0


def test_a_period_reads_only_its_part_of_the_registry(spark, sf0001, scratch):
    reg = merged_registry(spark, sf0001)
    publish_registry(spark, reg, f"{scratch}/registry", "2024-03-31")
    start, end = dt.date(2023, 11, 1), dt.date(2024, 2, 1)
    period = read_registry(spark, f"{scratch}/registry", since=start, until=end)
    want = reg.filter((F.col("first_date") >= F.lit(start)) & (F.col("first_date") < F.lit(end)))
    assert sorted(map(tuple, period.collect())) == sorted(map(tuple, want.collect()))
    plan = _plan(period)
    assert "first_year" in plan.split("PartitionFilters:")[1].split("PushedFilters:")[0]
    assert "GreaterThanOrEqual(first_date,2023-11-01)" in plan


def test_daily_merge_shuffles_only_the_day(spark, scratch):
    texts = ("country", "language", "device", "osversion", "resolution", "appversion")
    event = lambda i, day, key="k": {  # made-up events
        "cmd": "EVENT", "appkey": f"a{i % 3}", "componentkey": key, "session": "s", "token": f"t{i}",
        "utc_ts": dt.datetime(2024, 1, day, 1), "local_ts": dt.datetime(2024, 1, day, 1), "log_date": dt.date(2024, 1, day)} | dict.fromkeys(texts, "x")
    import sdkpulse.schema as S
    from sdkpulse.operators.registry import merge_into_stored, merge_registry

    frame = lambda rows: spark.createDataFrame(rows, S.EVENTS_SCHEMA)
    old = frame([event(i, 5) for i in range(40)] + [event(99, 5, None)])
    # Seen again, seen for the first time, and late lines of an earlier time; some lack their component.
    new = frame([event(i, 3 if i < 25 else 9, key) for i in range(20, 60) for key in ("k", None)] + [event(99, 4, None)])
    for component in (False, True):
        root = f"{scratch}/{component}"
        stored = publish_registry(spark, merge_registry(None, old, component), root, "2024-01-05", component)
        merged = merge_into_stored(stored, new, component)
        want = merge_registry(stored, new, component)
        assert sorted(map(str, merged.collect())) == sorted(map(str, want.collect()))
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            side = merge_into_stored(stored, new, component)._jdf.queryExecution().executedPlan().toString().split("FullOuter")[1]
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        left = side[: side.index("FileScan parquet")]
        assert "Exchange" not in left and "Bucketed: true" in side


def test_a_day_is_written_to_the_registry_without_shuffling_it(spark, scratch):
    import sdkpulse.schema as S
    from sdkpulse.operators.registry import merge_registry, update_stored

    def seen(numbers, day, component="k"):
        # Made-up events, some of them without a component or a user.
        return [dict.fromkeys(S.EVENT_COLUMNS, "x") | {
            "cmd": "EVENT", "appkey": f"a{i % 3}", "componentkey": component, "token": f"t{i}" if i % 10 else None,
            "utc_ts": dt.datetime(2024, 1, day, 1), "local_ts": dt.datetime(2024, 1, day, 1), "log_date": dt.date(2024, 1, day)} for i in numbers]

    old = spark.createDataFrame(seen(range(40), 5) + seen(range(5), 5, None), S.EVENTS_SCHEMA)
    new = spark.createDataFrame(seen(range(20, 30), 3) + seen(range(30, 60), 9) + seen(range(9), 4, None), S.EVENTS_SCHEMA)
    spark.conf.set("spark.sql.shuffle.partitions", "11")  # not the number of buckets
    try:
        for component in (False, True):
            root = f"{scratch}/{component}"
            stored = publish_registry(spark, merge_registry(None, old, component), root, "2024-01-05", component)
            parts = update_stored(stored, new, 8, component)
            for part in parts:
                plan = part.repartition(8, *S.registry_keys(component))._jdf.queryExecution().executedPlan().toString()
                assert "Bucketed: true" in plan and "Bucketed: false" not in plan
            assert "Exchange" not in plan_above_join(parts[0].repartition(8, *S.registry_keys(component)))
            merged = publish_registry(spark, parts, root, "2024-01-09", component)
            want = merge_registry(stored, new, component)
            assert sorted(map(str, merged.collect())) == sorted(map(str, want.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def plan_above_join(df):
    return df._jdf.queryExecution().executedPlan().toString().split("SortMergeJoin")[0]


def test_registry_tsv_writer(spark, sf0001, scratch):
    from sdkpulse.sources.registry_store import write_registry_tsv

    reg = merged_registry(spark, sf0001)
    write_registry_tsv(registry_lines(reg), f"{scratch}/tsv")
    accepted, rejected = read_registry_tsv(spark, f"{scratch}/tsv")
    assert accepted.count() + rejected.count() == reg.count()


def test_period_without_rows_replaces_the_old_ones(spark, scratch):
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    rows = spark.createDataFrame([(first, "x", 1), (second, "y", 2)], "period_start date, appkey string, users int")
    path = f"{scratch}/emptied"
    for day in (first, second):
        write_period(rows, path, "period_start", day)
    write_period(rows.where("false"), path, "period_start", first)
    assert [tuple(r) for r in spark.read.parquet(path).select("period_start", "appkey", "users").collect()] == [(second, "y", 2)]


def test_missing_registry_is_empty(spark, scratch):
    from sdkpulse.jobs import registry

    assert registry.registry_import(spark, scratch).count() == 0
    assert registry.component_registry_import(spark, scratch).count() == 0
