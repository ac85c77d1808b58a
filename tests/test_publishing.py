"""Publishing every period, starting from text files, and files that arrive late."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sdkpulse.jobs.common import later_lines
from sdkpulse.operators.forecast import return_scores
from sdkpulse.operators.ingest import ingest_log_lines
from sdkpulse.sources import tables
from sdkpulse.sources.reports import write_report_text


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def text_files(spark, sf0001, tmp_path_factory) -> str:
    """The collector files of the table ``log_files`` as real text files."""
    root = tmp_path_factory.mktemp("collectors")
    for row in tables.log_files(spark, sf0001).collect():
        path = root / row["path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(row["content"].encode())
    return str(root)


def test_text_files_give_the_lines_of_the_table(spark, sf0001, text_files):
    plain = lambda df: _rows(df.select(F.element_at(F.split("path", "/"), -1).alias("name"), "line_no", "log_date", "value"))
    assert plain(later_lines(spark, sf0001, text_files)) == plain(later_lines(spark, sf0001))


def test_a_report_without_lines_empties_its_text(spark, scratch):
    lines = spark.createDataFrame([("daily/2024/01/01/perform/newuser", "a\t1"), ("daily/2024/01/02/perform/newuser", "a\t2")], "path string, value string")
    paths = [r["path"] for r in lines.collect()]
    write_report_text(spark, lines, scratch, paths)
    assert write_report_text(spark, lines.limit(0), scratch, paths[:1]) == paths[:1]
    assert [Path(scratch, p).read_text() for p in paths] == ["", "a\t2\n"]


def test_scores_follow_who_came_back(spark):
    # Made-up users: half of them come every week, the others came once.
    as_of = dt.date(2024, 3, 31)
    visits = [(f"u{i}", as_of - dt.timedelta(days=d)) for i in range(100) for d in (range(i % 7, 90, 7) if i % 2 else [80])]
    events = spark.createDataFrame([("a", t, d, f"{t}{d}") for t, d in visits], "appkey string, token string, log_date date, session string")
    registry = spark.createDataFrame([("a", f"u{i}", dt.date(2024, 1, 1)) for i in range(110)], "appkey string, token string, first_date date")
    score = {r["token"]: r["score"] for r in return_scores(registry, events, as_of).collect()}
    assert len(score) == 110 and all(0 <= s <= 1 for s in score.values())
    assert min(score[f"u{i}"] for i in range(1, 100, 2)) > max(score[f"u{i}"] for i in [*range(0, 100, 2), *range(100, 110)])
    later = events.unionByName(events.limit(1).withColumn("log_date", F.lit(as_of + dt.timedelta(days=3))))
    assert {r["token"]: r["score"] for r in return_scores(registry, later, as_of).collect()} == score
    assert [r["score"] for r in return_scores(registry, events.limit(0), as_of).limit(1).collect()] == [0.0]
