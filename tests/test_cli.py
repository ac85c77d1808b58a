"""The command-line runner finds every job and writes a report by period."""

from __future__ import annotations

from sdkpulse import cli


def test_runs_a_job_and_writes_it(spark, sf0001, scratch):
    out = f"{scratch}/weekly"
    cli.main(["user_sessions", sf0001, "--grain", "week", "--out", out])
    written = spark.read.parquet(out)
    assert written.count() > 0 and "users" in written.columns
