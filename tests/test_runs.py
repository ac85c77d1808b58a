"""Scanning collector files, checking a batch's outputs, catching up, and reports for a target."""

from __future__ import annotations

import datetime as dt

from sdkpulse.jobs import reports
from sdkpulse.sources.raw_logs import collector_file_lines


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_collector_files_by_name_and_line_end(spark):
    # Made-up files: every kind of line end, and names that are no finished collector file.
    name = "input/2024/04/c1.sdk_ios_log.2024-04-15.txt"
    files = {
        name: "a\r\nb\rc\n\n d \n",
        "input/2024/04/.sdk_ios_log.2024-04-15.txt": "x",
        "input/2024/04/_c.sdk_ios_log.2024-04-15.txt": "x",
        "input/2024/05/c1.sdk_ios_log.2024-04-15.txt": "x",
        "input/2024/04/c1.sdk_ios_log.2024-04-31.txt": "x",
        "input/2024/04/c1.sdk_ios_log.2024-04-15.txt.tmp": "x",
        "input/2024/04/c1.sdk_ios_log.2024-04-16.txt": "",
        "input/2024/04/c1.sdk__log.2024-04-17.txt": "\n",
    }
    got = collector_file_lines(spark.createDataFrame(list(files.items()), "path string, content string"))
    day = dt.date(2024, 4, 15)
    want = [(name, i + 1, day, v) for i, v in enumerate(["a", "b", "c", "", " d "])]
    assert _rows(got) == sorted([*want, ("input/2024/04/c1.sdk__log.2024-04-17.txt", 1, dt.date(2024, 4, 17), "")])
