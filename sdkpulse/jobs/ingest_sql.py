"""DuckDB restatements of the ingest jobs; see :mod:`sdkpulse.jobs.sql_common`."""

from sdkpulse.jobs.sql_common import CLEAN_ARCHIVE, GRADED_LINES, INGESTED_LINES

RAW_LOG_SCAN = GRADED_LINES + "\nSELECT path, line_no, log_date, value FROM lines"

GRADE_LOG_LINES = GRADED_LINES + "\nSELECT path, line_no, log_date, level, error FROM graded"

LOG_QUALITY = GRADED_LINES + """
SELECT log_date, level, error, count(*) AS lines FROM graded GROUP BY ALL"""

LOG_QUALITY_BY_APP = GRADED_LINES + """,
by_app AS (
  SELECT log_date, CASE WHEN len(string_split(value, '||')) >= 2
                        THEN string_split(value, '||')[2] END AS appkey, level
  FROM graded
)
SELECT log_date, appkey, level, count(*) AS lines,
  count(*) / sum(count(*)) OVER (PARTITION BY log_date, appkey) AS bad_share
FROM by_app GROUP BY log_date, appkey, level"""

QUARANTINE_LINES = GRADED_LINES + """
SELECT path, line_no, log_date, value, level, error FROM graded
WHERE level IN ('MALFORMED', 'WASTE')"""

LOG_COUNT = GRADED_LINES + """
SELECT log_date, appkey, count(*) AS logs FROM valid_rows GROUP BY ALL"""

LATE_LOG_LINES = GRADED_LINES + """
SELECT log_date, appkey, CAST(log_date - CAST(utc_ts AS DATE) AS INTEGER) AS lag_days,
  count(*) AS lines, count(DISTINCT (token, session)) AS sessions
FROM valid_rows GROUP BY ALL"""

LOG_INGEST_DAILY = INGESTED_LINES + "\nSELECT * FROM ingested"

CLEAN_EVENTS = CLEAN_ARCHIVE + "\nSELECT * FROM clean"

CLEAN_LOG_EXPORT = CLEAN_ARCHIVE + """
SELECT log_date, concat_ws('||', cmd, appkey, CASE WHEN cmd = 'EVENT' THEN coalesce(componentkey, '') END,
  session, strftime(utc_ts, '%Y%m%d%H%M%S'), strftime(local_ts, '%Y%m%d%H%M%S'), token,
  country, language, device, osversion, resolution, appversion) AS value
FROM clean"""
