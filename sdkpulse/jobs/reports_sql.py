"""DuckDB restatements of the report jobs, at the day grain.

``sdkpulse.jobs.sql_common.at_grain`` gives the week and month forms.  New-user
reports use the registry merged as of the archive's last log date.
"""

from itertools import combinations

from sdkpulse.jobs.registry_sql import ARCHIVE_END, ARCHIVE_START
from sdkpulse.jobs.sql_common import CLEAN_ARCHIVE, EVENT_COLS, INGESTED_LINES, clean_ctes, merged_registry_cte
from sdkpulse.schema import DIMENSIONS

_P = "/*period*/log_date AS period_start"

PERIOD_SELECT = CLEAN_ARCHIVE + f"""
SELECT *, {_P} FROM clean
WHERE log_date >= {ARCHIVE_END} AND log_date < {ARCHIVE_END} + 1"""

APP_KEYS = f"SELECT DISTINCT {_P}, appkey FROM app_events"

COMPONENT_KEYS = f"SELECT DISTINCT {_P}, appkey, componentkey FROM app_events WHERE cmd = 'EVENT'"


def _users_sessions(by: str = "", events_only: bool = False) -> str:
    where = "WHERE cmd = 'EVENT'" if events_only else ""
    return CLEAN_ARCHIVE + f"""
SELECT {_P}, appkey{by}, count(DISTINCT token) AS users,
  count(DISTINCT (token, session)) AS sessions
FROM clean {where} GROUP BY ALL"""


USER_SESSIONS = _users_sessions()

SESSIONS_PER_USER = CLEAN_ARCHIVE + f"""
SELECT {_P}, appkey, token, count(DISTINCT session) AS sessions FROM clean GROUP BY ALL"""

FREQUENCY = CLEAN_ARCHIVE + f""",
per_user AS (SELECT {_P}, appkey, token, count(DISTINCT session) AS sessions FROM clean GROUP BY ALL)
SELECT period_start, appkey, sessions, count(*) AS users FROM per_user GROUP BY ALL"""

HOUR_SESSIONS = CLEAN_ARCHIVE + f""",
firsts AS (SELECT {_P}, appkey, session, min(local_ts) AS t FROM clean GROUP BY ALL)
SELECT period_start, appkey, CAST(hour(t) AS INTEGER) AS hour, count(*) AS sessions
FROM firsts GROUP BY ALL"""

SESSION_DURATIONS = CLEAN_ARCHIVE + f""",
spans AS (
  SELECT {_P}, appkey, session, date_diff('second', min(utc_ts), max(utc_ts)) AS seconds
  FROM clean GROUP BY ALL
)
SELECT period_start, appkey, session, seconds FROM spans WHERE seconds > 0"""

SESSION_LENGTH = SESSION_DURATIONS.replace(
    "SELECT period_start, appkey, session, seconds FROM spans WHERE seconds > 0",
    "SELECT period_start, appkey, seconds, count(*) AS sessions FROM spans WHERE seconds > 0 GROUP BY ALL",
)

SESSION_TIME_SUMMARY = SESSION_DURATIONS.replace(
    "SELECT period_start, appkey, session, seconds FROM spans WHERE seconds > 0",
    """SELECT period_start, appkey, count(*) AS sessions, sum(seconds) AS total_seconds,
  avg(seconds) AS avg_seconds, max(seconds) AS max_seconds
FROM spans WHERE seconds > 0 GROUP BY ALL""",
)

PAGE_VIEWS = CLEAN_ARCHIVE + f"""
SELECT {_P}, appkey, count(*) AS page_views FROM clean
WHERE cmd IN ('PAGEVIEW', 'STARTSESS') GROUP BY ALL"""

_MERGED = CLEAN_ARCHIVE + ",\n" + merged_registry_cte(False, "merged", "clean", ARCHIVE_END)
_MERGED_COMPONENTS = CLEAN_ARCHIVE + ",\n" + merged_registry_cte(True, "merged", "clean", ARCHIVE_END)

NEW_USERS = _MERGED + """
SELECT /*period*/first_date AS period_start, appkey, count(*) AS new_users FROM merged GROUP BY ALL"""

COUNTRY_NEW_USERS = _MERGED + """
SELECT /*period*/first_date AS period_start, appkey, country, count(*) AS new_users
FROM merged GROUP BY ALL"""

COMPONENT_NEW_USERS = _MERGED_COMPONENTS + """
SELECT /*period*/first_date AS period_start, appkey, componentkey, count(*) AS new_users
FROM merged GROUP BY ALL"""

DEVICE_DISTRIBUTION = _users_sessions(", device")
COUNTRY_DISTRIBUTION = _users_sessions(", country")
LANGUAGE_DISTRIBUTION = _users_sessions(", language")
OSVERSION_DISTRIBUTION = _users_sessions(", osversion")
RESOLUTION_DISTRIBUTION = _users_sessions(", resolution")
APPVERSION_DISTRIBUTION = _users_sessions(", appversion")

COUNTRY_HOUR_SESSIONS = CLEAN_ARCHIVE + f""",
firsts AS (SELECT {_P}, appkey, country, session, min(local_ts) AS t FROM clean GROUP BY ALL)
SELECT period_start, appkey, country, CAST(hour(t) AS INTEGER) AS hour, count(*) AS sessions
FROM firsts GROUP BY ALL"""

COUNTRY_SESSION_DURATIONS = CLEAN_ARCHIVE + f""",
spans AS (
  SELECT {_P}, appkey, country, session, date_diff('second', min(utc_ts), max(utc_ts)) AS seconds
  FROM clean GROUP BY ALL
)
SELECT period_start, appkey, country, session, seconds FROM spans WHERE seconds > 0"""

COUNTRY_SESSION_LENGTH = COUNTRY_SESSION_DURATIONS.replace(
    "SELECT period_start, appkey, country, session, seconds FROM spans WHERE seconds > 0",
    """SELECT period_start, appkey, country, seconds, count(*) AS sessions
FROM spans WHERE seconds > 0 GROUP BY ALL""",
)

COUNTRY_PAGE_VIEWS = CLEAN_ARCHIVE + f"""
SELECT {_P}, appkey, country, count(*) AS page_views FROM clean
WHERE cmd IN ('PAGEVIEW', 'STARTSESS') GROUP BY ALL"""

COMPONENT_USER_SESSIONS = _users_sessions(", componentkey", events_only=True)

COMPONENT_SESSIONS_PER_USER = CLEAN_ARCHIVE + f"""
SELECT {_P}, appkey, componentkey, token, count(DISTINCT session) AS sessions
FROM clean WHERE cmd = 'EVENT' GROUP BY ALL"""

COMPONENT_FREQUENCY = CLEAN_ARCHIVE + f""",
per_user AS (
  SELECT {_P}, appkey, componentkey, token, count(DISTINCT session) AS sessions
  FROM clean WHERE cmd = 'EVENT' GROUP BY ALL
)
SELECT period_start, appkey, componentkey, sessions, count(*) AS users FROM per_user GROUP BY ALL"""

COMPONENT_HOUR_SESSIONS = CLEAN_ARCHIVE + f""",
firsts AS (
  SELECT {_P}, appkey, componentkey, session, min(local_ts) AS t
  FROM clean WHERE cmd = 'EVENT' GROUP BY ALL
)
SELECT period_start, appkey, componentkey, CAST(hour(t) AS INTEGER) AS hour, count(*) AS sessions
FROM firsts GROUP BY ALL"""

COMPONENT_DEVICE_DISTRIBUTION = _users_sessions(", componentkey, device", True)
COMPONENT_COUNTRY_DISTRIBUTION = _users_sessions(", componentkey, country", True)
COMPONENT_LANGUAGE_DISTRIBUTION = _users_sessions(", componentkey, language", True)
COMPONENT_OSVERSION_DISTRIBUTION = _users_sessions(", componentkey, osversion", True)
COMPONENT_RESOLUTION_DISTRIBUTION = _users_sessions(", componentkey, resolution", True)
COMPONENT_APPVERSION_DISTRIBUTION = _users_sessions(", componentkey, appversion", True)

USAGE_BACKFILL = CLEAN_ARCHIVE + """
SELECT 'day' AS grain, log_date AS period_start, appkey, count(DISTINCT token) AS users,
  count(DISTINCT (token, session)) AS sessions FROM clean GROUP BY ALL
UNION ALL
SELECT 'week', CAST(date_trunc('week', log_date) AS DATE), appkey, count(DISTINCT token),
  count(DISTINCT (token, session)) FROM clean GROUP BY ALL
UNION ALL
SELECT 'month', CAST(date_trunc('month', log_date) AS DATE), appkey, count(DISTINCT token),
  count(DISTINCT (token, session)) FROM clean GROUP BY ALL"""

REPORT_EXPORT = HOUR_SESSIONS.replace(
    """SELECT period_start, appkey, CAST(hour(t) AS INTEGER) AS hour, count(*) AS sessions
FROM firsts GROUP BY ALL""",
    """, hours AS (SELECT period_start, appkey, hour(t) AS hour, count(*) AS sessions
  FROM firsts GROUP BY ALL)
SELECT 'daily/' || strftime(period_start, '%Y/%m/%d') AS folder,
  appkey || chr(9) || lpad(CAST(hour AS VARCHAR), 2, '0') || chr(9) || CAST(sessions AS VARCHAR) AS value
FROM hours""",
).replace("FROM clean GROUP BY ALL)\n, hours", "FROM clean GROUP BY ALL),\nhours")

RETURNING_USERS = _MERGED + f""",
active AS (SELECT DISTINCT {_P}, appkey, token FROM clean)
SELECT a.period_start, a.appkey, count(*) AS users,
  count(*) FILTER (WHERE /*period*/m.first_date = a.period_start) AS new_users,
  count(*) FILTER (WHERE m.first_date < a.period_start) AS returning_users
FROM active a LEFT JOIN merged m USING (appkey, token) GROUP BY ALL"""

NEW_USER_RETENTION = _MERGED + f""",
cohorts AS (
  SELECT appkey, token, CAST(date_trunc('week', first_date) AS DATE) AS cohort_week
  FROM merged WHERE first_date >= {ARCHIVE_START}
),
sizes AS (SELECT appkey, cohort_week, count(*) AS cohort_users FROM cohorts GROUP BY ALL),
weeks AS (SELECT DISTINCT appkey, token, CAST(date_trunc('week', log_date) AS DATE) AS w FROM clean)
SELECT c.appkey, c.cohort_week, CAST((w.w - c.cohort_week) / 7 AS INTEGER) AS week_offset,
  any_value(s.cohort_users) AS cohort_users, count(*) AS active_users
FROM cohorts c JOIN weeks w USING (appkey, token) JOIN sizes s USING (appkey, cohort_week)
WHERE w.w >= c.cohort_week GROUP BY ALL"""

STICKINESS = CLEAN_ARCHIVE + """,
daily AS (SELECT log_date, appkey, count(DISTINCT token) AS dau FROM clean GROUP BY ALL),
monthly AS (
  SELECT CAST(date_trunc('month', log_date) AS DATE) AS period_start, appkey,
    count(DISTINCT token) AS monthly_users FROM clean GROUP BY ALL
)
SELECT CAST(date_trunc('month', d.log_date) AS DATE) AS period_start, d.appkey,
  count(*) AS active_days, avg(d.dau) AS avg_daily_users, any_value(m.monthly_users) AS monthly_users,
  avg(d.dau) / any_value(m.monthly_users) AS stickiness
FROM daily d JOIN monthly m ON m.appkey = d.appkey
  AND m.period_start = CAST(date_trunc('month', d.log_date) AS DATE)
GROUP BY ALL"""

ROLLING_ACTIVE_USERS = CLEAN_ARCHIVE + """,
days AS (SELECT DISTINCT log_date AS d FROM clean),
user_days AS (SELECT DISTINCT appkey, token, log_date FROM clean)
SELECT days.d AS log_date, u.appkey,
  count(DISTINCT u.token) FILTER (WHERE u.log_date = days.d) AS dau,
  count(DISTINCT u.token) FILTER (WHERE u.log_date > days.d - 7) AS wau7,
  count(DISTINCT u.token) AS mau28
FROM days JOIN user_days u ON u.log_date BETWEEN days.d - 27 AND days.d
GROUP BY ALL"""

TOP_COMPONENTS = CLEAN_ARCHIVE + f""",
comps AS (
  SELECT {_P}, appkey, componentkey, count(DISTINCT token) AS users,
    count(DISTINCT (token, session)) AS sessions
  FROM clean WHERE cmd = 'EVENT' GROUP BY ALL
),
apps AS (
  SELECT {_P}, appkey, count(DISTINCT (token, session)) AS app_sessions FROM clean GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY period_start, appkey
    ORDER BY sessions DESC, users DESC, componentkey NULLS LAST) AS rank FROM comps
)
SELECT r.period_start, r.appkey, CAST(r.rank AS INTEGER) AS rank, r.componentkey, r.sessions,
  r.users, r.sessions / a.app_sessions AS share
FROM ranked r JOIN apps a USING (period_start, appkey) WHERE r.rank <= 10"""

APP_OVERVIEW = _MERGED + f""",
usage AS (
  SELECT {_P}, appkey, count(DISTINCT token) AS users, count(DISTINCT (token, session)) AS sessions
  FROM clean GROUP BY ALL
),
news AS (SELECT /*period*/first_date AS period_start, appkey, count(*) AS new_users FROM merged GROUP BY ALL),
views AS (
  SELECT {_P}, appkey, count(*) AS page_views FROM clean
  WHERE cmd IN ('PAGEVIEW', 'STARTSESS') GROUP BY ALL
),
spans AS (
  SELECT {_P}, appkey, session, date_diff('second', min(utc_ts), max(utc_ts)) AS seconds
  FROM clean GROUP BY ALL
),
timed AS (
  SELECT period_start, appkey, count(*) AS timed_sessions, sum(seconds) AS total_seconds
  FROM spans WHERE seconds > 0 GROUP BY ALL
)
SELECT u.period_start, u.appkey, u.users, u.sessions, coalesce(n.new_users, 0) AS new_users,
  coalesce(v.page_views, 0) AS page_views, coalesce(t.timed_sessions, 0) AS timed_sessions,
  coalesce(t.total_seconds, 0) AS total_seconds
FROM usage u
LEFT JOIN news n USING (period_start, appkey)
LEFT JOIN views v USING (period_start, appkey)
LEFT JOIN timed t USING (period_start, appkey)"""

SESSION_DEPTH = CLEAN_ARCHIVE + f""",
per_session AS (
  SELECT {_P}, appkey, token, session,
    count(*) FILTER (WHERE cmd IN ('PAGEVIEW', 'STARTSESS')) AS page_views
  FROM clean GROUP BY ALL
)
SELECT period_start, appkey, page_views, count(*) AS sessions FROM per_session GROUP BY ALL"""

APPVERSION_ADOPTION = CLEAN_ARCHIVE + f""",
by_version AS (
  SELECT {_P}, appkey, appversion, count(DISTINCT token) AS users FROM clean GROUP BY ALL
),
totals AS (SELECT {_P}, appkey, count(DISTINCT token) AS app_users FROM clean GROUP BY ALL)
SELECT v.period_start, v.appkey, v.appversion, v.users, t.app_users, v.users / t.app_users AS share
FROM by_version v JOIN totals t USING (period_start, appkey)"""

COMPONENT_FLOW = CLEAN_ARCHIVE + """,
touches AS (
  SELECT DISTINCT /*period*/log_date AS period_start, appkey, token, session, utc_ts, componentkey FROM clean WHERE cmd = 'EVENT'
), steps AS (
  SELECT *, lead(componentkey) OVER w AS to_component, lead(utc_ts) OVER w AS following
  FROM touches WINDOW w AS (PARTITION BY period_start, appkey, token, session ORDER BY utc_ts, componentkey NULLS LAST)
), counted AS (
  SELECT period_start, appkey, componentkey AS from_component, to_component, count(*) AS steps,
    count(DISTINCT (token, session)) AS sessions
  FROM steps WHERE following IS NOT NULL GROUP BY ALL
)
SELECT *, steps / sum(steps) OVER (PARTITION BY period_start, appkey, from_component) AS share FROM counted"""

# Clean events of the archive and of the raw lines together.
_ALL_EVENTS = INGESTED_LINES + ",\n" + clean_ctes("app_events") + f""",
everything AS (SELECT {EVENT_COLS} FROM clean UNION ALL SELECT {EVENT_COLS} FROM ingested)"""

SESSION_TABLE = _ALL_EVENTS + """
SELECT log_date, appkey, token, session, min(utc_ts) AS first_utc, max(utc_ts) AS last_utc, min(local_ts) AS first_local,
  count(*) FILTER (cmd IN ('PAGEVIEW', 'STARTSESS')) AS page_views, count(*) FILTER (cmd = 'EVENT') AS component_touches,
  count(*) AS events
FROM everything GROUP BY ALL"""

RANGE_USERS = _ALL_EVENTS + """,
active AS (SELECT DISTINCT CAST(date_trunc('week', log_date) AS DATE) AS week, appkey, token, session FROM everything),
weeks AS (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) AS week FROM active)
SELECT a.week AS from_week, b.week AS to_week, appkey, count(DISTINCT token) AS users, count(DISTINCT (token, session)) AS sessions
FROM weeks a JOIN weeks b ON a.week <= b.week JOIN active e ON e.week BETWEEN a.week AND b.week
GROUP BY ALL"""

_CHOICES = ", ".join(
    "(" + ", ".join(["period_start", "appkey", *chosen]) + ")" for n in range(3) for chosen in combinations(DIMENSIONS, n))

USAGE_BREAKDOWN = CLEAN_ARCHIVE + f""",
dated AS (SELECT *, {_P} FROM clean)
SELECT period_start, appkey, {", ".join(DIMENSIONS)}, count(DISTINCT token) AS users, count(DISTINCT (token, session)) AS sessions
FROM dated GROUP BY GROUPING SETS ({_CHOICES})"""

PERFORMANCE_SNAPSHOT = f"""WITH overview AS ({APP_OVERVIEW}),
measures AS (
  UNPIVOT (SELECT period_start, appkey, CAST(users AS BIGINT) AS users, CAST(sessions AS BIGINT) AS sessions, CAST(new_users AS BIGINT) AS new_users,
    CAST(page_views AS BIGINT) AS page_views, CAST(total_seconds AS BIGINT) AS total_seconds FROM overview)
  ON users, sessions, new_users, page_views, total_seconds INTO NAME measure VALUE n
),
periods AS (
  SELECT period_start, lag(period_start) OVER (ORDER BY period_start) AS before
  FROM (SELECT DISTINCT /*period*/log_date AS period_start FROM (SELECT CAST(unnest(generate_series(min(log_date), max(log_date), INTERVAL 1 DAY)) AS DATE) AS log_date FROM app_events))
),
apps AS (
  SELECT p.period_start, p.before, m.appkey, m.measure FROM periods p
  JOIN measures m ON m.period_start IN (p.period_start, p.before) WHERE p.before IS NOT NULL GROUP BY ALL
)
SELECT a.period_start, a.appkey, a.measure, coalesce(v.n, 0) AS value, coalesce(w.n, 0) AS previous,
  CASE WHEN coalesce(w.n, 0) <> 0 THEN (coalesce(v.n, 0) - w.n) / w.n END AS change
FROM apps a
LEFT JOIN measures v ON (v.period_start, v.appkey, v.measure) = (a.period_start, a.appkey, a.measure)
LEFT JOIN measures w ON (w.period_start, w.appkey, w.measure) = (a.before, a.appkey, a.measure)"""
