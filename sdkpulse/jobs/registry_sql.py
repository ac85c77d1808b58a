"""DuckDB restatements of the registry jobs; see :mod:`sdkpulse.jobs.sql_common`.

The merges use the archive's last log date
as ``as_of`` and 36 months of retention, as the jobs do by default.
"""

from sdkpulse.jobs.sql_common import (
    GRADED_LINES_CTES,
    clean_ctes,
    cutoff_sql,
    imported_registry_cte,
    merged_registry_cte,
)

ARCHIVE_END = "(SELECT max(log_date) FROM app_events)"
ARCHIVE_START = "(SELECT min(log_date) FROM app_events)"
NEWEST_FILE_DAY = "(SELECT max(log_date) FROM lines)"

REGISTRY_IMPORT = "WITH " + imported_registry_cte(False, "r") + "\nSELECT * FROM r"

COMPONENT_REGISTRY_IMPORT = "WITH " + imported_registry_cte(True, "r") + "\nSELECT * FROM r"

EXPIRE_REGISTRY = "WITH " + imported_registry_cte(False, "r") + f"""
SELECT * FROM r WHERE first_date >= {cutoff_sql(ARCHIVE_END)}"""

APP_REGISTRY_MERGE = (
    "WITH " + clean_ctes("app_events") + ",\n"
    + merged_registry_cte(False, "merged", "clean", ARCHIVE_END)
    + "\nSELECT * FROM merged"
)

COMPONENT_REGISTRY_MERGE = (
    "WITH " + clean_ctes("app_events") + ",\n"
    + merged_registry_cte(True, "merged", "clean", ARCHIVE_END)
    + "\nSELECT * FROM merged"
)


def _export(component: bool) -> str:
    keys = "appkey, coalesce(componentkey, ''), token" if component else "appkey, token"
    merge = COMPONENT_REGISTRY_MERGE if component else APP_REGISTRY_MERGE
    body = merge.rsplit("\nSELECT * FROM merged", 1)[0]
    return body + f"""
SELECT concat_ws(chr(9), {keys}, strftime(first_date, '%Y'), strftime(first_date, '%m'),
  strftime(first_date, '%d'), lpad(CAST(weekofyear(first_date) AS VARCHAR), 2, '0'),
  strftime(utc_ts, '%Y%m%d%H%M%S'), strftime(local_ts, '%Y%m%d%H%M%S'),
  country, language, device, osversion, resolution, appversion) AS value
FROM merged"""


REGISTRY_EXPORT = _export(False)
COMPONENT_REGISTRY_EXPORT = _export(True)


def _replay(component: bool) -> str:
    """Closed form of the day-by-day replay, valid while no event row can expire.

    A stored row is dropped on the first replay day whose cutoff passes its
    first-seen date, unless an earlier-ordered event arrived before that day;
    if it is dropped, the key restarts from the events of that day on.
    """
    keys = "appkey, componentkey, token" if component else "appkey, token"
    event_filter = "AND cmd = 'EVENT'" if component else ""
    cols = f"{keys}, first_date, utc_ts, local_ts, country, language, device, osversion, resolution, appversion"
    order = "utc_ts, first_date, local_ts, country, language, device, osversion, resolution, appversion"
    return "WITH " + clean_ctes("app_events") + ",\n" + imported_registry_cte(component, "stored") + f""",
days AS (
  SELECT CAST(d AS DATE) AS d FROM generate_series(CAST({ARCHIVE_START} AS TIMESTAMP),
    CAST({ARCHIVE_END} AS TIMESTAMP), INTERVAL 1 DAY) AS t(d)
),
expiry AS (
  SELECT s.*, (SELECT min(d) FROM days WHERE {cutoff_sql('days.d')} > s.first_date) AS d_exp
  FROM stored s
),
events AS (
  SELECT {keys}, log_date AS first_date, utc_ts, local_ts, country, language, device,
         osversion, resolution, appversion
  FROM clean WHERE log_date BETWEEN {ARCHIVE_START} AND {ARCHIVE_END} {event_filter}
),
early AS (
  SELECT * EXCLUDE (d_exp), 0 AS is_event FROM expiry
  UNION ALL
  SELECT e.*, 1 FROM events e
  LEFT JOIN expiry x USING ({keys})
  WHERE x.d_exp IS NULL OR e.first_date < x.d_exp
),
early_first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS rn FROM early)
  WHERE rn = 1
),
kept AS (
  SELECT f.* EXCLUDE (is_event, rn) FROM early_first f
  JOIN expiry x USING ({keys}) WHERE f.is_event = 0 AND x.d_exp IS NULL
),
restart_keys AS (
  SELECT {keys}, x.d_exp FROM early_first f JOIN expiry x USING ({keys})
  WHERE f.is_event = 0 AND x.d_exp IS NOT NULL
),
from_events AS (
  SELECT e.* FROM events e
  LEFT JOIN restart_keys r USING ({keys})
  LEFT JOIN kept k USING ({keys})
  WHERE k.appkey IS NULL AND (r.d_exp IS NULL OR e.first_date >= r.d_exp)
),
event_first AS (
  SELECT {cols} FROM (
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS rn FROM from_events)
  WHERE rn = 1
)
SELECT * FROM kept
UNION ALL
SELECT * FROM event_first"""


REGISTRY_REBUILD_DAILY = _replay(False)
COMPONENT_REGISTRY_REBUILD_DAILY = _replay(True)

_TODAY_CTES = (
    "WITH " + GRADED_LINES_CTES + ",\n" + clean_ctes("valid_rows", "ingested") + ",\n"
    + clean_ctes("app_events") + """,
all_events AS (SELECT * FROM clean UNION ALL SELECT * FROM ingested),
"""
    + merged_registry_cte(False, "merged", "all_events", NEWEST_FILE_DAY)
)

HOURLY_REGISTRY_MERGE = _TODAY_CTES + f"""
SELECT * FROM merged WHERE first_date = {NEWEST_FILE_DAY}"""

TODAY_SNAPSHOT = _TODAY_CTES + f""",
today AS (SELECT * FROM ingested WHERE log_date = {NEWEST_FILE_DAY}),
new_by_app AS (
  SELECT appkey, count(*) AS new_users FROM merged WHERE first_date = {NEWEST_FILE_DAY} GROUP BY ALL
)
SELECT t.appkey, count(DISTINCT t.token) AS users, count(DISTINCT (t.token, t.session)) AS sessions,
  count(*) FILTER (WHERE t.cmd IN ('PAGEVIEW', 'STARTSESS')) AS page_views,
  coalesce(any_value(n.new_users), 0) AS new_users
FROM today t LEFT JOIN new_by_app n USING (appkey)
GROUP BY t.appkey"""


def _rejects(component: bool) -> str:
    table = "component_registry" if component else "app_registry"
    accepted = imported_registry_cte(component, "r").split("FROM " + table, 1)[1]
    condition = accepted.split("WHERE", 1)[1].rsplit(")", 1)[0]
    return f"SELECT * FROM {table} WHERE NOT coalesce(({condition}), false)"


REGISTRY_REJECTS = _rejects(False)
COMPONENT_REGISTRY_REJECTS = _rejects(True)

USER_PROFILES = APP_REGISTRY_MERGE.rsplit("\nSELECT * FROM merged", 1)[0] + f""",
active AS (
  SELECT appkey, token, max(log_date) AS last_event, count(DISTINCT log_date) AS active_days,
    count(DISTINCT session) AS sessions, count(*) FILTER (cmd IN ('PAGEVIEW', 'STARTSESS')) AS page_views
  FROM clean GROUP BY ALL
), latest AS (
  SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY appkey, token ORDER BY utc_ts DESC, log_date DESC,
    local_ts DESC, country DESC, language DESC, device DESC, osversion DESC, resolution DESC, appversion DESC) = 1
)
SELECT m.appkey, m.token, m.first_date, greatest(m.first_date, a.last_event) AS last_date,
  CAST({ARCHIVE_END} - greatest(m.first_date, a.last_event) AS INTEGER) AS idle_days,
  coalesce(a.active_days, 0) AS active_days, coalesce(a.sessions, 0) AS sessions, coalesce(a.page_views, 0) AS page_views,
  {", ".join(f"CASE WHEN l.token IS NULL THEN m.{d} ELSE l.{d} END AS {d}" for d in
             ("country", "language", "device", "osversion", "resolution", "appversion"))}
FROM merged m LEFT JOIN active a USING (appkey, token) LEFT JOIN latest l USING (appkey, token)"""
