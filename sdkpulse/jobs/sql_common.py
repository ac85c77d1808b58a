"""SQL fragments shared by the DuckDB restatements of the jobs.

The restatements say what each job computes in plain SQL over the
input tables registered as views (``log_lines``, ``app_events``,
``app_registry``, ``component_registry``).  They are written for clarity, not
speed: window functions and brute-force joins, no shared code with the Spark
jobs.  Reports are written for the day grain; :func:`at_grain` turns them
into the week or month form.
"""

from __future__ import annotations

# Marks the column a report's period is computed from; see at_grain.
PERIOD_OF = "/*period*/"

_GRAIN_EXPR = {
    "day": "{col}",
    "week": "CAST(date_trunc('week', {col}) AS DATE)",
    "month": "CAST(date_trunc('month', {col}) AS DATE)",
}


def at_grain(sql: str, grain: str) -> str:
    """Replace every ``/*period*/col`` by the start of ``col``'s period at ``grain``."""
    out = []
    rest = sql
    while PERIOD_OF in rest:
        head, rest = rest.split(PERIOD_OF, 1)
        col = ""
        while rest and (rest[0].isalnum() or rest[0] in "_."):
            col, rest = col + rest[0], rest[1:]
        out.append(head + _GRAIN_EXPR[grain].format(col=col))
    return "".join(out) + rest


def _norm(col: str, upper: bool) -> str:
    piped = f"replace({col}, '|', '/')"
    case = f"upper({piped})" if upper else f"lower({piped})"
    return (
        f"CASE WHEN {col} IS NULL OR {piped} = '' OR upper({piped}) = 'NULL' "
        f"THEN '{'UNKNOWN' if upper else 'unknown'}' ELSE {case} END AS {col}"
    )


NORMALIZED_DIMENSIONS = ",\n    ".join(
    [_norm("country", True), _norm("language", False), _norm("device", True),
     _norm("osversion", False), _norm("resolution", True), _norm("appversion", False)]
)

EVENT_COLS = (
    "cmd, appkey, componentkey, session, utc_ts, local_ts, token, "
    "country, language, device, osversion, resolution, appversion, log_date"
)


def clean_ctes(source: str, name: str = "clean") -> str:
    """CTEs ``<name>_norm`` and ``<name>``: normalised rows, one latest ENDSESS per day."""
    return f"""{name}_norm AS (
  SELECT cmd, appkey, componentkey, session, utc_ts, local_ts, token,
    {NORMALIZED_DIMENSIONS},
    log_date
  FROM {source}
),
{name} AS (
  SELECT {EVENT_COLS} FROM {name}_norm WHERE cmd IS DISTINCT FROM 'ENDSESS'
  UNION ALL
  SELECT {EVENT_COLS} FROM (
    SELECT *, row_number() OVER (
      PARTITION BY log_date, appkey, token, session
      ORDER BY utc_ts DESC, local_ts DESC, country DESC, language DESC, device DESC,
               osversion DESC, resolution DESC, appversion DESC) AS rn
    FROM {name}_norm WHERE cmd = 'ENDSESS') WHERE rn = 1
)"""


CLEAN_ARCHIVE = "WITH " + clean_ctes("app_events")

# Graded raw lines: fields split on '||' with the surplus folded into the last.
GRADED_LINES_CTES = """lines AS (
  SELECT path, line_no, value,
    TRY_CAST(regexp_extract(path, '(?:^|/)[^/]*?([0-9]{4}-[0-9]{2}-[0-9]{2})[^/]*$', 1) AS DATE) AS log_date,
    string_split(value, '||') AS parts,
    CASE WHEN starts_with(value, 'EVENT') THEN 13 ELSE 12 END AS needed
  FROM log_lines
),
split AS (
  SELECT *, len(parts) AS n, parts[1] AS cmd, parts[2] AS appkey,
    CASE WHEN parts[1] = 'EVENT' THEN 1 ELSE 0 END AS o
  FROM lines
),
fields AS (
  SELECT path, line_no, value, log_date, n, needed, cmd, appkey,
    CASE WHEN o = 1 THEN parts[3] END AS componentkey,
    parts[3 + o] AS session, parts[4 + o] AS utctime, parts[5 + o] AS localtime,
    parts[6 + o] AS token, parts[7 + o] AS country, parts[8 + o] AS language,
    parts[9 + o] AS device, parts[10 + o] AS osversion, parts[11 + o] AS resolution,
    CASE WHEN n >= 12 + o THEN array_to_string(parts[12 + o:], '||') END AS appversion
  FROM split
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(utctime, '[0-9]{12}[0-5][0-9]')
         THEN try_strptime(utctime, '%Y%m%d%H%M%S') END AS utc_ts,
    CASE WHEN regexp_full_match(localtime, '[0-9]{12}[0-5][0-9]')
         THEN try_strptime(localtime, '%Y%m%d%H%M%S') END AS local_ts
  FROM fields
),
rules AS (
  SELECT *,
    CASE
      WHEN value = '' THEN 1
      WHEN NOT (starts_with(value, 'STARTSESS') OR starts_with(value, 'PAGEVIEW')
                OR starts_with(value, 'EVENT') OR starts_with(value, 'ENDSESS')) THEN 2
      WHEN n < needed THEN 3
      WHEN cmd NOT IN ('STARTSESS', 'PAGEVIEW', 'EVENT', 'ENDSESS') THEN 4
      WHEN appkey IN ('', 'NULL') OR NOT regexp_full_match(appkey, '[a-zA-Z0-9]+') THEN 5
      WHEN cmd = 'EVENT' AND (componentkey IS NULL OR componentkey IN ('', 'NULL')
                              OR NOT regexp_full_match(componentkey, '[a-zA-Z0-9]+')) THEN 6
      WHEN session IS NULL OR session IN ('', 'NULL') THEN 7
      WHEN utc_ts IS NULL OR local_ts IS NULL THEN 8
      WHEN token IS NULL OR token IN ('', 'NULL') THEN 9
      WHEN country IS NULL OR country IN ('', 'NULL') OR language IS NULL OR language IN ('', 'NULL')
        OR device IS NULL OR device IN ('', 'NULL') OR osversion IS NULL OR osversion IN ('', 'NULL')
        OR resolution IS NULL OR resolution IN ('', 'NULL')
        OR appversion IS NULL OR appversion IN ('', 'NULL') THEN 10
      ELSE 11 END AS rule
  FROM typed
),
graded AS (
  SELECT *,
    CASE rule WHEN 1 THEN 'WASTE' WHEN 3 THEN 'WASTE' WHEN 10 THEN 'WELLFORMED' WHEN 11 THEN 'CLEAN'
              ELSE 'MALFORMED' END AS level,
    CASE rule WHEN 1 THEN 'EMPTYLINE' WHEN 2 THEN 'ERRORCMD' WHEN 3 THEN 'ERRORFIELDCOUNT'
              WHEN 4 THEN 'ERRORCMD' WHEN 5 THEN 'ERRORAPPKEY' WHEN 6 THEN 'ERRORCOMPONENTKEY'
              WHEN 7 THEN 'ERRORSESSION' WHEN 8 THEN 'ERRORTIME' WHEN 9 THEN 'ERRORTOKEN' END AS error
  FROM rules
),
valid_rows AS (
  SELECT cmd, appkey, componentkey, session, CAST(utc_ts AS TIMESTAMP) AS utc_ts,
    CAST(local_ts AS TIMESTAMP) AS local_ts, token, country, language, device, osversion,
    resolution, appversion, log_date
  FROM graded WHERE level IN ('CLEAN', 'WELLFORMED')
)"""

GRADED_LINES = "WITH " + GRADED_LINES_CTES
INGESTED_LINES = GRADED_LINES + ",\n" + clean_ctes("valid_rows", "ingested")


def java_trim(col: str) -> str:
    return f"regexp_replace({col}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def imported_registry_cte(component: bool, name: str) -> str:
    """CTE ``name``: accepted stored registry rows, trimmed and typed."""
    table = "component_registry" if component else "app_registry"
    keys = ["appkey", "componentkey", "token"] if component else ["appkey", "token"]
    comp_ok = "AND regexp_full_match(componentkey, '[a-zA-Z0-9]*')" if component else ""
    dims = ["country", "language", "device", "osversion", "resolution", "appversion"]
    return f"""{name} AS (
  SELECT {", ".join(f"{java_trim(k)} AS {k}" for k in keys)},
    TRY_CAST(year || '-' || month || '-' || day AS DATE) AS first_date,
    CAST(strptime(utctime, '%Y%m%d%H%M%S') AS TIMESTAMP) AS utc_ts,
    CAST(strptime(localtime, '%Y%m%d%H%M%S') AS TIMESTAMP) AS local_ts,
    {", ".join(f"{java_trim(d)} AS {d}" for d in dims)}
  FROM {table}
  WHERE regexp_full_match(appkey, '[a-zA-Z0-9]*') {comp_ok}
    AND regexp_full_match(token, '[a-zA-Z0-9_-]*')
    AND regexp_full_match(resolution, '[a-zA-Z0-9]*')
    AND regexp_full_match(year, '[0-9]{{4}}') AND regexp_full_match(month, '[0-9]{{2}}')
    AND regexp_full_match(day, '[0-9]{{2}}') AND regexp_full_match(week, '[0-9]{{2}}')
    AND regexp_full_match(utctime, '[0-9]{{12}}[0-5][0-9]')
    AND regexp_full_match(localtime, '[0-9]{{12}}[0-5][0-9]')
    AND try_strptime(utctime, '%Y%m%d%H%M%S') IS NOT NULL
    AND try_strptime(localtime, '%Y%m%d%H%M%S') IS NOT NULL
    AND TRY_CAST(year || '-' || month || '-' || day AS DATE) IS NOT NULL
)"""


def cutoff_sql(as_of: str, keep_months: int = 36) -> str:
    """Retention cutoff of ``as_of``: month start less keep_months, plus day - 1 days."""
    return (
        f"(CAST(date_trunc('month', {as_of}) - INTERVAL {keep_months} MONTH AS DATE)"
        f" + CAST(extract(day FROM {as_of}) - 1 AS INTEGER))"
    )


def merged_registry_cte(component: bool, name: str, events: str, as_of: str,
                        keep_months: int = 36) -> str:
    """CTEs: stored rows expired at ``as_of``, merged with ``events`` up to ``as_of``."""
    keys = "appkey, componentkey, token" if component else "appkey, token"
    event_filter = "AND cmd = 'EVENT'" if component else ""
    cols = f"{keys}, first_date, utc_ts, local_ts, country, language, device, osversion, resolution, appversion"
    return f"""{imported_registry_cte(component, name + '_stored')},
{name}_candidates AS (
  SELECT {cols} FROM {name}_stored WHERE first_date >= {cutoff_sql(as_of, keep_months)}
  UNION ALL
  SELECT {keys}, log_date AS first_date, utc_ts, local_ts, country, language, device,
         osversion, resolution, appversion
  FROM {events} WHERE log_date <= {as_of} {event_filter}
),
{name} AS (
  SELECT {cols} FROM (
    SELECT *, row_number() OVER (
      PARTITION BY {keys}
      ORDER BY utc_ts, first_date, local_ts, country, language, device, osversion,
               resolution, appversion) AS rn
    FROM {name}_candidates) WHERE rn = 1
)"""
