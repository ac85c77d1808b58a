"""Names and layouts shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

# The four SDK commands, in the order the SDK documents them.
STARTSESS = "STARTSESS"
PAGEVIEW = "PAGEVIEW"
EVENT = "EVENT"
ENDSESS = "ENDSESS"
COMMANDS = (STARTSESS, PAGEVIEW, EVENT, ENDSESS)

# Grading levels of a raw line.  CLEAN and WELLFORMED lines are kept.
CLEAN = "CLEAN"
WELLFORMED = "WELLFORMED"
MALFORMED = "MALFORMED"
WASTE = "WASTE"
VALID_LEVELS = (CLEAN, WELLFORMED)

# Grading errors, named after the rule a line breaks first.
EMPTYLINE = "EMPTYLINE"
ERRORCMD = "ERRORCMD"
ERRORFIELDCOUNT = "ERRORFIELDCOUNT"
ERRORAPPKEY = "ERRORAPPKEY"
ERRORCOMPONENTKEY = "ERRORCOMPONENTKEY"
ERRORSESSION = "ERRORSESSION"
ERRORTIME = "ERRORTIME"
ERRORTOKEN = "ERRORTOKEN"

# Field separator of a raw line, and the field counts of the two layouts.
FIELD_SEPARATOR = "||"
COMMON_FIELDS = 12
EVENT_FIELDS = 13

# The six descriptive dimensions in line order, and how each is case-folded.
UPPER_DIMENSIONS = ("country", "device", "resolution")
LOWER_DIMENSIONS = ("language", "osversion", "appversion")
DIMENSIONS = ("country", "language", "device", "osversion", "resolution", "appversion")
UNKNOWN_UPPER = "UNKNOWN"
UNKNOWN_LOWER = "unknown"

GRAINS = ("day", "week", "month")

# Typed event rows, as the clean log stores them.
EVENT_COLUMNS = (
    "cmd", "appkey", "componentkey", "session", "utc_ts", "local_ts", "token",
    *DIMENSIONS, "log_date",
)

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("cmd", T.StringType()),
        T.StructField("appkey", T.StringType()),
        T.StructField("componentkey", T.StringType()),
        T.StructField("session", T.StringType()),
        T.StructField("utc_ts", T.TimestampNTZType()),
        T.StructField("local_ts", T.TimestampNTZType()),
        T.StructField("token", T.StringType()),
        *[T.StructField(d, T.StringType()) for d in DIMENSIONS],
        T.StructField("log_date", T.DateType()),
    ]
)

# Raw lines: the file they came from, their 1-based position, the text.
RAW_LINES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

# First-seen registries: one row per user of an app (or of a component).
APP_REGISTRY_KEYS = ("appkey", "token")
COMPONENT_REGISTRY_KEYS = ("appkey", "componentkey", "token")
REGISTRY_VALUES = ("first_date", "utc_ts", "local_ts", *DIMENSIONS)
APP_REGISTRY_COLUMNS = (*APP_REGISTRY_KEYS, *REGISTRY_VALUES)
COMPONENT_REGISTRY_COLUMNS = (*COMPONENT_REGISTRY_KEYS, *REGISTRY_VALUES)

# Stored registry layout: all fields are text, the date split in parts.
APP_REGISTRY_TSV_FIELDS = (
    "appkey", "token", "year", "month", "day", "week", "utctime", "localtime", *DIMENSIONS,
)
COMPONENT_REGISTRY_TSV_FIELDS = (
    "appkey", "componentkey", "token", "year", "month", "day", "week", "utctime", "localtime",
    *DIMENSIONS,
)


def registry_keys(component: bool) -> tuple[str, ...]:
    return COMPONENT_REGISTRY_KEYS if component else APP_REGISTRY_KEYS


def registry_columns(component: bool) -> tuple[str, ...]:
    return COMPONENT_REGISTRY_COLUMNS if component else APP_REGISTRY_COLUMNS


def registry_schema(component: bool) -> T.StructType:
    """Typed layout of a registry version."""
    types = {"first_date": T.DateType(), "utc_ts": T.TimestampNTZType(), "local_ts": T.TimestampNTZType()}
    return T.StructType(
        [T.StructField(c, types.get(c, T.StringType())) for c in registry_columns(component)]
    )
