"""Grading of raw SDK log lines.

A line is split on ``||`` with a field limit, so surplus fields fold into the
last one (app version).  The rules below run in order and the first that
matches decides the line's level and error; CLEAN and WELLFORMED lines are
kept, MALFORMED and WASTE lines are set aside.

1. empty line                                         WASTE / EMPTYLINE
2. does not start with a command                      MALFORMED / ERRORCMD
3. fewer than 12 fields (13 for an EVENT prefix)      WASTE / ERRORFIELDCOUNT
4. first field is not exactly a command               MALFORMED / ERRORCMD
5. app key missing or not ASCII letters and digits    MALFORMED / ERRORAPPKEY
6. EVENT whose component key is missing or invalid    MALFORMED / ERRORCOMPONENTKEY
7. session missing                                    MALFORMED / ERRORSESSION
8. either time not a real 14-digit date and time      MALFORMED / ERRORTIME
9. token missing                                      MALFORMED / ERRORTOKEN
10. any dimension missing                             WELLFORMED
11. otherwise                                         CLEAN

"Missing" means empty or exactly ``NULL``; nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sdkpulse import schema as S

KEY_PATTERN = r"\A[a-zA-Z0-9]+\z"
SPLIT_PATTERN = r"\|\|"


def _missing(field: Column) -> Column:
    return field.isNull() | (field == "") | (field == "NULL")


def split_fields(value: Column) -> Column:
    """Fields of a line, at most 12 (13 for a line starting with EVENT)."""
    starts_event = value.startswith(S.EVENT)
    return F.when(starts_event, F.split(value, SPLIT_PATTERN, S.EVENT_FIELDS)).otherwise(
        F.split(value, SPLIT_PATTERN, S.COMMON_FIELDS)
    )


def parsed_columns(value: Column) -> dict[str, Column]:
    """Positional fields of a line, typed, keyed by event column name.

    ``fields`` must already be a column named ``fields`` holding
    :func:`split_fields`; the result refers to it by name so that Spark
    splits each line once.
    """
    fields = F.col("fields")
    is_event = F.get(fields, 0) == S.EVENT
    offset = F.when(is_event, 1).otherwise(0)

    def at(position: int) -> Column:
        return F.get(fields, offset + position)

    out = {
        "cmd": F.get(fields, 0),
        "appkey": F.get(fields, 1),
        "componentkey": F.when(is_event, F.get(fields, 2)),
        "session": at(2),
        "utctime": at(3),
        "localtime": at(4),
        "token": at(5),
    }
    for i, d in enumerate(S.DIMENSIONS):
        out[d] = at(6 + i)
    return out


def grade(value: Column, fields: dict[str, Column]) -> Column:
    """``level`` and ``error`` of each line, as one struct so that no rule is tried twice, from its text and parsed fields.

    ``fields`` maps the names of :func:`parsed_columns` to columns, with the two
    times already parsed as ``utc_ts`` and ``local_ts`` (NULL when invalid).
    """
    starts_with_command = (
        value.startswith(S.STARTSESS) | value.startswith(S.PAGEVIEW)
        | value.startswith(S.EVENT) | value.startswith(S.ENDSESS)
    )
    needed = F.when(value.startswith(S.EVENT), S.EVENT_FIELDS).otherwise(S.COMMON_FIELDS)
    cmd = fields["cmd"]
    appkey = fields["appkey"]
    component = fields["componentkey"]
    bad_time = fields["utc_ts"].isNull() | fields["local_ts"].isNull()
    any_dim_missing = F.lit(False)
    for d in S.DIMENSIONS:
        any_dim_missing = any_dim_missing | _missing(fields[d])

    rules = [
        (value == "", S.WASTE, S.EMPTYLINE),
        (~starts_with_command, S.MALFORMED, S.ERRORCMD),
        (F.size(F.col("fields")) < needed, S.WASTE, S.ERRORFIELDCOUNT),
        (~cmd.isin(*S.COMMANDS), S.MALFORMED, S.ERRORCMD),
        (_missing(appkey) | ~appkey.rlike(KEY_PATTERN), S.MALFORMED, S.ERRORAPPKEY),
        (
            (cmd == S.EVENT) & (_missing(component) | ~component.rlike(KEY_PATTERN)),
            S.MALFORMED,
            S.ERRORCOMPONENTKEY,
        ),
        (_missing(fields["session"]), S.MALFORMED, S.ERRORSESSION),
        (bad_time, S.MALFORMED, S.ERRORTIME),
        (_missing(fields["token"]), S.MALFORMED, S.ERRORTOKEN),
        (any_dim_missing, S.WELLFORMED, None),
    ]

    def graded(level: str, error: str | None) -> Column:
        return F.struct(F.lit(level).alias("level"), F.lit(error).cast("string").alias("error"))

    result = F.when(rules[0][0], graded(*rules[0][1:]))
    for cond, level, error in rules[1:]:
        result = result.when(cond, graded(level, error))
    return result.otherwise(graded(S.CLEAN, None))
