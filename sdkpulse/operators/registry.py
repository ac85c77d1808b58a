"""First-seen registries of app users and component users.

A registry holds one row per user of an app (or per user of a component of an
app): the whole first event seen for that user, with ``first_date`` the log
date of the file it arrived in.  A daily merge folds the day's events into the
registry; expiry drops users first seen longer ago than the retention window,
so a user who returns after that counts as new again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sdkpulse import schema as S
from sdkpulse.functions.periods import expiry_cutoff, to_date
from sdkpulse.functions.times import COMPACT_TIME_PATTERN, format_compact_time, parse_compact_time, two_digits

# Stored registry fields must match these, untrimmed, to be imported.
ALNUM_OR_EMPTY = r"\A[a-zA-Z0-9]*\z"
TOKEN_OR_EMPTY = r"\A[a-zA-Z0-9_-]*\z"
FOUR_DIGITS = r"\A[0-9]{4}\z"
TWO_DIGITS = r"\A[0-9]{2}\z"

# Order that decides a user's first row: earliest UTC time, then earliest file
# date, local time and the dimensions in line order (code-point order).
FIRST_ROW_ORDER = ("utc_ts", "first_date", "local_ts", *S.DIMENSIONS)


def _java_trim(c: Column) -> Column:
    """Strip leading and trailing characters up to U+0020, as stored fields were padded."""
    return F.regexp_replace(c, r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")


def import_registry(fields: DataFrame, component: bool = False) -> tuple[DataFrame, DataFrame]:
    """Validate and type stored registry rows.

    Input: the text fields of the stored layout (14 columns, 15 with
    ``componentkey``).  A row is accepted when, untrimmed, the app key,
    component key and resolution are ASCII letters and digits, the token
    letters, digits, ``_`` or ``-`` (each possibly empty), the date parts
    have four and two digits and form a real date, and both times are real
    14-digit date-times.  Returns ``(accepted, rejected)``: accepted rows are
    trimmed and typed in the registry layout; rejected rows keep their
    fields for inspection.
    """
    c = F.col
    first_date = F.try_make_timestamp_ntz(
        c("year").cast("int"), c("month").cast("int"), c("day").cast("int"),
        F.lit(0), F.lit(0), F.lit(0),
    ).cast("date")
    ok = (
        c("appkey").rlike(ALNUM_OR_EMPTY)
        & c("token").rlike(TOKEN_OR_EMPTY)
        & c("resolution").rlike(ALNUM_OR_EMPTY)
        & c("year").rlike(FOUR_DIGITS)
        & c("month").rlike(TWO_DIGITS)
        & c("day").rlike(TWO_DIGITS)
        & c("week").rlike(TWO_DIGITS)
        & c("utctime").rlike(COMPACT_TIME_PATTERN)
        & c("localtime").rlike(COMPACT_TIME_PATTERN)
        & parse_compact_time(c("utctime")).isNotNull()
        & parse_compact_time(c("localtime")).isNotNull()
        & first_date.isNotNull()
    )
    if component:
        ok = ok & c("componentkey").rlike(ALNUM_OR_EMPTY)
    flagged = fields.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    keys = S.registry_keys(component)
    accepted = flagged.filter("_ok").select(
        *[_java_trim(c(k)).alias(k) for k in keys],
        first_date.alias("first_date"),
        parse_compact_time(_java_trim(c("utctime"))).alias("utc_ts"),
        parse_compact_time(_java_trim(c("localtime"))).alias("local_ts"),
        *[_java_trim(c(d)).alias(d) for d in S.DIMENSIONS],
    )
    rejected = flagged.filter(~F.col("_ok")).drop("_ok")
    return accepted, rejected


def expire_registry(
    registry: DataFrame, as_of: dt.date | str, keep_months: int = 36
) -> DataFrame:
    """Rows first seen on or after the retention cutoff, unchanged."""
    cutoff = expiry_cutoff(to_date(as_of), keep_months)
    return registry.filter(F.col("first_date") >= F.lit(cutoff))


def first_seen_rows(events: DataFrame, component: bool = False) -> DataFrame:
    """Events as registry candidates: ``first_date`` is their log date.

    Component registries take EVENT rows only.
    """
    if component:
        events = events.filter(F.col("cmd") == S.EVENT)
    return events.withColumn("first_date", F.col("log_date")).select(
        *S.registry_columns(component)
    )


def merge_registry(
    registry: DataFrame | None,
    events: DataFrame,
    component: bool = False,
) -> DataFrame:
    """Fold events into a registry: per user, the whole least row.

    ``registry`` rows (already expired) and candidate rows from ``events``
    are unioned; per key the row least by :data:`FIRST_ROW_ORDER` wins.  So a
    later file holding an earlier UTC time moves ``first_date`` to that file's
    date, and merging the same events twice changes nothing.  The arg-min is
    a partial aggregate: each map task reduces its rows to one per user
    before the shuffle, so a user with millions of events costs one row per
    task.
    """
    rows = first_seen_rows(events, component)
    if registry is not None:
        rows = registry.select(*S.registry_columns(component)).unionByName(rows)
    return least_rows(rows, component)


def least_rows(rows: DataFrame, component: bool = False) -> DataFrame:
    """The whole least of each user's registry rows."""
    keys = S.registry_keys(component)
    least = rows.groupBy(*keys).agg(
        F.min(F.struct(*[F.col(c) for c in FIRST_ROW_ORDER])).alias("_first")
    )
    return least.select(
        *keys, *[F.col("_first")[c].alias(c) for c in S.REGISTRY_VALUES]
    )


def merge_into_stored(stored: DataFrame, events: DataFrame, component: bool = False) -> DataFrame:
    """:func:`merge_registry` for a registry that is stored in buckets of its keys and has one row for each.

    Joining the events' users to it shuffles only them.  Rows that lack a key,
    which a join would not match, are merged apart.
    """
    keys = S.registry_keys(component)
    keyed = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    row = F.struct(*[F.col(c) for c in FIRST_ROW_ORDER])
    rows = first_seen_rows(events, component)
    new = rows.where(keyed).groupBy(*keys).agg(F.min(row).alias("_new"))
    both = stored.where(keyed).select(*keys, row.alias("_old")).join(new, list(keys), "full")
    least = both.select(*keys, F.least("_old", "_new").alias("_first"))
    merged = least.select(*keys, *[F.col("_first")[c].alias(c) for c in S.REGISTRY_VALUES])
    unkeyed = merge_registry(stored.where(~keyed), events.where(~keyed), component)
    return merged.unionByName(unkeyed)


def update_stored(stored: DataFrame, events: DataFrame, buckets: int, component: bool = False) -> list[DataFrame]:
    """:func:`merge_into_stored` in two parts without common users: those that ``stored`` has, and the others.

    The first part stays in the ``buckets`` of ``stored``, so that it can be
    written to as many again without being shuffled.
    """
    keys = S.registry_keys(component)
    keyed = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    row = F.struct(*[F.col(c) for c in FIRST_ROW_ORDER])

    def typed(rows: DataFrame, first: Column) -> DataFrame:
        return rows.select(*keys, first.alias("_first")).select(*keys, *[F.col("_first")[c].alias(c) for c in S.REGISTRY_VALUES])

    new = first_seen_rows(events, component).where(keyed).groupBy(*keys).agg(F.min(row).alias("_new"))
    # Dealt like the buckets, and merged in order: otherwise Spark would rather shuffle or read across the buckets.
    new = new.repartition(buckets, *keys).hint("merge")
    old = stored.where(keyed)
    known = typed(old.select(*keys, row.alias("_old")).join(new, list(keys), "left"), F.least("_old", "_new"))
    # Not an anti join: Spark would do that before dealing the users out, and shuffle the stored ones for it.
    held = new.join(old.select(*keys, F.lit(True).alias("_held")), list(keys), "left")
    added = typed(held.where(F.col("_held").isNull()), F.col("_new"))
    return [known, added.unionByName(merge_registry(stored.where(~keyed), events.where(~keyed), component))]


def registry_lines(registry: DataFrame, component: bool = False) -> DataFrame:
    """The stored tab-separated layout of each registry row, as ``value``.

    Year, month and day come from ``first_date``; week is its two-digit ISO
    week number, paired with the calendar year as the stored layout has it.
    """
    d = F.col("first_date")
    fields = [
        *[F.col(k) for k in S.registry_keys(component)],
        F.lpad(F.year(d).cast("string"), 4, "0"),
        two_digits(F.month(d)),
        two_digits(F.dayofmonth(d)),
        two_digits(F.weekofyear(d)),
        format_compact_time(F.col("utc_ts")),
        format_compact_time(F.col("local_ts")),
        *[F.col(x) for x in S.DIMENSIONS],
    ]
    # concat_ws skips NULL; a missing field is an empty one.
    return registry.select(F.concat_ws("\t", *[F.coalesce(f, F.lit("")) for f in fields]).alias("value"))


def registry_fields_from_lines(lines: DataFrame, component: bool = False) -> DataFrame:
    """Split stored tab-separated lines (column ``value``) into their named fields.

    Lines with another field count are kept with NULL fields and so fail
    :func:`import_registry`'s checks.
    """
    names = S.COMPONENT_REGISTRY_TSV_FIELDS if component else S.APP_REGISTRY_TSV_FIELDS
    parts = F.split(F.col("value"), "\t", -1)
    ok = F.size(parts) == len(names)
    return lines.select(*[F.when(ok, F.get(parts, i)).alias(n) for i, n in enumerate(names)])
