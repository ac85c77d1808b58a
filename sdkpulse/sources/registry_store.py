"""Versioned storage of first-seen registries.

A registry is one table with a partition for each version (``as_of``), attempt
(``run``) and year first seen.  Its rows are bucketed by user, so the next
day's merge joins the day's users to it without shuffling it, and sorted by
first-seen date within a bucket, so a period's report skips other years by
partition and other months by the statistics of the files.

Each merge publishes a complete new version.  A marker names it only after every
row is written, and a repeated merge writes beside the earlier one and then
takes its place: readers see the old version or the new one, never part of one.

The files carry all that is needed.  The session's catalog only learns where
they are, as bucketed reads go through it.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sdkpulse import schema as S
from sdkpulse.functions.periods import to_date
from sdkpulse.operators.registry import import_registry, registry_fields_from_lines
from sdkpulse.sources import storage

#: Markers of complete versions, ``as_of/run``.
PUBLISHED = "_published"
#: Holds the number of buckets that the registry was created with.
LAYOUT = "_buckets"
#: Setting for the buckets of new registries; one task merges a bucket, so 128-256 MB each is a good size.
BUCKETS_SETTING = "spark.sdkpulse.registryBuckets"
BUCKETS = "8"
PARTITIONS = ("as_of", "run", "first_year")


def registry_buckets(spark: SparkSession, root: str) -> int:
    """The number of buckets of the registry under ``root``, chosen when it is new."""
    known = storage.list_dirs(spark, f"{root}/{LAYOUT}")
    if not known:
        known = [spark.conf.get(BUCKETS_SETTING, BUCKETS)]
        storage.write_marker(spark, f"{root}/{LAYOUT}/{known[0]}/_DONE")
    return int(known[0])


def _table(spark: SparkSession, root: str, component: bool) -> str:
    """The catalog's name of the registry under ``root``, which is added if it is new to the catalog."""
    name = f"sdkpulse_registry_{sha256(f'{root} {component}'.encode()).hexdigest()[:16]}"
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.registry_schema(component))
        place = root.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {name} ({columns}, as_of DATE, run STRING, first_year DATE) USING parquet "
            f"PARTITIONED BY ({', '.join(PARTITIONS)}) CLUSTERED BY ({', '.join(S.registry_keys(component))}) "
            f"SORTED BY (first_date) INTO {registry_buckets(spark, root)} BUCKETS LOCATION '{place}'")
        spark.catalog.recoverPartitions(name)
    return name


def published_versions(spark: SparkSession, root: str) -> list[dt.date]:
    return sorted(dt.date.fromisoformat(name) for name in storage.list_dirs(spark, f"{root}/{PUBLISHED}"))


def publish_registry(
    spark: SparkSession, registry: DataFrame | list[DataFrame], root: str, as_of: dt.date | str, component: bool = False,
) -> DataFrame:
    """Write ``registry``, which may be in parts, as the version dated ``as_of`` and return it read back.

    Reading the written version back cuts the lineage, so a chain of daily
    merges never grows one plan per day.
    """
    as_of = to_date(as_of)
    name = _table(spark, root, component)
    run = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    keys = S.registry_keys(component)
    for part in registry if isinstance(registry, list) else [registry]:
        rows = part.withColumns({"as_of": F.lit(as_of), "run": F.lit(run), "first_year": F.trunc("first_date", "year")})
        # A task for each bucket, or every task would write a file for each of them.
        rows = rows.repartition(registry_buckets(spark, root), *keys).select(*S.registry_columns(component), *PARTITIONS)
        rows.write.insertInto(name)
    storage.write_marker(spark, f"{root}/{PUBLISHED}/{as_of.isoformat()}/{run}/_DONE")
    return read_registry(spark, root, as_of, component)


def read_registry(
    spark: SparkSession, root: str, as_of: dt.date | str | None = None, component: bool = False,
    since: dt.date | None = None, until: dt.date | None = None,
) -> DataFrame | None:
    """The newest published version on or before ``as_of`` (any date if None).

    ``since`` and ``until`` limit it to users first seen from the one to the day
    before the other; the rest is not read.  Returns None when there is no
    version, which merges treat as an empty registry.
    """
    versions = published_versions(spark, root)
    if as_of is not None:
        versions = [v for v in versions if v <= to_date(as_of)]
    if not versions:
        return None
    version = versions[-1].isoformat()
    run = storage.list_dirs(spark, f"{root}/{PUBLISHED}/{version}")[-1]
    name = _table(spark, root, component)
    if spark.sql(f"SHOW PARTITIONS {name} PARTITION (as_of = DATE'{version}', run = '{run}')").isEmpty():
        spark.catalog.recoverPartitions(name)  # written by another session, or without rows
    rows = spark.table(name).where((F.col("as_of") == F.lit(versions[-1])) & (F.col("run") == run))
    if since is not None:
        rows = rows.where((F.col("first_date") >= F.lit(since)) & (F.col("first_year") >= F.lit(since.replace(month=1, day=1))))
    if until is not None:
        rows = rows.where((F.col("first_date") < F.lit(until)) & (F.col("first_year") <= F.lit(until)))
    return rows.select(*S.registry_columns(component))


def read_registry_tsv(
    spark: SparkSession, path: str, component: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Import a stored tab-separated registry: ``(accepted, rejected)``.

    A missing path reads as an empty registry.
    """
    names = S.COMPONENT_REGISTRY_TSV_FIELDS if component else S.APP_REGISTRY_TSV_FIELDS
    if not storage.exists(spark, path):
        empty = spark.createDataFrame([], ", ".join(f"{n} string" for n in names))
        return import_registry(empty, component)
    lines = spark.read.option("lineSep", "\n").text(path)
    return import_registry(registry_fields_from_lines(lines, component), component)


def write_registry_tsv(lines: DataFrame, path: str) -> None:
    """Write registry lines (column ``value``) as headerless tab-separated text."""
    lines.select("value").write.mode("overwrite").option("lineSep", "\n").text(path)
