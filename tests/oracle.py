"""Compare a Spark DataFrame with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ("log_lines", "app_events", "app_registry", "component_registry")


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        if Path(f"{folder}/{t}.parquet").exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, int) and not isinstance(v, bool):
        return int(v)
    return v


def _rows(rows, columns):
    return Counter(tuple(_norm_value(r[c]) for c in columns) for r in rows)


def duck_rows(con, sql: str):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [dict(zip(names, r)) for r in cur.fetchall()]


def assert_same(df, con, sql: str, float_tol: float = 1e-9) -> int:
    """Assert the DataFrame and the SQL give the same multiset of rows."""
    names, expected = duck_rows(con, sql)
    assert list(df.columns) == names, f"columns differ: {df.columns} vs {names}"
    got = [r.asDict() for r in df.collect()]
    a, b = _rows(got, names), _rows(expected, names)
    if a != b:
        only_spark = list((a - b).elements())[:5]
        only_sql = list((b - a).elements())[:5]
        raise AssertionError(
            f"{sum((a - b).values())} rows only in Spark, {sum((b - a).values())} only in SQL\n"
            f"spark: {only_spark}\nsql:   {only_sql}"
        )
    return len(got)
