"""Compare a Spark job's result with its result SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("listing", "statuses", "feed_lines", "tweets", "accounts", "score_attempts",
          "search_results")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        cols.append(c.alias(f.name))
    return [tuple(_norm(v) for v in r) for r in df.select(*cols).collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    return names, [tuple(_norm(v) for v in r) for r in res.fetchall()]


def assert_same(df: DataFrame, con, sql: str) -> int:
    names, expected = duck_rows(con, sql)
    assert names == df.columns, (names, df.columns)
    got = spark_rows(df)
    e, g = Counter(expected), Counter(got)
    missing, extra = e - g, g - e
    assert not missing and not extra, (
        f"{len(missing)} missing e.g. {list(missing)[:3]}; {len(extra)} extra e.g. {list(extra)[:3]}")
    return len(got)
