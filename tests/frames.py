"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math

import duckdb

TABLES = ("landing_files", "emir_stat_rows", "mifir_tx_rows", "regime_settings")


def _value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, (list, tuple)):
        return tuple(_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _value(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_value(x) for x in v)
    return v


def sql_rows(folder: str, sql: str) -> collections.Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return collections.Counter(tuple(_value(v) for v in row) for row in con.execute(sql).fetchall())


def spark_rows(df) -> collections.Counter:
    return collections.Counter(tuple(_value(v) for v in row) for row in df.collect())
