"""Comparing a Spark result with the DuckDB statement of what it should return."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

from storelens.schemas import ALL_TABLES


def duckdb_tables(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ALL_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value, places: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, places)
    if isinstance(value, Decimal):
        return round(float(value), places)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def rows_of_spark(df, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in df.collect())


def rows_of_duckdb(con, sql: str, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in con.execute(sql).fetchall())


def differences(spark_rows: Counter, oracle_rows: Counter, show: int = 5) -> str:
    """Empty when equal as multisets, else a short description of what differs."""
    if spark_rows == oracle_rows:
        return ""
    extra = list((spark_rows - oracle_rows).elements())[:show]
    missing = list((oracle_rows - spark_rows).elements())[:show]
    return (f"spark {sum(spark_rows.values())} rows, oracle {sum(oracle_rows.values())} rows; "
            f"only in spark: {extra}; only in oracle: {missing}")
