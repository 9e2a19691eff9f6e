"""Comparing a Spark result with DuckDB reference SQL as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

from subfunnel import oracle
from subfunnel.schema import TABLE_SCHEMAS


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLE_SCHEMAS:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def diff(df, name: str, base: str, limit: int = 10) -> str:
    """Empty when ``df`` equals the reference SQL of ``name`` as a bag of rows with the
    same column names in the same order; otherwise a short description."""
    rel = duck(base).sql(oracle.sql(name))
    if list(rel.columns) != list(df.columns):
        return f"columns differ: spark {df.columns} vs sql {rel.columns}"
    got, want = bag(spark_rows(df)), bag(rel.fetchall())
    if got == want:
        return ""
    extra = list((got - want).items())[:limit]
    missing = list((want - got).items())[:limit]
    return (f"{sum(got.values())} rows vs {sum(want.values())}; only in spark: {extra}; "
            f"only in sql: {missing}")
