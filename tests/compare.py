"""Helpers comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import decimal
from pathlib import Path

import duckdb

from planlake.config import DICTIONARY_TABLE, LANDING_TABLES, RENEWED_TABLES


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    next_year = [t.replace("pbp_", "next_", 1) for t in RENEWED_TABLES]
    for name in (*LANDING_TABLES, *next_year, DICTIONARY_TABLE):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{Path(folder) / (name + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01"))
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(folder: str, sql: str, columns) -> list[tuple]:
    con = duck(folder)
    rel = con.sql(sql)
    got = rel.fetchall()
    names = [c.lower() for c in rel.columns]
    idx = [names.index(c.lower()) for c in columns]
    return sorted((tuple(_norm(r[i]) for i in idx) for r in got), key=_key)


def assert_same(df, folder: str, sql: str):
    left = rows_of_spark(df)
    right = rows_of_sql(folder, sql, df.columns)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for a, b in zip(left, right):
        assert a == b, f"first difference: spark {a} vs sql {b}"
