"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["element_sets", "catalogue_pages", "run_requests", "ignore_list", "fetch_log", "stored_files"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, digits=6):
    cols = df.columns
    return cols, Counter(tuple(_norm(r[c], digits) for c in cols) for r in df.collect())


def rows_of_duck(con, sql, cols, digits=6):
    rel = con.sql(sql)
    names = rel.columns
    assert sorted(names) == sorted(cols), (names, cols)
    idx = [names.index(c) for c in cols]
    return Counter(tuple(_norm(row[i], digits) for i in idx) for row in rel.fetchall())


def diff(a: Counter, b: Counter, n=5):
    return list((a - b).items())[:n], list((b - a).items())[:n]
