"""Helpers shared by the tests: DuckDB over the fetch tables, row normalisation and comparison."""

import datetime
import decimal
import os
from collections import Counter

import duckdb

FETCH_TABLES = ["entity_docs", "category_docs", "skill_docs", "family_docs", "era_docs", "listings"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in FETCH_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    return v


def rows_of(df, columns=None):
    cols = columns or df.columns
    return [tuple(norm(r[c]) for c in cols) for r in df.collect()]


def sql_rows(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [tuple(norm(r[names.index(c)]) for c in columns) for r in cur.fetchall()]


def assert_same_rows(got, expected, ordered=False):
    if ordered:
        assert got == expected
    else:
        g, e = Counter(got), Counter(expected)
        assert g == e, f"extra={list((g - e).items())[:3]} missing={list((e - g).items())[:3]}"
