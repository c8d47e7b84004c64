"""Compare a DataFrame with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = ["products", "price_history", "anomalies", "product_pages", "listing_pages", "category_map", "channels"]


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{root}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return f
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _sortable(x):
    if isinstance(x, float):
        return (False, f"{x:.6g}")
    if isinstance(x, tuple):
        return (False, str(tuple(_sortable(y) for y in x)))
    return (x is None, str(x))


def _key(t):
    return tuple(_sortable(x) for x in t)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_matches_sql(df: DataFrame, sql: str, root: str, columns: list[str] | None = None) -> int:
    """Assert the DataFrame and the SQL give the same multiset of rows; returns the row count."""
    cols, expected = duck_rows(sql, root)
    cols = columns or cols
    got = [tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()]
    want = [tuple(norm(x) for x in row[: len(cols)]) if columns is None else tuple(norm(row[cols_index]) for cols_index in range(len(cols))) for row in expected]
    got.sort(key=_key)
    want.sort(key=_key)
    if len(got) != len(want) or not all(_close(g, w) for g, w in zip(got, want)):
        bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
        only_got = [b[0] for b in bad][:3]
        only_want = [b[1] for b in bad][:3]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected\nonly in DataFrame: {only_got}\nonly in SQL: {only_want}"
        )
    return len(got)
