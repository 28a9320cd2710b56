"""Comparison helpers: order-free equality of DataFrames with a float tolerance."""

import math
from datetime import date, datetime

import duckdb


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return canon(v.tolist())
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, date):
        return v.isoformat()
    return v


def sort_key(row):
    return tuple((v is None, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def values_equal(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def rows_of(df):
    return sorted((tuple(canon(v) for v in r) for r in df.collect()), key=sort_key)


def assert_same_rows(actual, expected, columns=None):
    """``actual`` and ``expected`` are lists of tuples (already canonical)."""
    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for x, y in zip(actual, expected):
        assert len(x) == len(y)
        assert all(values_equal(u, v) for u, v in zip(x, y)), f"{x} != {y} ({columns})"


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    for t in ("minute_bars", "constituent_lists", "stock_registry", "bar_files", "share_counts"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    return cols, [tuple(canon(v) for v in r) for r in res.fetchall()]


def assert_matches_sql(df, folder, sql):
    cols, expected = duckdb_rows(folder, sql)
    assert df.columns == cols, f"{df.columns} != {cols}"
    assert_same_rows(rows_of(df), expected, cols)
