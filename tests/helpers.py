"""Comparing a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return round(float(v), digits)
    except ImportError:
        pass
    return v


def rows_of(records: Sequence[Sequence], digits: int) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, columns: Sequence[str] | None = None) -> list[tuple]:
    cols = list(columns or df.columns)
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def duck_rows(con, sql: str, columns: Sequence[str]) -> list[tuple]:
    rel = con.sql(sql)
    frame = rel.fetchall()
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in frame]


def assert_same(spark_df, con, sql: str, columns: Sequence[str] | None = None, digits: int = 6):
    cols = list(columns or spark_df.columns)
    got = rows_of(spark_rows(spark_df, cols), digits)
    want = rows_of(duck_rows(con, sql, cols), digits)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6), (g, w)
            else:
                assert a == b, (g, w)
