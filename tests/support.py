"""Comparing result sets from Spark and DuckDB, ignoring row order."""

from __future__ import annotations

import datetime
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (pd.Timestamp, datetime.date)):
        # DuckDB hands dates to pandas as midnight timestamps; compare both as timestamps.
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df):
    return _sorted(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql):
    # Plain Python rows keep NaN apart from NULL, which a pandas frame would merge.
    return _sorted(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same_rows(df, con, sql):
    """The Spark frame and the DuckDB statement give the same rows, in any order."""
    got, want = spark_rows(df), duck_rows(con, sql)
    if got != want:
        extra = sorted(set(got) - set(want), key=str)[:5]
        missing = sorted(set(want) - set(got), key=str)[:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)}; unexpected {extra}; missing {missing}")
