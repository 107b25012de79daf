"""Comparing a DataFrame with rows from DuckDB or from plain Python, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from rapport.schemas import TABLES


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def duck_views(root: str):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def assert_same(df, rows, columns=None):
    got = df.collect()
    if columns is not None:
        assert list(df.columns) == list(columns)
    a, b = bag(got), bag(rows)
    only_spark = list((a - b).items())[:5]
    only_other = list((b - a).items())[:5]
    assert a == b, f"only in Spark: {only_spark}; only in expected: {only_other}"
