"""Bag comparison of a Spark result with a DuckDB check query."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of_spark(df, digits: int = 9):
    return [tuple(_norm(v, digits) for v in row) for row in df.collect()]


def rows_of_duck(con, sql: str, digits: int = 9):
    return [tuple(_norm(v, digits) for v in row) for row in con.execute(sql).fetchall()]


def assert_same_bag(spark_df, con, sql: str, digits: int = 9):
    got = rows_of_spark(spark_df, digits)
    want = rows_of_duck(con, sql, digits)
    names = [d[0] for d in con.execute(sql).description]
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    cg, cw = Counter(got), Counter(want)
    if cg != cw:
        extra = list((cg - cw).elements())[:5]
        missing = list((cw - cg).elements())[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; unexpected {extra}; missing {missing}")
