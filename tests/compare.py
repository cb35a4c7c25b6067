"""Multiset comparison of a Spark result with a reference SQL result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, digits)
    if isinstance(value, dt.datetime):
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "item"):
        return _norm(value.item(), digits)
    return value


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c], 6) for c in columns) for r in df.select(*columns).collect()]


def rows_of_sql(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i], 6) for i in idx) for r in cur.fetchall()]


def diff(spark_rows, sql_rows, limit: int = 5):
    a, b = Counter(spark_rows), Counter(sql_rows)
    only_spark = list((a - b).elements())[:limit]
    only_sql = list((b - a).elements())[:limit]
    return only_spark, only_sql


def assert_same_rows(df, con, sql, columns=None):
    columns = columns or df.columns
    got = rows_of_spark(df, columns)
    want = rows_of_sql(con, sql, columns)
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, (
        f"{len(got)} rows vs {len(want)} reference rows; "
        f"only in result: {only_spark}; only in reference: {only_sql}")
