"""Comparison helpers: results as bags of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb


def norm(value):
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 9)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def duck(tables_dir: str):
    con = duckdb.connect()
    for name in ("responses", "locations", "archive_obs", "run_log"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def spark_bag(df, columns=None):
    columns = columns or df.columns
    return Counter(tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def duck_bag(con, sql, columns):
    rel = con.sql(sql)
    idx = [rel.columns.index(c) for c in columns]
    return Counter(tuple(norm(row[i]) for i in idx) for row in rel.fetchall())


def assert_same_bag(left: Counter, right: Counter):
    if left != right:
        only_left = left - right
        only_right = right - left
        raise AssertionError(
            f"bags differ: {sum(only_left.values())} rows only on the left, e.g. {list(only_left)[:3]}; "
            f"{sum(only_right.values())} only on the right, e.g. {list(only_right)[:3]}"
        )
