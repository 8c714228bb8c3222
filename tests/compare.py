"""Comparison of Spark results with reference SQL run in DuckDB.

Rows are compared as multisets after rounding doubles to 9 significant
digits, so the comparison ignores row order and last-bit float noise.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from hearth.schemas import TABLES


def duckdb_rows(tables_dir: str, sql: str, names=tuple(TABLES)) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = rel.fetchall()
    con.close()
    return cols, rows


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_py"):
        return v.as_py()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    from decimal import Decimal
    if isinstance(v, Decimal):
        return norm(float(v))
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = multiset(spark_rows), multiset(duck_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {len(list((a - b).elements()))}: {only_a}\nsql-only {len(list((b - a).elements()))}: {only_b}"


def same(spark_rows, duck_rows) -> bool:
    return multiset(spark_rows) == multiset(duck_rows)
