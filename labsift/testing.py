"""Comparing a Spark result with the same result computed by DuckDB.

Rows are compared as multisets after normalizing values: arrays and structs become
tuples, floats are rounded to 12 significant digits (measures agree to rounding, not
always to the last bit), NaN equals NaN.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

from pyspark.sql import DataFrame, Row

TABLES = ("lab_results", "battery_lists", "mining_runs", "mined_itemsets", "result_messages")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0 or math.isinf(v):
            return v
        return float(f"{v:.12g}")
    if isinstance(v, Decimal):
        return _norm(float(v))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def duckdb_rows(folder: str, sql: str, tables: tuple[str, ...] = TABLES) -> tuple[list[str], list[tuple]]:
    """Run `sql` in a fresh in-process DuckDB with each table of `folder` as a view."""
    import duckdb

    con = duckdb.connect()
    try:
        for t in tables:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def compare(df: DataFrame, folder: str, sql: str) -> tuple[bool, str]:
    """(equal, message) for a Spark result and reference SQL on the same folder."""
    cols, expected = duckdb_rows(folder, sql)
    got = df.collect()
    if list(df.columns) != cols:
        return False, f"columns differ: spark {df.columns} vs sql {cols}"
    a, b = normalized(got), normalized(expected)
    if a == b:
        return True, f"{sum(a.values())} rows equal"
    only_spark = list((a - b).elements())[:3]
    only_sql = list((b - a).elements())[:3]
    return False, (
        f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; "
        f"only in spark {only_spark}; only in sql {only_sql}"
    )
