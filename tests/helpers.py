"""Comparison helpers for tests: rows as plain, hashable Python values."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

from pyspark.sql import Row


def plain(value):
    """A hashable, engine-neutral form of a value: structs and lists become tuples."""
    if isinstance(value, Row):
        return tuple(plain(v) for v in value)
    if isinstance(value, dict):
        return tuple(plain(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(plain(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, decimal.Decimal):
        return value
    return value


def bag(rows) -> Counter:
    return Counter(tuple(plain(v) for v in row) for row in rows)


def duckdb_rows(root: str, sql: str):
    """Run ``sql`` in DuckDB with every table of ``root`` registered as a view."""
    import os

    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(root, name)}')")
    return con.execute(sql).fetchall()


def assert_same_bag(spark_rows, other_rows, limit: int = 5) -> None:
    left, right = bag(spark_rows), bag(other_rows)
    only_left, only_right = left - right, right - left
    assert not only_left and not only_right, (
        f"only in Spark ({sum(only_left.values())}): {list(only_left)[:limit]}\n"
        f"only in reference ({sum(only_right.values())}): {list(only_right)[:limit]}"
    )
