"""Comparing results: a DuckDB connection over the test tables, and equality of rows whatever their order."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from quotacast.schemas import TABLES


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table under ``root`` registered as a view under its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", value)
    if isinstance(value, decimal.Decimal):
        return ("num", float(value))
    if isinstance(value, int) and not isinstance(value, bool):
        return ("num", float(value))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value)
    if isinstance(value, (list, tuple)):
        return ("seq", tuple(_norm(v) for v in value))
    if isinstance(value, dict):
        return ("map", tuple(sorted((k, _norm(v)) for k, v in value.items())))
    if value is None:
        return ("null",)
    return ("val", value)


def _sort_key(row):
    return tuple(
        (x[0], round(x[1], 4)) if x[0] == "num" else tuple(str(p) for p in x) for x in row
    )


def _close(a, b, rel: float) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    if a[0] == "seq":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    return a == b


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


def assert_same_frames(got_df, expected_df, rel: float = 1e-9) -> None:
    """Two DataFrames hold the same multiset of rows, doubles compared with a relative tolerance."""
    assert list(got_df.columns) == list(expected_df.columns), (got_df.columns, expected_df.columns)
    got, expected = rows_of_spark(got_df), rows_of_spark(expected_df)
    assert len(got) == len(expected), (len(got), len(expected))
    got.sort(key=_sort_key)
    expected.sort(key=_sort_key)
    for g, e in zip(got, expected):
        assert len(g) == len(e) and all(_close(x, y, rel) for x, y in zip(g, e)), (g, e)


def assert_same_rows(df, con, sql: str, rel: float = 1e-9) -> None:
    """The Spark result equals the SQL result as a multiset of rows, with column names in the same order."""
    columns, expected = rows_of_duck(con, sql)
    assert list(df.columns) == list(columns), (df.columns, columns)
    got = rows_of_spark(df)
    assert len(got) == len(expected), (len(got), len(expected))
    got.sort(key=_sort_key)
    expected.sort(key=_sort_key)
    for g, e in zip(got, expected):
        assert len(g) == len(e) and all(_close(x, y, rel) for x, y in zip(g, e)), (g, e)
