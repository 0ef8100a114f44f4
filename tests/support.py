"""Helpers shared by the tests: a local session and result comparison with DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame

PROJECT_TABLES = ("requests", "log_lines", "request_fields", "log_archives")


def data_dir(scale: str) -> str:
    """Folder of a scale's tables, under ``$TEST_DATA_DIR`` (no default on purpose)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str, tables=PROJECT_TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        if os.path.exists(path) or path.endswith("*.parquet"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _normal(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_normal(v) for v in row) for row in rows), key=_key)


def assert_same_rows(df: DataFrame, folder: str, sql: str, rel: float = 1e-9) -> int:
    """Spark result equals the DuckDB result as a multiset (same column names, floats within ``rel``)."""
    expected_cols, expected = duckdb_rows(folder, sql)
    got = df.collect()
    assert df.columns == expected_cols, (df.columns, expected_cols)
    got_n, exp_n = normalise([tuple(r) for r in got]), normalise(expected)
    assert len(got_n) == len(exp_n), (len(got_n), len(exp_n))
    for a, b in zip(got_n, exp_n):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)
    return len(got_n)
