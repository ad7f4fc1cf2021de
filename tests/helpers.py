"""Comparison of Spark results with reference SQL run on DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import duckdb

JSON_COLUMNS = {"decision_details", "doc", "json_payload"}


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duck(folder_path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in sorted(os.listdir(folder_path)):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            path = os.path.join(folder_path, name)
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, column: str):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return value.normalize() + 0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, str) and column in JSON_COLUMNS:
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    return value


def _key(row):
    return tuple((v is None, "" if v is None else repr(type(v)), v if v is not None else 0) for v in row)


def rows_of(columns, rows):
    out = [tuple(_norm(v, c) for v, c in zip(r, columns)) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df):
    cols = df.columns
    return cols, rows_of(cols, [tuple(r) for r in df.collect()])


def duck_rows(con, sql):
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rows_of(cols, rel.fetchall())


def assert_same(df, con, sql, check_columns=True):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    if check_columns:
        assert s_cols == d_cols, (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    mismatch = [(a, b) for a, b in zip(s_rows, d_rows) if a != b]
    assert not mismatch, mismatch[:3]
