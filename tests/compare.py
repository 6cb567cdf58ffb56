"""Helpers that compare a Spark result with the same result stated in SQL."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

from campusflow.sources.schemas import SCHEMAS, SIDE_SCHEMAS


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in SCHEMAS | SIDE_SCHEMAS:
        path = os.path.join(base, f"{table}.parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, datetime.datetime):
        v = pd.Timestamp(v)
    elif isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, np.ndarray):
        return tuple(_norm_value(x) for x in v.tolist())
    if hasattr(v, "item") and not isinstance(v, (bytes, str)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    if hasattr(v, "tolist"):
        return tuple(_norm_value(x) for x in v.tolist())
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df = df[columns]
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    columns = list(got.columns)
    assert sorted(columns) == sorted(want.columns), (columns, list(want.columns))
    a, b = rows(got, columns), rows(want, columns)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"\n got {x}\nwant {y}"
    return len(a)
