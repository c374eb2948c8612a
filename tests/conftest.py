"""Shared fixtures: one local Spark session and DuckDB views over the source tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest
from pyspark.sql import SparkSession

SOURCE_TABLES = ["aqi_csv_rows", "aqi_updates", "aqi_pages", "city_codes", "weather_payloads", "questions"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("hazeline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck_for(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _sort_key(row):
    return tuple((x is None, repr(x) if not isinstance(x, float) else f"{x:.6e}") for x in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_of(df):
    out = []
    for r in df.collect():
        out.append(tuple(_norm(x) for x in r))
    return out


def assert_same_rows(spark_df, duck_rows, columns=None, rel=1e-9):
    """Compare a Spark result with reference rows as multisets (floats with a tolerance)."""
    if columns is not None:
        assert spark_df.columns == list(columns)
    got = sorted(rows_of(spark_df), key=_sort_key)
    want = sorted([tuple(_norm(x) for x in r) for r in duck_rows], key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert _close(g, w, rel), f"{g} != {w}"


def assert_matches_sql(spark_df, sql, base, rel=1e-9):
    con = duck_for(base)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    assert_same_rows(spark_df, res.fetchall(), columns=cols, rel=rel)
