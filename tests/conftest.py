"""Shared fixtures: one local Spark session, the table folders and a DuckDB
connection with every panel table registered as a view under its name."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ["zones", "grid_wide", "series_catalog", "meter_readings",
          "forecast_log", "model_updates", "anomaly_reviews"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    s = (SparkSession.builder.master("local[8]").appName("panelwatch-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.ui.enabled", "false")
         .config("spark.driver.memory", "8g")
         .config("spark.sql.execution.arrow.pyspark.enabled", "true")
         .getOrCreate())
    yield s


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder")
    return path


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(base, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = pd.to_datetime(s)
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "tzinfo"):
            out[c] = pd.to_datetime(s, utc=True).dt.tz_localize(None)
    return out


def to_pandas(df) -> pd.DataFrame:
    return _norm(df.toPandas())


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, key: list[str],
                        rel: float = 1e-7, abs_tol: float = 1e-6) -> None:
    """Equal row sets on ``key`` and equal values (floats within tolerance,
    NULL equal to NULL)."""
    got, want = _norm(got), _norm(want)
    assert sorted(got.columns) == sorted(want.columns), (got.columns, want.columns)
    assert len(got) == len(want), f"rows {len(got)} != {len(want)}"
    g = got.sort_values(key).reset_index(drop=True)
    w = want[got.columns].sort_values(key).reset_index(drop=True)
    assert not g.duplicated(key).any(), "duplicate keys"
    for c in got.columns:
        a, b = g[c], w[c]
        na, nb = a.isna().to_numpy(), b.isna().to_numpy()
        assert (na == nb).all(), f"NULL mismatch in {c}: {int((na != nb).sum())} rows"
        a, b = a[~na], b[~nb]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            x, y = a.astype(float).to_numpy(), b.astype(float).to_numpy()
            bad = ~np.isclose(x, y, rtol=rel, atol=abs_tol)
            assert not bad.any(), f"{c}: {int(bad.sum())} values differ, e.g. {x[bad][:3]} vs {y[bad][:3]}"
        elif pd.api.types.is_datetime64_any_dtype(a):
            assert (pd.to_datetime(a).to_numpy() == pd.to_datetime(b).to_numpy()).all(), c
        else:
            assert (a.astype(str).to_numpy() == b.astype(str).to_numpy()).all(), c


def check_against_sql(spark_df, base: str, sql: str, key: list[str], **tol) -> None:
    con = duck(base)
    want = con.execute(sql).df()
    assert_frames_match(to_pandas(spark_df), want, key, **tol)


def isclose(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
