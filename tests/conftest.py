"""Shared fixtures: one local Spark session and DuckDB views over the tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest

from tagcast.session import build_session
from tagcast.sources.tables import TABLES


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", app_name="tagcast-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def duck(sf_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf_dir}/{name}.parquet')")
    yield con
    con.close()


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for col in out.columns:
        series = out[col]
        if pd.api.types.is_datetime64_any_dtype(series):
            if getattr(series.dt, "tz", None) is not None:
                series = series.dt.tz_convert("UTC").dt.tz_localize(None)
            out[col] = series.astype("datetime64[us]")
    return out


def _missing(value) -> bool:
    if value is None or value is pd.NaT or value is pd.NA:
        return True
    return isinstance(value, float) and math.isnan(value)


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str],
                        rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Compare two result frames by key, numbers within a tolerance."""
    actual, expected = _normalise(actual), _normalise(expected)
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    if keys:
        actual = actual.sort_values(keys).reset_index(drop=True)
        expected = expected.sort_values(keys).reset_index(drop=True)
    for col in actual.columns:
        for i, (a, e) in enumerate(zip(actual[col].tolist(), expected[col].tolist())):
            a_missing = _missing(a)
            e_missing = _missing(e)
            if a_missing or e_missing:
                assert a_missing and e_missing, (col, i, a, e, actual.iloc[i].to_dict())
            elif isinstance(a, float) or isinstance(e, float):
                assert math.isclose(float(a), float(e), rel_tol=rel, abs_tol=abs_tol), (col, i, a, e)
            else:
                assert a == e, (col, i, a, e, actual.iloc[i].to_dict())


def spark_frame(df) -> pd.DataFrame:
    return df.toPandas()
