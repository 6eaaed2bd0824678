"""Shared fixtures: one local Spark session, the test data folder, DuckDB views."""

from __future__ import annotations

import math
import os
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

from marketlens.plans.reference_sql import RAW_TABLES


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 exports (no default)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .appName("marketlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    """The small export with NULLs, repeated rows and repeated keys, beside the sf folders."""
    return os.path.join(data_root(), "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the export's tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (datetime, date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, round(x, 4) if isinstance(x, float) else x) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual: list, expected: list, ordered: bool = False) -> None:
    """Rows equal as multisets (or in order), floats to 1e-9 relative."""
    a = [tuple(_norm(x) for x in r) for r in actual]
    e = [tuple(_norm(x) for x in r) for r in expected]
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_key), sorted(e, key=_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"row {i}: {ra} vs {re_}"
        assert all(_close(x, y) for x, y in zip(ra, re_)), f"row {i}: {ra} != {re_}"
