"""Shared fixtures: one local Spark session, DuckDB over the input tables, and helpers
that compare result rows as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from eodlake.session import build_session

TABLES = [
    "provider_bars", "bronze_bars", "silver_bars", "gold_prices",
    "symbol_requests", "default_universe", "listing_pages", "run_manifests", "provider_responses",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def data_dir() -> str:
    return data_root()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        app_name="eodlake-tests",
        master="local[*]",
        shuffle_partitions=8,
        extra={
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            # Materialized, so DuckDB's Parquet statistics never decide a NaN filter.
            con.execute(f"CREATE TABLE {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else norm(float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return norm(tuple(v))
    return v


def multiset(rows) -> list:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(frame, con, sql):
    expected = con.execute(sql).fetchall()
    names = [d[0] for d in con.description]
    assert frame.columns == names
    assert multiset(frame.collect()) == multiset(expected)
