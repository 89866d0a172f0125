"""Exports and estimates checked by brute force: JSON records and approximate counts."""

from __future__ import annotations

import json
import math

import pyarrow.parquet as pq
import pytest

from eodlake.plans import jobs
from eodlake.sources.tables import read_table

FOLDERS = ["sf0.1", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_symbol_estimate_within_five_percent(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    exact = {}
    for row in pq.read_table(f"{tables}/bronze_bars.parquet", columns=["load_date", "ticker"]).to_pylist():
        exact.setdefault(row["load_date"], set()).add(row["ticker"])
    got = {r["load_date"]: r["approx_tickers"] for r in jobs.approx_distinct_symbols_per_load(spark, tables).collect()}
    assert set(got) == set(exact)
    for day, tickers in exact.items():
        assert abs(got[day] - len(tickers)) <= 0.05 * len(tickers)


def _clean(v):
    return None if v is None or (isinstance(v, float) and (math.isnan(v) or math.isinf(v))) else v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_records_hold_every_key_and_value(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    expected = list(
        (
            r["load_date"],
            (r["date"].isoformat() if r["date"] else None, r["ticker"], *(_clean(r[c]) for c in
             ["open", "high", "low", "close", "volume"]), r["load_ts"]),
        )
        for r in pq.read_table(f"{tables}/silver_bars.parquet").to_pylist()
    )
    rows = []
    for r in jobs.records_to_json(spark, tables).collect():
        obj = json.loads(r["record"])
        assert list(sorted(obj)) == sorted(["date", "ticker", "open", "high", "low", "close", "volume", "load_ts"])
        rows.append((r["load_date"], tuple(obj[k] for k in ["date", "ticker", "open", "high", "low", "close", "volume", "load_ts"])))
    assert sorted(rows, key=repr) == sorted(expected, key=repr)
