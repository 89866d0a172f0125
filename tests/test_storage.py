"""Round trips through storage: rerun isolation, appends, merges and stream restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from eodlake import schemas
from eodlake.plans import curate
from eodlake.streaming.curate_stream import curate_available_now

UTC = dt.timezone.utc


def _bronze_rows(spark, tickers, load_date, close=1.0, ts_offset=0):
    rows = []
    for t in tickers:
        ts = dt.datetime(2025, 1, 2, 5, tzinfo=UTC) + dt.timedelta(microseconds=ts_offset)
        rows.append((ts, 1.0, 1.0, 1.0, close, 10, 0.0, 0.0, t, f"{load_date}T01:00:00+00:00", load_date))
    return spark.createDataFrame(rows, schemas.BRONZE)


def _silver(spark, rows, load_date="2025-03-01"):
    schema = "date date, ticker string, open double, high double, low double, close double, volume double, load_ts string"
    return spark.createDataFrame(rows, schema).withColumn("load_date", F.lit(load_date))


CLEAN = [(dt.date(2025, 1, 2), "A", 1.0, 2.0, 0.5, 1.5, 10.0, "t1"), (dt.date(2025, 1, 3), "A", 1.0, 2.0, 0.5, 1.6, 11.9, "t1")]


def test_stream_restart_neither_loses_nor_repeats_rows(spark, tmp_path):
    source = tmp_path / "landed"
    out, ckpt = str(tmp_path / "silver"), str(tmp_path / "ckpt")
    _bronze_rows(spark, ["A", "B"], dt.date(2025, 2, 1)).write.parquet(str(source / "batch1"))
    first = curate_available_now(spark, str(source / "*"), out, ckpt)
    assert first.count() == 2
    assert curate_available_now(spark, str(source / "*"), out, ckpt).count() == 2
    _bronze_rows(spark, ["C"], dt.date(2025, 2, 2)).write.parquet(str(source / "batch2"))
    final = curate_available_now(spark, str(source / "*"), out, ckpt)
    assert sorted((r["ticker"], r["load_date"]) for r in final.collect()) == [
        ("A", dt.date(2025, 2, 1)), ("B", dt.date(2025, 2, 1)), ("C", dt.date(2025, 2, 2))
    ]


def _requests(spark, rows):
    schema = "request_id long, requested_at timestamp, tickers string, start_date string, end_date string, interval string"
    return spark.createDataFrame(rows, schema)


def _made_up_fetch(ticker, start_date, end_date, interval):
    """A stand-in provider made up for the test: two bars per symbol, none for X."""
    import pandas as pd

    if ticker == "X":
        return None
    index = pd.DatetimeIndex(
        [pd.Timestamp(start_date, tz="UTC"), pd.Timestamp(start_date, tz="UTC") + pd.Timedelta(days=1)], name="Date"
    )
    return pd.DataFrame({"Open": [1.0, 2.0], "High": [1.0, 2.0], "Low": [1.0, 2.0], "Close": [1.0, 2.0],
                         "Volume": [5, 6]}, index=index)


def test_command_line_runs_a_job(spark, data_dir, tmp_path):
    from eodlake.__main__ import available_jobs, main

    assert "bronze_load_catalog" in available_jobs()
    out = str(tmp_path / "catalog")
    assert main(["bronze_load_catalog", f"{data_dir}/sf0.001", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_snapshot_files_keep_ticker_date_order(spark, data_dir, tmp_path):
    import glob

    import pyarrow.parquet as pq

    from eodlake.sources.tables import read_table

    root = str(tmp_path / "silver")
    used, snapshot = curate.curate_silver(spark, read_table(spark, f"{data_dir}/sf0.01", "bronze_bars"), root)
    files = glob.glob(f"{root}/load_date={used}/*.parquet")
    assert files
    total = 0
    for f in files:
        rows = pq.read_table(f, columns=["ticker", "date"]).to_pylist()
        keys = [(r["ticker"], r["date"]) for r in rows]
        assert keys == sorted(keys)
        total += len(rows)
    assert total == snapshot.count()
