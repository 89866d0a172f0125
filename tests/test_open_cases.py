"""Hand-worked cases: tables kept as folders, open-ended windows, unfinished appends,
character references, live fetches and other edges."""

from __future__ import annotations

import datetime as dt
import html
import logging
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from eodlake.functions.numeric import differs_relative
from eodlake.operators import bronze_ops, quality
from eodlake.plans import jobs
from eodlake.sources.tables import read_table
from tests.conftest import multiset

REQUESTS = "request_id long, requested_at timestamp, tickers string, start_date string, end_date string, interval string"


def bar(ticker: str, day: dt.date) -> tuple:
    """A made-up bar stamped with New York's midnight in winter."""
    return ticker, dt.datetime(day.year, day.month, day.day, 5, tzinfo=dt.timezone.utc), 1.0, 1.0, 1.0, float(day.day), 10, 0.0, 0.0


@pytest.fixture(scope="module")
def provider(spark):
    rows = [bar(t, dt.date(2024, 1, d)) for t in ("AAAA", "BBBB") for d in range(2, 12)]
    return spark.createDataFrame(rows, "ticker string, Date timestamp, Open double, High double, Low double, Close double, Volume long, Dividends double, Stock_Splits double")


@pytest.fixture(scope="module")
def universe(spark):
    return spark.createDataFrame([(1, "AAAA")], "pos long, ticker string")


def asked(spark, *rows):
    clock = dt.datetime(2026, 1, 5, 12, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(k, clock + dt.timedelta(minutes=k), *row) for k, row in enumerate(rows)], REQUESTS)


def test_stream_equals_batch_for_a_file_and_a_folder(spark, data_dir, tmp_path):
    expected = multiset(jobs.curate_all_loads(spark, f"{data_dir}/sf0.001").select("ticker", "date", "close", "load_date").collect())
    folder = str(tmp_path / "tables")
    read_table(spark, f"{data_dir}/sf0.001", "bronze_bars").repartition(3).write.parquet(f"{folder}/bronze_bars.parquet")
    assert expected
    for tables in (f"{data_dir}/sf0.001", folder):
        streamed = jobs.curate_stream_available_now(spark, tables)
        assert multiset(streamed.select("ticker", "date", "close", "load_date").collect()) == expected


def test_curated_loads_have_few_files(spark, data_dir):
    written = jobs.curate_all_loads(spark, f"{data_dir}/sf0.01")
    files = written.select("load_date", F.input_file_name().alias("file")).distinct().groupBy("load_date").count()
    loads = files.count()
    assert files.agg(F.sum("count")).first()[0] <= loads + 2 * 8


def test_small_edges(spark):
    silver = spark.createDataFrame([("2024-01-02", "A"), ("2024-01-02", "B")], "load_date string, ticker string")
    assert [(r.rows, r.failed_check) for r in quality.quality_report_all_snapshots(silver).collect()] == [(2, "columns")]
    pairs = spark.createDataFrame([(float("inf"), float("inf")), (float("inf"), 100.0), (1.0, 1.0), (1.0, 2.0)], "a double, b double")
    assert [r[0] for r in pairs.select(differs_relative(F.col("a"), F.col("b"))).collect()] == [False, True, False, True]


def test_manifest_findings(spark):
    a, b, c = (dt.date(2024, 1, d) for d in (1, 2, 3))
    bronze = spark.createDataFrame([(a, "X"), (a, "X"), (a, "Y"), (b, "X")], "load_date date, ticker string")
    manifests = spark.createDataFrame([(a, ["X", "Z", None]), (a, None), (c, ["X"])], "load_date date, uploaded array<string>")
    found = bronze_ops.manifest_findings(bronze, manifests).collect()
    assert {tuple(r) for r in found} == {(a, "Y", "not_in_manifest"), (a, "Z", "not_landed"), (b, "X", "no_manifest"), (c, "X", "not_landed")}
