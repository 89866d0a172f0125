"""Provider columns that no schema names, from the provider to bronze and back."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F
from eodlake.plans import jobs
from eodlake.sources.tables import read_table
from tests.conftest import multiset


def test_extras_of_the_provider_table(spark, data_dir, tmp_path):
    for folder in ("sf0.001", "odd"):
        provider = read_table(spark, f"{data_dir}/{folder}", "provider_bars")
        expected = [
            (r.ticker, r.Date.replace(microsecond=r.Date.microsecond // 1000 * 1000), name, r[name])
            for r in provider.collect() for name in ("Dividends", "Stock_Splits") if r[name] is not None
        ]
        found = jobs.provider_extra_columns(spark, f"{data_dir}/{folder}")
        assert expected and multiset(found.collect()) == multiset(expected)
        tables = str(tmp_path / folder)
        more = provider.withColumns({"Capital Gains.x`y": F.col("Close") * 2, "load_ts": F.lit(7)})
        more.write.parquet(f"{tables}/provider_bars.parquet")
        wider = jobs.provider_extra_columns(spark, tables)
        assert multiset(wider.where("name IN ('Dividends', 'Stock_Splits')").collect()) == multiset(expected)
        assert multiset(wider.where("name = 'load_ts'").select("value").collect()) == multiset([(7.0,)] * provider.count())
        gains = wider.where(F.col("name") == "Capital Gains.x`y").select("ticker", "value").collect()
        assert multiset(gains) == multiset((r.ticker, r.Close * 2) for r in provider.collect() if r.Close is not None)
