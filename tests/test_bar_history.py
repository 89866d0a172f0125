"""Bar versions, rebased histories and weekly bars on small tables worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from eodlake.operators.bar_history import price_versions, rebased_price_history, weekly_monthly_bars
from eodlake.operators.bronze_ops import bronze_latest_version

BRONZE = "ticker string, date timestamp, open double, high double, low double, close double, volume long, load_ts string, load_date date"
PROVIDER = "ticker string, Date timestamp, Open double, High double, Low double, Close double, Volume long"


def day(n: int, month: int = 1) -> dt.date:
    return dt.date(2025, month, n)


def at(n: int, hour: int = 5) -> dt.datetime:
    return dt.datetime(2025, 1, n, hour, tzinfo=dt.timezone.utc)


def bar(ticker, n, close, load, hour=5, run="08:00:00", volume=1):
    return (ticker, at(n, hour), close, close, close, close, volume, f"2025-02-{load:02d}T{run}+00:00", day(load, 2))


@pytest.fixture
def bronze(spark):
    nan = float("nan")
    return spark.createDataFrame(
        [
            bar("A", 2, 10.0, 1), bar("A", 2, 10.0, 2), bar("A", 2, 5.0, 4), bar("A", 2, 10.0, 5), bar("A", 2, 10.0, 5),
            bar("A", 3, nan, 1), bar("A", 3, nan, 2), bar("A", 3, None, 4), bar("A", 3, None, 5, volume=None),
            # A later run of the same day replaces the bar, and so does a later timestamp of one run.
            bar("B", 2, 1.0, 1), bar("B", 2, 2.0, 1, run="09:00:00"), bar("B", 2, 3.0, 1, hour=15, run="09:00:00"),
        ],
        BRONZE,
    )


def test_versions_change_with_the_values_only(bronze):
    found = sorted(((r.ticker, r.date.day, r.valid_from.day, r.valid_to and r.valid_to.day, str(r.close), r.loads) for r in price_versions(bronze).collect()))
    assert found == [
        ("A", 2, 1, 4, "10.0", 2), ("A", 2, 4, 5, "5.0", 1), ("A", 2, 5, None, "10.0", 1),
        ("A", 3, 1, 4, "nan", 2), ("A", 3, 4, 5, "None", 1), ("A", 3, 5, None, "None", 1),
        ("B", 2, 1, None, "3.0", 1),
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_versions_as_of_a_day_are_the_history_known_then(spark, data_dir, folder):
    bars = spark.read.parquet(f"{data_dir}/{folder}/bronze_bars.parquet")
    versions = price_versions(bars).cache()
    loads = sorted(r.load_date for r in bars.select("load_date").distinct().collect())
    values = ["ticker", "date", "open", "high", "low", "close", "volume"]
    for known in (loads[0], loads[len(loads) // 2], loads[-1]):
        then = versions.where((versions.valid_from <= known) & (versions.valid_to.isNull() | (versions.valid_to > known))).select(values)
        expected = bronze_latest_version(bars.where(bars.load_date <= known)).select(values)
        assert then.count() == expected.count()
        assert then.exceptAll(expected).isEmpty()
    versions.unpersist()


def test_rebased_closes_join_loads_without_a_jump(spark):
    rows = [
        # The second load is adjusted for a split: it has half the prices.
        bar("A", 2, 100.0, 1), bar("A", 3, 110.0, 1), bar("A", 6, 121.0, 1),
        bar("A", 6, 60.5, 2), bar("A", 7, 66.0, 2),
        # No load has both the 7th and the 9th, and unusable closes are as good as none.
        bar("A", 9, 70.0, 3), bar("A", 8, 0.0, 3), bar("A", 7, float("nan"), 3), bar("A", 10, None, 3), bar("A", 10, float("inf"), 4),
    ]
    found = {r.date.day: (r.close, round(r.rebased_close, 9), r.chain_end.day) for r in rebased_price_history(spark.createDataFrame(rows, BRONZE)).collect()}
    assert found == {2: (100.0, 50.0, 7), 3: (110.0, 55.0, 7), 6: (60.5, 60.5, 7), 7: (66.0, 66.0, 7), 9: (70.0, 70.0, 9)}


def test_a_load_that_skips_a_day_gives_no_step_over_it(spark):
    rows = [bar("A", 2, 10.0, 5), bar("A", 6, 20.0, 5), bar("A", 2, 1.0, 1), bar("A", 3, 3.0, 1)]
    found = {r.date.day: (r.close, r.rebased_close, r.chain_end.day) for r in rebased_price_history(spark.createDataFrame(rows, BRONZE)).collect()}
    assert found[6] == (20.0, 20.0, 6)
    assert found[3] == (3.0, 3.0, 3)
    assert found[2] == (10.0, pytest.approx(1.0), 3)


def test_weeks_pass_over_missing_prices_by_column(spark):
    nan = float("nan")
    rows = [
        ("X", at(6), nan, 9.0, 4.0, 5.0, None), ("X", at(7), 6.0, nan, nan, nan, 10), ("X", at(7), 6.0, nan, nan, nan, 10),
        ("X", at(8), 1.0, 50.0, 1.0, 1.0, 99), ("X", at(8, 15), 7.0, 8.0, 3.0, None, 5), ("X", at(13), nan, nan, nan, nan, None),
        ("Y.HK", dt.datetime(2025, 1, 5, 16, tzinfo=dt.timezone.utc), 1.0, 1.0, 1.0, 1.0, 1),
    ]
    found = {(r.ticker, r.interval, r.period_start): tuple(r)[3:] for r in weekly_monthly_bars(spark.createDataFrame(rows, PROVIDER)).collect()}
    assert found == {
        ("X", "1wk", day(6)): (6.0, 9.0, 3.0, 5.0, 15, 3),
        ("X", "1wk", day(13)): (None, None, None, None, None, 1),
        ("X", "1mo", day(1)): (6.0, 9.0, 3.0, 5.0, 15, 4),
        ("Y.HK", "1wk", day(6)): (1.0, 1.0, 1.0, 1.0, 1, 1),
        ("Y.HK", "1mo", day(1)): (1.0, 1.0, 1.0, 1.0, 1, 1),
    }


def test_empty_tables_give_no_rows(spark):
    empty = spark.createDataFrame([], BRONZE)
    assert price_versions(empty).isEmpty() and rebased_price_history(empty).isEmpty()
    assert weekly_monthly_bars(spark.createDataFrame([], PROVIDER)).isEmpty()
