"""Plan the requests that fill the holes in bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eodlake.functions.timefmt import exchange_group, trade_date


def backfill_plan(universe: DataFrame, bronze: DataFrame) -> DataFrame:
    """Each unbroken run of trading days that bronze lacks for a ticker of the universe.

    An exchange's calendar is every trading day on which any of its symbols has a bronze row, in any
    load; a row without prices counts too. ``start_date`` is the first missed day, ``end_date`` the
    date after the last, as requests take it, and ``days`` counts the missed days. A ticker
    that never landed misses the whole calendar.

    Days are numbered per exchange, so a run is a jump between the numbers of two days that a ticker
    has, or before the first and after the last. Nothing is spread out over the calendar: each
    ticker costs one row per day it has, and bars are reduced to these before any exchange.
    """
    held = bronze.select("ticker", trade_date("date", "ticker").alias("day")).distinct().withColumn("exchange", exchange_group(F.col("ticker")))
    days = held.select("exchange", "day").distinct()
    by_day = Window.partitionBy("exchange").orderBy("day")
    calendar = days.withColumn("number", F.row_number().over(by_day))
    # Day 0 stands before the calendar; every ticker of the universe ends on the day after it.
    ends = calendar.groupBy("exchange").agg((F.max("number") + 1).alias("number"))
    tickers = universe.select("ticker").distinct().withColumn("exchange", exchange_group(F.col("ticker")))
    known = held.join(universe.select("ticker"), "ticker", "left_semi").join(calendar, ["exchange", "day"]).select("exchange", "ticker", "number")
    marks = known.unionByName(tickers.join(ends, "exchange").select("exchange", "ticker", "number"))
    before = F.lag("number", 1, 0).over(Window.partitionBy("exchange", "ticker").orderBy("number"))
    holes = marks.withColumn("before", before).where("number - before > 1").select(
        "exchange", "ticker", (F.col("before") + 1).alias("first"), (F.col("number") - 1).alias("last")
    )
    first = calendar.select("exchange", F.col("number").alias("first"), F.col("day").alias("start_date"))
    last = calendar.select("exchange", F.col("number").alias("last"), F.date_add("day", 1).alias("end_date"))
    return holes.join(first, ["exchange", "first"]).join(last, ["exchange", "last"]).select(
        "ticker", "start_date", "end_date", (F.col("last") - F.col("first") + 1).cast("long").alias("days")
    )


BACKFILL_PLAN_SQL = """
WITH k AS (
  SELECT DISTINCT ticker, CASE WHEN ticker LIKE '%.HK' THEN 'HK' WHEN ticker LIKE '%.L' THEN 'L' ELSE 'US' END AS g,
         CAST(timezone(CASE WHEN ticker LIKE '%.HK' THEN 'Asia/Hong_Kong' WHEN ticker LIKE '%.L' THEN 'Europe/London'
                       ELSE 'America/New_York' END, date) AS DATE) AS day
  FROM bronze_bars
),
c AS (SELECT g, day, row_number() OVER (PARTITION BY g ORDER BY day) AS number FROM (SELECT DISTINCT g, day FROM k)),
u AS (SELECT DISTINCT ticker, CASE WHEN ticker LIKE '%.HK' THEN 'HK' WHEN ticker LIKE '%.L' THEN 'L' ELSE 'US' END AS g FROM default_universe),
missed AS (
  SELECT u.ticker, c.day, c.number - row_number() OVER (PARTITION BY u.ticker ORDER BY c.day) AS island
  FROM u JOIN c USING (g) WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.ticker = u.ticker AND k.day = c.day)
)
SELECT ticker, min(day) AS start_date, max(day) + 1 AS end_date, count(*) AS days FROM missed GROUP BY ticker, island
"""
