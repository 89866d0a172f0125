"""Operators over landed bronze loads: load summaries, duplicates, versions, drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eodlake.functions.numeric import is_missing, missing_changed
from eodlake.functions.timefmt import (
    exchange_clock_time,
    is_exchange_midnight,
    parse_iso_instant,
    truncate_to_millis,
    utc_date,
)
from eodlake.operators.util import broadcast_if_small

# Relative error target of the distinct-symbol sketch (HyperLogLog++).
APPROX_DISTINCT_RSD = 0.01


def latest_bronze_load(bronze: DataFrame) -> DataFrame:
    """One row: the greatest load_date over all tickers together (null when empty)."""
    return bronze.agg(F.max("load_date").alias("latest_load_date"))


LATEST_BRONZE_LOAD_SQL = "SELECT max(load_date) AS latest_load_date FROM bronze_bars"


def bronze_load_catalog(bronze: DataFrame) -> DataFrame:
    """Per load: rows, distinct tickers, bar span, distinct runs and missing closes.

    Rows are first reduced, map-side, to one row per (load, ticker, run); the distinct
    counts then run over that small table instead of expanding every bar.
    """
    per_run = bronze.groupBy("load_date", "ticker", "load_ts").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("date").alias("lo"),
        F.max("date").alias("hi"),
        F.count_if(is_missing(F.col("close"))).alias("nc"),
    )
    return per_run.groupBy("load_date").agg(
        F.sum("n").alias("rows"),
        F.count_distinct("ticker").alias("tickers"),
        F.min("lo").alias("first_bar"),
        F.max("hi").alias("last_bar"),
        F.count_distinct("load_ts").alias("runs"),
        F.sum("nc").alias("null_close"),
    )


BRONZE_LOAD_CATALOG_SQL = """
SELECT load_date, count(*) AS rows, count(DISTINCT ticker) AS tickers,
       min(date) AS first_bar, max(date) AS last_bar, count(DISTINCT load_ts) AS runs,
       count(*) FILTER (WHERE close IS NULL OR (CAST(close AS VARCHAR) LIKE '%nan')) AS null_close
FROM bronze_bars GROUP BY load_date
"""


def bronze_symbol_catalog(bronze: DataFrame) -> DataFrame:
    """Per ticker over all loads: loads, runs, rows, bar span and its newest load.

    Rows are reduced map-side to one per (ticker, load, run) first, so a ticker with a
    long landed history is combined before any exchange.
    """
    per_run = bronze.groupBy("ticker", "load_date", "load_ts").agg(
        F.count(F.lit(1)).alias("n"), F.min("date").alias("lo"), F.max("date").alias("hi")
    )
    return per_run.groupBy("ticker").agg(
        F.count_distinct("load_date").alias("loads"),
        F.count(F.lit(1)).alias("runs"),
        F.sum("n").alias("rows"),
        F.min("lo").alias("first_bar"),
        F.max("hi").alias("last_bar"),
        F.max("load_date").alias("latest_load_date"),
    )


BRONZE_SYMBOL_CATALOG_SQL = """
SELECT ticker, count(DISTINCT load_date) AS loads, count(DISTINCT (load_date, load_ts)) AS runs,
       count(*) AS rows, min(date) AS first_bar, max(date) AS last_bar, max(load_date) AS latest_load_date
FROM bronze_bars GROUP BY ticker
"""


def approx_distinct_symbols_per_load(bronze: DataFrame, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """Per load, a HyperLogLog++ estimate of its distinct tickers; mergeable map-side."""
    return bronze.groupBy("load_date").agg(
        F.approx_count_distinct("ticker", rsd).cast("double").alias("approx_tickers")
    )


def bronze_duplicate_bars(bronze: DataFrame) -> DataFrame:
    """Bars held more than once within one load, with their count of distinct value tuples.

    Exact copies collapse map-side in the partial aggregate on (bar, values) before any
    exchange, so a bar repeated many times never reaches one task as raw rows; the
    per-bar totals then come from the reduced rows.
    """
    key = ["load_date", "ticker", "date"]
    values = ["open", "high", "low", "close", "volume"]
    per_value = bronze.groupBy(*key, *values).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_value.groupBy(*key)
        .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("distinct_values"))
        .where(F.col("copies") > 1)
    )


BRONZE_DUPLICATE_BARS_SQL = """
WITH v AS (
  SELECT load_date, ticker, date, open, high, low, close, volume, count(*) AS n
  FROM bronze_bars GROUP BY ALL
)
SELECT load_date, ticker, date, CAST(sum(n) AS BIGINT) AS copies, count(*) AS distinct_values
FROM v GROUP BY load_date, ticker, date HAVING sum(n) > 1
"""


def bronze_latest_version(bronze: DataFrame) -> DataFrame:
    """One current history: per ticker and UTC trade day, the bar of the newest load.

    Newest means greatest load_date, then load_ts instant, then bar timestamp. A
    ``max_by`` aggregate reduces the rows of a key before the one exchange.
    """
    cols = ["ticker", "open", "high", "low", "close", "volume", "load_ts", "load_date"]
    ordering = F.struct(
        F.col("load_date"),
        parse_iso_instant(F.col("load_ts")),
        F.col("load_ts"),
        F.col("date"),
    )
    picked = (
        bronze.withColumn("trade_day", utc_date(F.col("date")))
        .groupBy("ticker", "trade_day")
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), ordering).alias("row"))
    )
    return picked.select(
        F.col("trade_day").alias("date"),
        *[F.col(f"row.{c}").alias(c) for c in cols],
    )


BRONZE_LATEST_VERSION_SQL = """
SELECT date, ticker, open, high, low, close, volume, load_ts, load_date FROM (
  SELECT CAST(timezone('UTC', date) AS DATE) AS date, ticker, open, high, low, close, volume,
         load_ts, load_date,
         row_number() OVER (PARTITION BY ticker, CAST(timezone('UTC', date) AS DATE)
                            ORDER BY load_date DESC, CAST(load_ts AS TIMESTAMPTZ) DESC,
                                     load_ts DESC, date DESC) AS rn
  FROM bronze_bars)
WHERE rn = 1
"""


def bronze_restatements(bronze: DataFrame) -> DataFrame:
    """Bars whose close changed from one load to the next.

    A bar is (ticker, exact timestamp). Its loads, each counted once, are ordered by
    load_date then load_ts; a row is reported when the close differs from the previous
    load's by more than 1e-9 relative, or exactly one of the two is missing. The window
    is partitioned by the bar itself, so no partition grows beyond a bar's loads; exact
    repeats within a load collapse map-side before the window's exchange.
    """
    per_load = bronze.groupBy("ticker", "date", "load_date", "load_ts").agg(F.first("close").alias("close"))
    w = Window.partitionBy("ticker", "date").orderBy(
        "load_date", parse_iso_instant(F.col("load_ts")), "load_ts"
    )
    with_prev = per_load.select(
        "ticker",
        "date",
        "load_date",
        "close",
        F.lag("load_date").over(w).alias("prev_load_date"),
        F.lag("close").over(w).alias("prev_close"),
    )
    return with_prev.where(
        F.col("prev_load_date").isNotNull() & missing_changed(F.col("close"), F.col("prev_close"))
    ).select("ticker", "date", "load_date", "prev_load_date", "close", "prev_close")


BRONZE_RESTATEMENTS_SQL = """
WITH l AS (
  SELECT ticker, date, load_date, load_ts, any_value(close) AS close
  FROM bronze_bars GROUP BY ticker, date, load_date, load_ts
), p AS (
  SELECT ticker, date, load_date, close,
         lag(load_date) OVER w AS prev_load_date, lag(close) OVER w AS prev_close
  FROM l WINDOW w AS (PARTITION BY ticker, date ORDER BY load_date, CAST(load_ts AS TIMESTAMPTZ), load_ts)
)
SELECT ticker, date, load_date, prev_load_date, close, prev_close FROM p
WHERE prev_load_date IS NOT NULL AND (
  CASE WHEN (close IS NULL OR (CAST(close AS VARCHAR) LIKE '%nan')) AND (prev_close IS NULL OR (CAST(prev_close AS VARCHAR) LIKE '%nan')) THEN false
       WHEN (close IS NULL OR (CAST(close AS VARCHAR) LIKE '%nan')) OR (prev_close IS NULL OR (CAST(prev_close AS VARCHAR) LIKE '%nan')) THEN true
       ELSE abs(close - prev_close) > 1e-9 * greatest(abs(close), abs(prev_close)) END)
"""


def session_stamped_bars(bronze: DataFrame) -> DataFrame:
    """Bars stamped at a local time other than midnight: taken while a session was open."""
    return bronze.where(~is_exchange_midnight(F.col("date"), F.col("ticker"))).select(
        "ticker",
        "load_date",
        "date",
        exchange_clock_time(F.col("date"), F.col("ticker")).alias("local_time"),
        "volume",
    )


SESSION_STAMPED_BARS_SQL = """
WITH z AS (
  SELECT *, timezone(CASE WHEN ticker LIKE '%.HK' THEN 'Asia/Hong_Kong' WHEN ticker LIKE '%.L'
                     THEN 'Europe/London' ELSE 'America/New_York' END, date) AS local_ts
  FROM bronze_bars)
SELECT ticker, load_date, date, strftime(local_ts, '%H:%M:%S.%g') AS local_time, volume
FROM z WHERE local_ts <> date_trunc('day', local_ts)
"""


def same_day_reruns(bronze: DataFrame) -> DataFrame:
    """Load days run more than once: per run, tickers and rows it carries, and the last run."""
    per_ticker = bronze.groupBy("load_date", "load_ts", "ticker").agg(F.count(F.lit(1)).alias("n"))
    per_run = per_ticker.groupBy("load_date", "load_ts").agg(
        F.count(F.lit(1)).alias("tickers"), F.sum("n").alias("rows")
    )
    w = Window.partitionBy("load_date")
    ordering = F.struct(parse_iso_instant(F.col("load_ts")), F.col("load_ts"))
    return (
        per_run.withColumn("_runs", F.count(F.lit(1)).over(w))
        .withColumn("_last", F.max(ordering).over(w))
        .where(F.col("_runs") > 1)
        .select("load_date", "load_ts", "tickers", "rows", (ordering == F.col("_last")).alias("last_run"))
    )


SAME_DAY_RERUNS_SQL = """
WITH r AS (
  SELECT load_date, load_ts, count(DISTINCT ticker) AS tickers, count(*) AS rows
  FROM bronze_bars GROUP BY load_date, load_ts
), m AS (
  SELECT load_date, count(*) AS runs, max(CAST(load_ts AS TIMESTAMPTZ)) AS last_ts FROM r GROUP BY load_date
)
SELECT r.load_date, r.load_ts, r.tickers, r.rows, CAST(r.load_ts AS TIMESTAMPTZ) = m.last_ts AS last_run
FROM r JOIN m USING (load_date) WHERE m.runs > 1
"""


def completeness_check(bronze: DataFrame, universe: DataFrame) -> DataFrame:
    """Per load: universe size, universe symbols present in the load, and those missing.

    Bronze is first reduced to distinct (load_date, ticker) pairs with a partial
    aggregate; the universe is broadcast only after its size is checked.
    """
    symbols = universe.select("ticker").distinct()
    universe_rows = universe.count()
    pairs = bronze.select("load_date", "ticker").distinct()
    side, _, small = broadcast_if_small(symbols)
    present = pairs.join(side, "ticker", "left_semi").groupBy("load_date").agg(
        F.count(F.lit(1)).alias("present")
    )
    loads = bronze.select("load_date").distinct()
    return (
        loads.join(present, "load_date", "left")
        .select(
            "load_date",
            F.lit(universe_rows).cast("long").alias("universe"),
            F.coalesce(F.col("present"), F.lit(0)).cast("long").alias("present"),
        )
        .withColumn("missing", F.col("universe") - F.col("present"))
    )


COMPLETENESS_CHECK_SQL = """
WITH u AS (SELECT count(*) AS n FROM default_universe),
p AS (
  SELECT load_date, count(DISTINCT ticker) AS present FROM bronze_bars
  WHERE ticker IN (SELECT ticker FROM default_universe) GROUP BY load_date
)
SELECT l.load_date, u.n AS universe, coalesce(p.present, 0) AS present,
       u.n - coalesce(p.present, 0) AS missing
FROM (SELECT DISTINCT load_date FROM bronze_bars) l CROSS JOIN u LEFT JOIN p USING (load_date)
"""


def bronze_provider_drift(bronze: DataFrame, provider: DataFrame) -> DataFrame:
    """Per load and ticker: matched bars and the range of landed close / provider close.

    Both sides keep only valid closes. The provider side collapses exact repeats of
    (ticker, millisecond timestamp, close) map-side; matched bars are reduced per
    (load_date, ticker, date) before the small per-ticker aggregate.
    """
    prov = (
        provider.where(F.col("Close").isNotNull() & ~F.isnan("Close"))
        .select("ticker", truncate_to_millis(F.col("Date")).alias("date"), F.col("Close").alias("pclose"))
        .distinct()
    )
    landed = bronze.where(F.col("close").isNotNull() & ~F.isnan("close")).select(
        "load_date", "ticker", "date", "close"
    )
    pairs = landed.join(prov, ["ticker", "date"]).withColumn("ratio", F.try_divide("close", "pclose"))
    per_bar = pairs.groupBy("load_date", "ticker", "date").agg(
        F.min("ratio").alias("lo"), F.max("ratio").alias("hi")
    )
    return per_bar.groupBy("load_date", "ticker").agg(
        F.count(F.lit(1)).alias("matched"),
        F.min("lo").alias("min_ratio"),
        F.max("hi").alias("max_ratio"),
    )


BRONZE_PROVIDER_DRIFT_SQL = """
WITH p AS (
  SELECT DISTINCT ticker, date_trunc('millisecond', "Date") AS date, "Close" AS pclose
  FROM provider_bars WHERE "Close" IS NOT NULL AND NOT (CAST("Close" AS VARCHAR) LIKE '%nan')
), b AS (
  SELECT DISTINCT load_date, ticker, date, close FROM bronze_bars
  WHERE close IS NOT NULL AND NOT (CAST(close AS VARCHAR) LIKE '%nan')
)
SELECT b.load_date, b.ticker, count(DISTINCT b.date) AS matched,
       min(b.close / p.pclose) AS min_ratio, max(b.close / p.pclose) AS max_ratio
FROM b JOIN p ON b.ticker = p.ticker AND b.date = p.date
GROUP BY b.load_date, b.ticker
"""


def audit_manifests(bronze: DataFrame, manifests: DataFrame) -> DataFrame:
    """Check each load day's manifest against the bronze rows of that day.

    Per load_date with a manifest: the symbols its last run uploaded, how many of those
    have no bronze rows that day (should be 0), the symbols landed that day, and how
    many landed symbols the manifest does not name as uploaded (earlier runs of the day
    can leave such symbols; a last run that re-fetched them replaces them). Bronze is
    reduced to distinct (load_date, ticker) pairs before it meets the manifests.
    """
    landed = bronze.select("load_date", "ticker").distinct().withColumn("landed", F.lit(True))
    uploaded = manifests.select("load_date", F.explode("uploaded").alias("ticker")).withColumn(
        "uploaded", F.lit(True)
    )
    days = manifests.select("load_date").distinct()
    both = landed.join(uploaded, ["load_date", "ticker"], "full").join(days, "load_date", "left_semi")
    figures = both.groupBy("load_date").agg(
        F.count_if(F.col("uploaded").isNotNull()).alias("uploaded"),
        F.count_if(F.col("uploaded").isNotNull() & F.col("landed").isNull()).alias("uploaded_missing"),
        F.count_if(F.col("landed").isNotNull()).alias("landed"),
        F.count_if(F.col("landed").isNotNull() & F.col("uploaded").isNull()).alias("landed_not_in_manifest"),
    )
    names = ["uploaded", "uploaded_missing", "landed", "landed_not_in_manifest"]
    return days.join(figures, "load_date", "left").select(
        "load_date", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in names]
    )


def manifest_findings(bronze: DataFrame, manifests: DataFrame) -> DataFrame:
    """Every symbol on which a load day's manifests and its landed bars disagree.

    ``not_landed``: named as uploaded without bars that day. ``not_in_manifest``: landed, but no
    manifest of that day names it. ``no_manifest``: landed on a day without a manifest.
    """
    landed = bronze.select("load_date", "ticker").distinct().withColumn("landed", F.lit(True))
    named = manifests.select("load_date", F.explode("uploaded").alias("ticker")).where("ticker IS NOT NULL").distinct()
    days = manifests.select("load_date", F.lit(True).alias("has_manifest")).distinct()
    both = landed.join(named.withColumn("named", F.lit(True)), ["load_date", "ticker"], "full").where("landed IS NULL OR named IS NULL")
    finding = F.when(F.col("landed").isNull(), "not_landed").when(F.col("has_manifest").isNull(), "no_manifest").otherwise("not_in_manifest")
    return both.join(days, "load_date", "left").select("load_date", "ticker", finding.alias("finding"))


MANIFEST_FINDINGS_SQL = """
WITH landed AS (SELECT DISTINCT load_date, ticker FROM bronze_bars),
named AS (SELECT DISTINCT load_date, unnest(uploaded) AS ticker FROM run_manifests)
SELECT load_date, ticker, 'not_landed' AS finding FROM (SELECT * FROM named WHERE ticker IS NOT NULL EXCEPT SELECT * FROM landed)
UNION ALL
SELECT load_date, ticker, CASE WHEN load_date IN (SELECT load_date FROM run_manifests) THEN 'not_in_manifest' ELSE 'no_manifest' END
FROM (SELECT * FROM landed EXCEPT SELECT * FROM named)
"""
