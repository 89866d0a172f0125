"""Histories over many loads or days: bar versions, one adjustment basis, weekly and monthly bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodlake.functions.numeric import is_missing
from eodlake.functions.timefmt import parse_iso_instant, trade_date, utc_date

_VALUES = ["open", "high", "low", "close", "volume"]


def _bars_by_load(bronze: DataFrame, values: list[str]) -> DataFrame:
    """One row per ticker, UTC day and load: the bar of the load's last run, then its latest timestamp."""
    last = F.struct(parse_iso_instant(F.col("load_ts")), F.col("load_ts"), F.col("date"))
    return (
        bronze.groupBy("ticker", utc_date("date").alias("day"), "load_date")
        .agg(F.max_by(F.struct(*values), last).alias("bar"))
    )


def price_versions(bronze: DataFrame) -> DataFrame:
    """Every bar as it was known over time, so that a backtest sees no later correction.

    A version lasts from its first load to the load that brings other values (``valid_to``, null for the
    current one); ``loads`` counts the loads that hold it. Loads without the bar don't end a version, and
    values that come back after a change begin a new one. Null equals null and NaN equals NaN.

    To read prices as of a day, keep ``valid_from <= day AND (valid_to IS NULL OR valid_to > day)``.
    The windows hold the loads of one bar only, so a symbol with most of the rows spreads over its days.
    """
    by_load = Window.partitionBy("ticker", "day").orderBy("load_date")
    all_loads = Window.partitionBy("ticker", "day")
    counted = _bars_by_load(bronze, _VALUES).select(
        "*",
        F.row_number().over(by_load).alias("number"),
        F.count(F.lit(1)).over(all_loads).alias("total"),
        F.lag("bar").over(by_load).alias("before"),
    )
    first = counted.where((F.col("number") == 1) | ~F.col("bar").eqNullSafe(F.col("before")))
    return first.select(
        "ticker",
        F.col("day").alias("date"),
        F.col("load_date").alias("valid_from"),
        F.lead("load_date").over(by_load).alias("valid_to"),
        *(F.col("bar")[name].alias(name) for name in _VALUES),
        (F.coalesce(F.lead("number").over(by_load), F.col("total") + 1) - F.col("number")).cast("long").alias("loads"),
    )


PRICE_VERSIONS_SQL = """
WITH bars AS (
  SELECT ticker, CAST(timezone('UTC', date) AS DATE) AS day, load_date, open, high, low, close, volume
  FROM bronze_bars
  QUALIFY row_number() OVER (PARTITION BY ticker, day, load_date ORDER BY CAST(load_ts AS TIMESTAMPTZ) DESC, load_ts DESC, date DESC) = 1
),
marked AS (
  SELECT *, coalesce((open, high, low, close, volume) IS DISTINCT FROM lag((open, high, low, close, volume)) OVER w
                     OR lag(load_date) OVER w IS NULL, true) AS changed
  FROM bars WINDOW w AS (PARTITION BY ticker, day ORDER BY load_date)
),
numbered AS (SELECT *, sum(CAST(changed AS INT)) OVER (PARTITION BY ticker, day ORDER BY load_date) AS version FROM marked),
versions AS (
  SELECT ticker, day AS date, min(load_date) AS valid_from, arg_min((open, high, low, close, volume), load_date) AS bar, count(*) AS loads
  FROM numbered GROUP BY ticker, day, version
)
SELECT ticker, date, valid_from, lead(valid_from) OVER (PARTITION BY ticker, date ORDER BY valid_from) AS valid_to,
       bar[1] AS open, bar[2] AS high, bar[3] AS low, bar[4] AS close, bar[5] AS volume, loads
FROM versions
"""


def rebased_price_history(bronze: DataFrame) -> DataFrame:
    """One close per ticker and UTC day on a single adjustment basis, over loads that were adjusted differently.

    ``close`` is that of the newest load with a positive, finite close for the day. ``rebased_close``
    carries the basis of the last day back in time: each step from one day to the day before is taken from
    the newest load that holds both, so no return mixes two loads. Where no load has both days, a
    new chain begins; ``chain_end`` names the last day of a row's chain, on which both closes agree.

    Loads are reduced to one row per ticker and day before a ticker's days are put in order.
    """
    usable = _bars_by_load(bronze, ["close"]).select("ticker", "day", "load_date", F.col("bar.close").alias("close"))
    usable = usable.where(~F.isnan("close") & (F.col("close") > 0) & (F.col("close") < float("inf")))
    in_load = Window.partitionBy("ticker", "load_date").orderBy("day")
    steps = usable.select("*", F.lead(F.struct("day", "close")).over(in_load).alias("next"))
    # The ticker's next day is the earliest that any load has after this one, if a load has both.
    nearest = F.when(F.col("next").isNotNull(), F.struct(-F.unix_date("next.day"), F.col("load_date")))
    days = steps.groupBy("ticker", "day").agg(
        F.max_by("close", "load_date").alias("close"),
        F.max_by(F.struct("close", "next"), nearest).alias("step"),
    )
    backwards = Window.partitionBy("ticker").orderBy(F.desc("day"))
    later = days.select("*", F.lag(F.struct("day", "close")).over(backwards).alias("later"))
    linked = F.coalesce(F.col("step.next.day") == F.col("later.day"), F.lit(False))
    chained = later.select("*", linked.alias("linked"), F.sum((~linked).cast("int")).over(backwards).alias("chain"))
    # How far the step differs from the one between the two newest closes: by nothing within a load.
    factor = (F.col("step.close") / F.col("close")) * (F.col("later.close") / F.col("step.next.close"))
    chain = Window.partitionBy("ticker", "chain").orderBy(F.desc("day"))
    shift = F.sum(F.when(F.col("linked"), F.log(factor)).otherwise(0.0)).over(chain)
    return chained.select(
        "ticker", F.col("day").alias("date"), "close", (F.col("close") * F.exp(shift)).alias("rebased_close"), F.first("day").over(chain).alias("chain_end")
    )


REBASED_PRICE_HISTORY_SQL = """
WITH RECURSIVE bars AS (
  SELECT * FROM (
    SELECT ticker, CAST(timezone('UTC', date) AS DATE) AS day, load_date, close FROM bronze_bars
    QUALIFY row_number() OVER (PARTITION BY ticker, day, load_date ORDER BY CAST(load_ts AS TIMESTAMPTZ) DESC, load_ts DESC, date DESC) = 1)
  WHERE close > 0 AND CAST(close AS VARCHAR) NOT IN ('nan', 'inf')
),
days AS (
  SELECT ticker, day, arg_max(close, load_date) AS close, row_number() OVER (PARTITION BY ticker ORDER BY day DESC) AS k
  FROM bars GROUP BY ticker, day
),
steps AS (
  SELECT d.ticker, d.k, arg_max(a.close / b.close, a.load_date) AS ratio
  FROM days d JOIN days e ON e.ticker = d.ticker AND e.k = d.k - 1
  JOIN bars a ON a.ticker = d.ticker AND a.day = d.day
  JOIN bars b ON b.ticker = e.ticker AND b.day = e.day AND b.load_date = a.load_date
  GROUP BY ALL
),
joined AS (SELECT d.*, s.ratio FROM days d LEFT JOIN steps s USING (ticker, k)),
walk AS (
  SELECT ticker, k, day, close, close AS rebased_close, day AS chain_end FROM joined WHERE k = 1
  UNION ALL
  SELECT j.ticker, j.k, j.day, j.close, coalesce(w.rebased_close * j.ratio, j.close),
         CASE WHEN j.ratio IS NULL THEN j.day ELSE w.chain_end END
  FROM walk w JOIN joined j ON j.ticker = w.ticker AND j.k = w.k + 1
)
SELECT ticker, day AS date, close, rebased_close, chain_end FROM walk
"""


def _present(name: str, value: Column | str) -> Column:
    """``value`` where the price ``name`` is there, else null."""
    return F.when(~is_missing(F.col(name)), F.col(value) if isinstance(value, str) else value)


def weekly_monthly_bars(provider: DataFrame) -> DataFrame:
    """Weekly (``1wk``, from Monday) and monthly (``1mo``) bars built from daily ones.

    A bar's day is its trading day at the exchange; of several bars of a day the latest counts. A missing
    price is passed over in its own column only, so a week's open is its first open there is. ``days``
    counts trading days, those without prices too. ``period_start`` may be a day without trade.

    Bars become one row per day first; both periods are then summed up before the exchange.
    """
    prices = ["Open", "High", "Low", "Close", "Volume"]
    daily = (
        provider.groupBy("ticker", trade_date("Date", "ticker").alias("day"))
        .agg(F.max_by(F.struct(*prices), F.col("Date")).alias("bar"))
        .select("ticker", "day", "bar.*")
    )
    periods = F.array(
        *(F.struct(F.lit(interval).alias("interval"), F.trunc("day", unit).alias("period_start")) for interval, unit in (("1wk", "week"), ("1mo", "month")))
    )
    return (
        daily.select("*", F.inline(periods))
        .groupBy("ticker", "interval", "period_start")
        .agg(
            F.min_by("Open", _present("Open", "day")).alias("open"),
            F.max(_present("High", "High")).alias("high"),
            F.min(_present("Low", "Low")).alias("low"),
            F.max_by("Close", _present("Close", "day")).alias("close"),
            F.sum("Volume").alias("volume"),
            F.count(F.lit(1)).alias("days"),
        )
    )


WEEKLY_MONTHLY_BARS_SQL = """
WITH daily AS (
  SELECT ticker, CAST(timezone(CASE WHEN ticker LIKE '%.HK' THEN 'Asia/Hong_Kong' WHEN ticker LIKE '%.L' THEN 'Europe/London'
                               ELSE 'America/New_York' END, "Date") AS DATE) AS day,
         CASE WHEN CAST("Open" AS VARCHAR) NOT LIKE '%nan' THEN "Open" END AS o, CASE WHEN CAST("High" AS VARCHAR) NOT LIKE '%nan' THEN "High" END AS h,
         CASE WHEN CAST("Low" AS VARCHAR) NOT LIKE '%nan' THEN "Low" END AS l, CASE WHEN CAST("Close" AS VARCHAR) NOT LIKE '%nan' THEN "Close" END AS c,
         "Volume" AS v
  FROM provider_bars QUALIFY row_number() OVER (PARTITION BY ticker, day ORDER BY "Date" DESC) = 1
),
periods AS (
  SELECT *, '1wk' AS interval, CAST(date_trunc('week', day) AS DATE) AS period_start FROM daily
  UNION ALL SELECT *, '1mo', CAST(date_trunc('month', day) AS DATE) FROM daily
)
SELECT ticker, interval, period_start, arg_min(o, day) AS open, max(h) AS high, min(l) AS low, arg_max(c, day) AS close,
       CAST(sum(v) AS BIGINT) AS volume, count(*) AS days
FROM periods GROUP BY ticker, interval, period_start
"""
