"""Returns of index members, from the members that an index had at the time."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eodlake.functions.symbols import provider_share_class
from eodlake.functions.timefmt import trade_date, utc_date
from eodlake.operators.constituents import constituents_from_html
from eodlake.operators.util import window_join

# Days on which two members need a return before their correlation counts.
LEAST_SHARED_DAYS = 60

# Members whose histories a task compares with those of as many others.
BLOCK_MEMBERS = 64


def daily_returns(provider: DataFrame) -> DataFrame:
    """Each symbol's return from one trading day to its next: (ticker, trade_day, daily_return).

    A day's close is that of its latest bar; bars without a positive, finite close are left out.
    Bars are reduced to one per symbol and day before they are put in order.
    """
    usable = provider.where((F.col("Close") > 0) & (F.col("Close") < float("inf")))
    closes = usable.groupBy("ticker", trade_date("Date", "ticker").alias("trade_day")).agg(F.max_by("Close", "Date").alias("close"))
    before = F.lag("close").over(Window.partitionBy("ticker").orderBy("trade_day"))
    return closes.withColumn("before", before).where("before IS NOT NULL").select("ticker", "trade_day", (F.col("close") / F.col("before") - 1).alias("daily_return"))


def member_periods(pages: DataFrame, listed: DataFrame) -> DataFrame:
    """The members that each usable page names and the days on which it was the latest of its url.

    A page counts from the UTC day it was fetched until the next usable one is. Its symbols stand for the
    ``ticker`` in ``listed`` of the same text, or else for their dash form. Returns ``page_id``, ``url``, ``start_day``,
    ``end_day`` (exclusive; null for the latest page) and ``ticker``, which is null for a page of empty symbols.
    """
    found = constituents_from_html(pages).groupBy("page_id", "ticker").agg(F.count("*").alias("n"))
    by_time = Window.partitionBy("url").orderBy("fetched_at", "page_id")
    periods = (
        pages.select("page_id", "url", "fetched_at").join(found.select("page_id").distinct(), "page_id")
        .withColumns({"start_day": utc_date("fetched_at"), "end_day": F.lead(utc_date("fetched_at")).over(by_time)})
        .where("end_day IS NULL OR start_day < end_day").select("page_id", "url", "start_day", "end_day")
    )
    exact = listed.select("ticker").distinct().withColumn("is_listed", F.lit(True))
    named = found.where("ticker != ''").join(exact, "ticker", "left")
    named = named.select("page_id", F.when(F.col("is_listed"), F.col("ticker")).otherwise(provider_share_class(F.col("ticker"))).alias("ticker")).distinct()
    return periods.join(named, "page_id", "left")


def index_daily_returns(pages: DataFrame, provider: DataFrame) -> DataFrame:
    """Each index's equal-weighted return per trading day, over the members its page named by then.

    One row per url and day on which a member has a return: how many ``members`` the index had, how many
    were ``priced``, and the ``mean_return`` of these. Days before the first usable page have none.

    Members meet returns by ticker and month (see ``window_join``), and means are summed up before their
    exchange, so an index with very many members is never gathered in one task.
    """
    members = member_periods(pages, provider).where("ticker IS NOT NULL").checkpoint()
    sizes = members.groupBy("page_id").agg(F.count("*").alias("members"))
    open_end = F.coalesce("end_day", F.lit(dt.date(9999, 1, 1)))
    held = window_join(members.withColumn("end_day", open_end), daily_returns(provider), "ticker", "start_day", "end_day", "trade_day")
    means = held.groupBy("page_id", "url", "trade_day").agg(F.count("*").alias("priced"), F.avg("daily_return").alias("mean_return"))
    return means.join(sizes, "page_id").select("url", F.col("trade_day").alias("trade_date"), "members", "priced", "mean_return")


def _closest(rows: pd.DataFrame) -> pd.DataFrame:
    """Each member's closest peer among those of another block, or of its own if there is only one."""
    days = np.unique(np.concatenate(rows["days"].to_numpy()))
    series = np.full((len(rows), len(days)), np.nan)
    for values, own_days, own in zip(series, rows["days"], rows["daily_returns"]):
        values[np.searchsorted(days, own_days)] = own
    has, block, tickers = ~np.isnan(series), rows["block"].to_numpy(), rows["ticker"].to_numpy()
    found = []
    for k in range(len(rows)):
        others = np.flatnonzero(block != block[k] if rows["left"].iat[0] != rows["right"].iat[0] else np.arange(len(rows)) != k)
        shared = has[others] & has[k]
        n = shared.sum(axis=1)
        others, shared, n = (x[n >= LEAST_SHARED_DAYS] for x in (others, shared, n))
        if not len(others):
            continue
        sides, first = [], shared.argmax(axis=1)
        for values in (np.broadcast_to(series[k], shared.shape), series[others]):
            varies = (shared & (values != values[np.arange(len(others)), first][:, None])).any(axis=1)
            mean = np.where(shared, values, 0).sum(axis=1) / n
            sides.append((varies, np.where(shared, values - mean[:, None], 0)))
        (x_varies, x), (y_varies, y) = sides
        counts = x_varies & y_varies
        if counts.any():
            x, y, others, n = x[counts], y[counts], others[counts], n[counts]
            correlation = (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
            best = correlation.argmax()
            found.append((rows["url"].iat[k], tickers[k], tickers[others[best]], correlation[best], n[best]))
    return pd.DataFrame(found, columns=["url", "ticker", "peer", "correlation", "days"])


def index_member_peers(pages: DataFrame, provider: DataFrame) -> DataFrame:
    """For every current member of an index, the fellow member whose daily returns move most closely with its own.

    Returns ``url``, ``ticker``, ``peer``, their Pearson ``correlation`` and the ``days`` on which both have
    a return. Pairs with fewer than ``LEAST_SHARED_DAYS`` such days, or with a side that never varies on them,
    don't count; members without a pair that does have no row.

    Members are hashed into blocks of about ``BLOCK_MEMBERS``. A task compares two blocks and hands on each
    member's best peer there, so it holds the history of two blocks, however many members an index has.
    """
    members = member_periods(pages, provider).where("end_day IS NULL AND ticker IS NOT NULL").select("url", "ticker").checkpoint()
    returns = daily_returns(provider.join(members.select("ticker").distinct(), "ticker", "left_semi"))
    series = returns.groupBy("ticker").agg(F.collect_list(F.struct(F.unix_date("trade_day").alias("day"), "daily_return")).alias("series"))
    sizes = members.groupBy(F.col("url").alias("index")).agg(F.ceil(F.count("*") / BLOCK_MEMBERS).cast("int").alias("blocks"))
    blocked = members.join(sizes, F.col("url").eqNullSafe(F.col("index"))).withColumn("block", F.pmod(F.xxhash64("ticker"), "blocks").cast("int"))
    pairs = (
        blocked.join(series, "ticker").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("url", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "block", "ticker",
                F.col("series.day").alias("days"), F.col("series.daily_return").alias("daily_returns"))
    )
    best = pairs.groupBy("url", "left", "right").applyInPandas(_closest, "url string, ticker string, peer string, correlation double, days long")
    closest = best.groupBy("url", "ticker").agg(F.max_by(F.struct("peer", "correlation", "days"), "correlation").alias("best"))
    return closest.select("url", "ticker", "best.*")
