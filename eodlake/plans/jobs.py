"""Job entry points: each takes a session and the folder holding the input tables
(``{tables_dir}/{name}.parquet``) and returns the job's result as a DataFrame.

Jobs that write (ingest, curation, streaming) put their output in the folder ``storage``, or
else in a fresh one under the shared ``spark.checkpoint.dir``, and return what they wrote,
read back. Publishing always needs a ``storage`` that lasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.functions import records
from eodlake.operators import backfill, bar_history, bronze_ops, constituents, gold_ops, index_returns, provider_ops, quality, requests, silver_ops
from eodlake.plans import curate, ingest, publish, repair, validate
from eodlake.session import new_run_folder
from eodlake.sources import bronze, provider
from eodlake.sources.tables import (
    BRONZE_BARS,
    DEFAULT_UNIVERSE,
    GOLD_PRICES,
    LISTING_PAGES,
    PROVIDER_BARS,
    PROVIDER_RESPONSES,
    RUN_MANIFESTS,
    SILVER_BARS,
    SYMBOL_REQUESTS,
    is_folder,
    read_table,
    table_path,
)
from eodlake.streaming.curate_stream import curate_available_now
from eodlake.streaming.request_stream import silver_from_requests


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# Provider history


def standardize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider bars under bronze column names, extras passed through."""
    return provider_ops.standardize_columns(_t(spark, tables_dir, PROVIDER_BARS))


def history_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provider bars whose exchange trading day lies in the default run window."""
    return provider_ops.history_range(_t(spark, tables_dir, PROVIDER_BARS))


def exchange_trade_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each provider bar's UTC date and exchange trading day, flagged where they differ."""
    return provider_ops.exchange_trade_date(_t(spark, tables_dir, PROVIDER_BARS))


def corporate_action_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dividends and splits the provider reports, one per ticker, trading day and kind."""
    return provider_ops.corporate_action_events(_t(spark, tables_dir, PROVIDER_BARS))


def provider_history_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol: trading-day span, bars, gap bars and exact repeated rows."""
    return provider_ops.provider_history_profile(_t(spark, tables_dir, PROVIDER_BARS))


# Symbol requests


def _requests(spark, tables_dir):
    return (
        _t(spark, tables_dir, SYMBOL_REQUESTS),
        _t(spark, tables_dir, DEFAULT_UNIVERSE),
        _t(spark, tables_dir, PROVIDER_BARS),
    )


def stamp_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's run stamp: ISO load_ts and UTC load_date."""
    return ingest.stamp_load(_t(spark, tables_dir, SYMBOL_REQUESTS)).select("request_id", "load_ts", "load_date")


def normalize_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's cleaned symbol items in order, repeats kept."""
    return requests.normalize_symbols(_t(spark, tables_dir, SYMBOL_REQUESTS))


def parse_symbol_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's ordered, de-duplicated symbols, the default universe when it names none."""
    reqs, universe, _ = _requests(spark, tables_dir)
    return requests.parse_symbol_requests(reqs, universe)


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's symbol count and status before ingest."""
    reqs, universe, _ = _requests(spark, tables_dir)
    return requests.validate_requests(reqs, universe)


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every request, the provider's daily bars of its symbols within its window."""
    return requests.price_history(*_requests(spark, tables_dir))


def symbol_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request symbol flagged by whether the provider has a bar in its window."""
    return requests.symbol_coverage(*_requests(spark, tables_dir))


def share_class_fixups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested dot-form share classes the provider lists only in dash form."""
    return requests.share_class_fixups(*_requests(spark, tables_dir))


def unknown_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested symbols the provider never lists, with how often and when."""
    return requests.unknown_symbols(*_requests(spark, tables_dir))


def symbol_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per requested symbol: requests, default-universe requests and whether it is listed."""
    return requests.symbol_demand(*_requests(spark, tables_dir))


def universe_listing_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each default-universe symbol: listed or not, trading-day span and bars."""
    return requests.universe_listing_status(
        _t(spark, tables_dir, DEFAULT_UNIVERSE), _t(spark, tables_dir, PROVIDER_BARS)
    )


def load_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest each load day keeps, from that day's last run."""
    return ingest.load_manifest(*_requests(spark, tables_dir))


def ingest_bronze(
    spark: SparkSession,
    tables_dir: str,
    storage: str | None = None,
    symbols: str | None = None,
    start_date: str | None = None,
    end_date: str | None = None,
) -> DataFrame:
    """Replay every request into bronze and return the landed bronze.

    With ``symbols`` (comma-separated) or a window date, only a request for these is run, as of
    now; what it leaves open has the usual default.
    """
    requested, universe, provider = _requests(spark, tables_dir)
    if symbols or start_date or end_date:
        requested = ingest.request_now(spark, symbols, start_date, end_date)
    return ingest.ingest_bronze(spark, requested, universe, provider, storage or new_run_folder(spark, "bronze"))


def provider_extra_columns(spark: SparkSession, tables_dir: str, storage: str | None = None) -> DataFrame:
    """Land all that the provider returns as one load, and read its extra numbers back from bronze."""
    root = storage or new_run_folder(spark, "bronze-extras")
    load_ts = ingest.land_feed(spark, _t(spark, tables_dir, PROVIDER_BARS), root)
    extras = bronze.scan_extras(spark, root).where(F.col("load_ts") == load_ts)
    return extras.select("ticker", "date", "name", F.try_variant_get("value", "$", "double").alias("value")).where("value IS NOT NULL")


# Calls to a remote provider at once, unless the caller knows its rate limit.
CALLS_AT_ONCE = 8


def remote_price_fetch(spark: SparkSession, tables_dir: str, fetch: provider.Fetcher = provider.recorded_bars, calls_at_once: int = CALLS_AT_ONCE) -> DataFrame:
    """For every request, the bars a remote provider has at its interval, within its window.

    The provider is played back from its recorded answers; ``fetch`` gets them with every call.
    """
    requested, universe, _ = _requests(spark, tables_dir)
    answers = provider.newest_answers(_t(spark, tables_dir, PROVIDER_RESPONSES))
    return provider.remote_price_history(requested, universe, fetch, calls_at_once, answers)


def remote_ingest(
    spark: SparkSession, tables_dir: str, storage: str | None = None, fetch: provider.Fetcher = provider.recorded_bars, calls_at_once: int = CALLS_AT_ONCE
) -> DataFrame:
    """Run every request against the remote provider, land its bars and return what each run achieved."""
    requested, universe, _ = _requests(spark, tables_dir)
    answers = provider.newest_answers(_t(spark, tables_dir, PROVIDER_RESPONSES))
    return ingest.remote_ingest(spark, requested, universe, fetch, calls_at_once, storage or new_run_folder(spark, "bronze"), answers)


# Bronze loads


def latest_bronze_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest bronze load date over all tickers together."""
    return bronze_ops.latest_bronze_load(_t(spark, tables_dir, BRONZE_BARS))


def bronze_load_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bronze load: rows, symbols, bar span, runs and missing closes."""
    return bronze_ops.bronze_load_catalog(_t(spark, tables_dir, BRONZE_BARS))


def bronze_symbol_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker over all bronze loads: loads, runs, rows, bar span and newest load."""
    return bronze_ops.bronze_symbol_catalog(_t(spark, tables_dir, BRONZE_BARS))


def bronze_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars whose close changed from one load to the next."""
    return bronze_ops.bronze_restatements(_t(spark, tables_dir, BRONZE_BARS))


def bronze_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current history: per ticker and UTC day, the bar of the newest load."""
    return bronze_ops.bronze_latest_version(_t(spark, tables_dir, BRONZE_BARS))


def bronze_duplicate_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars held more than once within one load, with their distinct value tuples."""
    return bronze_ops.bronze_duplicate_bars(_t(spark, tables_dir, BRONZE_BARS))


def session_stamped_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bars stamped at a local time other than midnight, with that time."""
    return bronze_ops.session_stamped_bars(_t(spark, tables_dir, BRONZE_BARS))


def approx_distinct_symbols_per_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load, a HyperLogLog estimate of its distinct symbols."""
    return bronze_ops.approx_distinct_symbols_per_load(_t(spark, tables_dir, BRONZE_BARS))


def same_day_reruns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load days run more than once: per run, symbols, rows and the last run."""
    return bronze_ops.same_day_reruns(_t(spark, tables_dir, BRONZE_BARS))


def completeness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load: default-universe symbols present and missing."""
    return bronze_ops.completeness_check(
        _t(spark, tables_dir, BRONZE_BARS), _t(spark, tables_dir, DEFAULT_UNIVERSE)
    )


def bronze_provider_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load and ticker: landed close over current provider close, least and greatest."""
    return bronze_ops.bronze_provider_drift(
        _t(spark, tables_dir, BRONZE_BARS), _t(spark, tables_dir, PROVIDER_BARS)
    )


def backfill_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The requests that would fill every hole in bronze for the default universe."""
    return backfill.backfill_plan(_t(spark, tables_dir, DEFAULT_UNIVERSE), _t(spark, tables_dir, BRONZE_BARS))


# Curation


def curate_silver(spark: SparkSession, tables_dir: str, load_date: str | None = None, storage: str | None = None) -> DataFrame:
    """Curate the named or else the newest bronze load into silver; returns the snapshot."""
    root = storage or new_run_folder(spark, "silver")
    _, snapshot = curate.curate_silver(spark, _t(spark, tables_dir, BRONZE_BARS), root, load_date)
    return snapshot


def curate_silver_exchange_dates(
    spark: SparkSession, tables_dir: str, load_date: str | None = None, storage: str | None = None
) -> DataFrame:
    """Curate the named or else the newest bronze load dated by exchange day; returns the snapshot."""
    root = storage or new_run_folder(spark, "silver-exchange")
    _, snapshot = curate.curate_silver(spark, _t(spark, tables_dir, BRONZE_BARS), root, load_date, by_exchange_day=True)
    return snapshot


def curate_all_loads(spark: SparkSession, tables_dir: str, storage: str | None = None) -> DataFrame:
    """Curate every bronze load into its own snapshot; returns them."""
    root = storage or new_run_folder(spark, "silver-all")
    return curate.curate_all_loads(spark, _t(spark, tables_dir, BRONZE_BARS), root)


def curate_latest_per_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticker's bars from its own newest bronze load, curated."""
    return silver_ops.curate_latest_per_ticker(_t(spark, tables_dir, BRONZE_BARS))


def _stream_source(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """The folder to stream a table from, and which of its files.

    A folder of part files is streamed itself. A single file can't be a stream's source,
    so its folder is streamed and the other tables' files in there are left out.
    """
    path = table_path(tables_dir, name)
    return (path, None) if is_folder(spark, path) else (tables_dir, f"{name}.parquet")


def curate_stream_available_now(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed bronze table through curation into a fresh folder, then stop."""
    run, (source, only) = new_run_folder(spark, "silver-stream"), _stream_source(spark, tables_dir, BRONZE_BARS)
    return curate_available_now(spark, source, f"{run}/silver", f"{run}/checkpoint", file_glob=only)


def silver_from_request_stream(spark: SparkSession, tables_dir: str, storage: str | None = None) -> DataFrame:
    """Run the requests as a stream that keeps bronze and silver current; returns silver.

    With the same ``storage``, a later call goes on with the requests that have arrived since.
    """
    requested, universe, provider = _requests(spark, tables_dir)
    source, only = _stream_source(spark, tables_dir, SYMBOL_REQUESTS)
    arriving = spark.readStream.schema(requested.schema).option("pathGlobFilter", only or "*").parquet(source)
    return silver_from_requests(spark, arriving, universe, provider, storage or new_run_folder(spark, "request-stream"))


def manifest_bronze_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols on which a load day's manifests and its landed bars disagree."""
    return bronze_ops.manifest_findings(_t(spark, tables_dir, BRONZE_BARS), _t(spark, tables_dir, RUN_MANIFESTS))


# Silver snapshots


def latest_silver_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest well-formed silver snapshot name."""
    return quality.latest_well_formed(_t(spark, tables_dir, SILVER_BARS))


def silver_snapshot_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every silver snapshot: name check, rows, symbols, date span and runs."""
    return silver_ops.silver_snapshot_catalog(_t(spark, tables_dir, SILVER_BARS))


def silver_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each well-formed snapshot against the previous: symbols added and dropped, shared bars, restated closes."""
    return silver_ops.silver_snapshot_diff(_t(spark, tables_dir, SILVER_BARS))


def silver_scan(spark: SparkSession, tables_dir: str, load_date: str | None = None) -> DataFrame:
    """The named or else the newest well-formed snapshot with the columns it holds."""
    rows, _ = validate.scan_snapshot(_t(spark, tables_dir, SILVER_BARS), load_date)
    return rows


def check_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract columns the silver table lacks, in contract order."""
    return quality.check_required_columns(spark, _t(spark, tables_dir, SILVER_BARS))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot and checked column: missing values and the first failing column."""
    return quality.check_not_null(_t(spark, tables_dir, SILVER_BARS))


def check_unique_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot: surplus rows on (ticker, date)."""
    return quality.check_unique_key(_t(spark, tables_dir, SILVER_BARS))


def coerce_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every silver volume beside its whole-number coercion."""
    return quality.coerce_volume_report(_t(spark, tables_dir, SILVER_BARS))


def quality_report_all_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validation gate over every snapshot: rows, failed check and message."""
    return quality.quality_report_all_snapshots(_t(spark, tables_dir, SILVER_BARS))


def range_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot and rule: rows breaking price and volume ranges."""
    return quality.range_checks(_t(spark, tables_dir, SILVER_BARS))


def validate_silver(spark: SparkSession, tables_dir: str, load_date: str | None = None) -> DataFrame:
    """Gate the named or else the newest well-formed snapshot; raises with the gate's message on failure."""
    validated, _ = validate.validate_silver(_t(spark, tables_dir, SILVER_BARS), load_date)
    return validated


def repair_snapshots(spark: SparkSession, tables_dir: str, storage: str | None = None) -> DataFrame:
    """Mend every snapshot into ``{storage}/mended`` and set the other rows aside in ``{storage}/quarantine``; returns all rows with their status."""
    root = storage or new_run_folder(spark, "repair")
    return repair.repair_snapshots(_t(spark, tables_dir, SILVER_BARS), f"{root}/mended", f"{root}/quarantine")


def records_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows as JSON records for hand-off."""
    return records.records_to_json(_t(spark, tables_dir, SILVER_BARS))


def check_not_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of bronze, the newest well-formed snapshot and gold, and which are empty."""
    return quality.layer_row_counts(
        _t(spark, tables_dir, BRONZE_BARS), _t(spark, tables_dir, SILVER_BARS), _t(spark, tables_dir, GOLD_PRICES)
    )


# Gold


def publish_snapshot(spark: SparkSession, tables_dir: str, storage: str, load_date: str | None = None) -> DataFrame:
    """Validate a snapshot and append the bars that the gold table in ``storage`` lacks; returns these."""
    return publish.publish_gold_idempotent(spark, _t(spark, tables_dir, SILVER_BARS), storage, load_date)


def gold_duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold keys held more than once: rows, publishes, exact copies, distinct closes."""
    return gold_ops.gold_duplicate_audit(_t(spark, tables_dir, GOLD_PRICES))


def gold_dedupe_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold reduced to the newest published version of each key."""
    return gold_ops.gold_dedupe_latest(_t(spark, tables_dir, GOLD_PRICES))


def gold_ticker_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gold symbol: span, trading days, rows, publishes and latest close."""
    return gold_ops.gold_ticker_summary(_t(spark, tables_dir, GOLD_PRICES))


def gold_publish_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per gold publish: rows, symbols, date span and rows loaded twice."""
    return gold_ops.gold_publish_history(_t(spark, tables_dir, GOLD_PRICES))


def price_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily return, 20-day average and volatility, and drawdown of each gold symbol."""
    return gold_ops.price_indicators(_t(spark, tables_dir, GOLD_PRICES))


def trading_day_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exchange trading days missing inside each symbol's gold history."""
    return gold_ops.trading_day_gaps(_t(spark, tables_dir, GOLD_PRICES))


def gold_silver_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot: keys, keys already in gold, unpublished keys and matching closes."""
    return gold_ops.gold_silver_reconcile(_t(spark, tables_dir, SILVER_BARS), _t(spark, tables_dir, GOLD_PRICES))


# Constituent pages


def constituents_from_html(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Symbol column of each page's first table, one row per member."""
    return constituents.constituents_from_html(_t(spark, tables_dir, LISTING_PAGES))


def constituent_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's members as a comma-separated request list."""
    return constituents.constituent_list(_t(spark, tables_dir, LISTING_PAGES))


def constituent_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members added or removed between consecutive usable fetches of a page."""
    return constituents.constituent_changes(_t(spark, tables_dir, LISTING_PAGES))


def universe_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols only on the default universe or only on the newest pages."""
    return constituents.universe_drift(_t(spark, tables_dir, DEFAULT_UNIVERSE), _t(spark, tables_dir, LISTING_PAGES))


def index_daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each index's equal-weighted daily return from the members it had at the time."""
    return index_returns.index_daily_returns(_t(spark, tables_dir, LISTING_PAGES), _t(spark, tables_dir, PROVIDER_BARS))


def index_member_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fellow member that each current index member moves most closely with."""
    return index_returns.index_member_peers(_t(spark, tables_dir, LISTING_PAGES), _t(spark, tables_dir, PROVIDER_BARS))


__all__ = [name for name in dir() if not name.startswith("_") and name not in {"DataFrame", "F", "SparkSession"}]


def price_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bar with the loads between which its values were the known ones."""
    return bar_history.price_versions(_t(spark, tables_dir, BRONZE_BARS))


def rebased_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All loads joined into one close per ticker and day on a single adjustment basis."""
    return bar_history.rebased_price_history(_t(spark, tables_dir, BRONZE_BARS))


def weekly_monthly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The provider's daily bars as weekly and monthly ones."""
    return bar_history.weekly_monthly_bars(_t(spark, tables_dir, PROVIDER_BARS))
