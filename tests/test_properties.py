"""Properties checked on generated input: parsing laws, the surplus law, JSON round
trips and independence from partitioning."""

from __future__ import annotations

import datetime as dt
import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eodlake.functions.numeric import coerce_volume
from eodlake.functions.records import records_from_json, records_to_json
from eodlake.functions.symbols import distinct_symbols
from eodlake.operators import quality

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Made-up symbol fragments and padding, including white space pandas and Python strip.
ITEM = st.text(alphabet="abcXYZ.-^09", min_size=0, max_size=5)
PAD = st.sampled_from(["", " ", "\t", "\n", " ", "　"])


def python_parse(text):
    """Plain Python statement of the parsing rule, for comparison."""
    seen, out = set(), []
    for part in text.split(","):
        item = part.strip().upper()
        if item and item not in seen:
            seen.add(item)
            out.append(item)
    return out


@SETTINGS
@given(st.lists(st.tuples(PAD, ITEM, PAD), max_size=8))
def test_parsing_matches_python_and_is_idempotent(spark, parts):
    text = ",".join(a + b + c for a, b, c in parts)
    frame = spark.createDataFrame([(text,)], "t string")
    parsed = frame.select(distinct_symbols(F.col("t"))).collect()[0][0]
    assert parsed == python_parse(text)
    again = spark.createDataFrame([(",".join(parsed),)], "t string").select(distinct_symbols(F.col("t"))).collect()[0][0]
    assert again == parsed


KEYS = st.tuples(st.sampled_from(["A", "B", None]), st.sampled_from([dt.date(2024, 1, 1), dt.date(2024, 1, 2), None]))


@SETTINGS
@given(st.lists(KEYS, min_size=1, max_size=12))
def test_surplus_is_rows_minus_distinct_keys(spark, keys):
    rows = [(d, t, 1.0, 1.0, 1.0, 1.0, 1.0, "x", "2024-02-01") for t, d in keys]
    schema = "date date, ticker string, open double, high double, low double, close double, volume double, load_ts string, load_date string"
    frame = spark.createDataFrame(rows, schema)
    surplus = quality.check_unique_key(frame.repartition(3)).collect()[0]["surplus"]
    assert surplus == len(keys) - len(set(keys))


NUM = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=64))


@SETTINGS
@given(st.lists(st.tuples(NUM, NUM, NUM), min_size=1, max_size=6))
def test_records_round_trip(spark, values):
    rows = [(dt.date(2024, 1, 2), "A", o, 1.0, 1.0, c, v, "x", "2024-02-01") for o, c, v in values]
    schema = "date date, ticker string, open double, high double, low double, close double, volume double, load_ts string, load_date string"
    frame = spark.createDataFrame(rows, schema)
    exported = records_to_json(frame)
    for r in exported.collect():
        parsed = json.loads(r["record"])
        assert set(parsed) == {"date", "ticker", "open", "high", "low", "close", "volume", "load_ts"}
    back = records_from_json(exported).collect()

    def clean(x):
        return None if x is None or math.isnan(x) or math.isinf(x) else x

    expected = sorted(((clean(o), clean(c), clean(v)) for o, c, v in values), key=repr)
    assert sorted(((r["open"], r["close"], r["volume"]) for r in back), key=repr) == expected


@SETTINGS
@given(st.lists(NUM, min_size=1, max_size=8))
def test_volume_coercion_matches_the_rule(spark, values):
    frame = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in frame.select(coerce_volume(F.col("v"), frame.schema["v"].dataType)).collect()]

    def rule(v):
        if v is None or math.isnan(v) or math.isinf(v) or not (-(2**63) <= v < 2**63):
            return 0
        return int(v)

    assert got == [rule(v) for v in values]


def test_results_do_not_depend_on_shuffle_partitions(spark, data_dir):
    from eodlake.plans import jobs

    tables = f"{data_dir}/odd"
    names = ["bronze_latest_version", "gold_ticker_summary", "silver_snapshot_diff", "parse_symbol_requests",
             "constituent_changes", "trading_day_gaps"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = {}
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results[n] = {name: sorted(map(repr, getattr(jobs, name)(spark, tables).collect())) for name in names}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results["1"] == results["7"]


DAY0 = dt.date(2024, 1, 1)
DAYS = st.integers(min_value=-40, max_value=800).map(lambda n: DAY0 + dt.timedelta(days=n))
# Made-up windows (some empty or reversed, some far wider than the data) and points.
WINDOWS = st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), DAYS, DAYS), min_size=1, max_size=8)
POINTS = st.lists(st.tuples(st.sampled_from(["A", "B"]), DAYS), min_size=0, max_size=25)


INSTANTS = st.datetimes(
    min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2035, 12, 31), timezones=st.just(dt.timezone.utc)
)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["ABCD", "ABCD.L", "0001.HK", "^IDX"]), INSTANTS), min_size=1, max_size=10))
def test_stamps_and_trading_days_match_python(spark, bars):
    from zoneinfo import ZoneInfo

    from eodlake.functions.timefmt import iso_utc, trade_date, utc_date

    zones = {"L": "Europe/London", "HK": "Asia/Hong_Kong"}
    frame = spark.createDataFrame(bars, "ticker string, ts timestamp")
    got = frame.select(iso_utc(F.col("ts")), trade_date(F.col("ts"), F.col("ticker")), utc_date(F.col("ts"))).collect()
    for (ticker, ts), (stamp, day, udate) in zip(bars, got):
        zone = zones.get(ticker.rsplit(".", 1)[-1] if "." in ticker else "", "America/New_York")
        assert stamp == ts.isoformat()
        assert day == ts.astimezone(ZoneInfo(zone)).date()
        assert udate == ts.date()


def test_jobs_do_not_depend_on_the_session_time_zone(spark, data_dir):
    from eodlake.plans import jobs

    tables = f"{data_dir}/odd"
    names = ["exchange_trade_date", "session_stamped_bars", "stamp_load", "bronze_latest_version",
             "history_range", "corporate_action_events", "validate_requests", "same_day_reruns"]
    zone = spark.conf.get("spark.sql.session.timeZone")
    results = {}
    try:
        for tz in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results[tz] = {
                name: sorted(repr(tuple(instant_key(v) for v in r)) for r in getattr(jobs, name)(spark, tables).collect())
                for name in names
            }
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert results["UTC"] == results["America/Los_Angeles"]


def instant_key(v):
    """Instants compare as epoch seconds, whatever zone the session renders them in."""
    if isinstance(v, dt.datetime):
        return v.timestamp()
    return v


TEXT_VOLUMES = st.one_of(
    st.integers(min_value=-(10**12), max_value=10**12).map(str),
    st.floats(allow_nan=True, allow_infinity=True, width=64).map(repr),
    st.sampled_from(["", "n/a", " 42 ", "1e3", "-3.9", "12.7", "9" * 25]),
)


@SETTINGS
@given(st.lists(TEXT_VOLUMES, min_size=1, max_size=8))
def test_text_volume_coercion_matches_the_rule(spark, values):
    from pyspark.sql import types as T

    frame = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in frame.select(coerce_volume(F.col("v"), T.StringType())).collect()]

    def rule(text):
        try:
            whole = int(text.strip())
            return whole if -(2**63) <= whole < 2**63 else _from_float(text)
        except ValueError:
            return _from_float(text)

    def _from_float(text):
        try:
            v = float(text)
        except ValueError:
            return 0
        if math.isnan(v) or math.isinf(v) or not (-(2**63) <= v < 2**63):
            return 0
        return int(v)

    assert got == [rule(v) for v in values]
