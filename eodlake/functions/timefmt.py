"""Time expressions that do not depend on the session time zone.

Bar timestamps are UTC instants. Calendar dates and clock times are derived from
epoch microseconds shifted into the wanted zone, so results are the same whatever
``spark.sql.session.timeZone`` a caller's session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_SECOND = 1_000_000

# Exchange time zones by symbol suffix; every other symbol trades in New York.
HONG_KONG_ZONE = "Asia/Hong_Kong"
LONDON_ZONE = "Europe/London"
NEW_YORK_ZONE = "America/New_York"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exchange_zone(ticker: Column | str) -> Column:
    """IANA zone of a symbol's exchange: .HK in Hong Kong, .L in London, else New York."""
    t = _col(ticker)
    return (
        F.when(t.endswith(".HK"), F.lit(HONG_KONG_ZONE))
        .when(t.endswith(".L"), F.lit(LONDON_ZONE))
        .otherwise(F.lit(NEW_YORK_ZONE))
    )


def exchange_group(ticker: Column | str) -> Column:
    """Short exchange label: 'HK', 'L' or 'US'."""
    t = _col(ticker)
    return F.when(t.endswith(".HK"), F.lit("HK")).when(t.endswith(".L"), F.lit("L")).otherwise(F.lit("US"))


def local_micros(ts: Column | str, zone: Column | str | None) -> Column:
    """Wall-clock microseconds of an instant in ``zone`` (UTC when ``zone`` is None)."""
    t = _col(ts)
    if zone is None:
        return F.unix_micros(t)
    z = F.lit(zone) if isinstance(zone, str) else zone
    return F.unix_micros(F.from_utc_timestamp(t, z))


def _date_of_micros(micros: Column) -> Column:
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return _date_of_micros(local_micros(ts, None))


def exchange_local_micros(ts: Column | str, ticker: Column | str) -> Column:
    """Wall-clock microseconds of an instant in the symbol's exchange zone.

    One branch per exchange with a literal zone, so each zone's rules are resolved once
    per task rather than looked up by name for every row.
    """
    t = _col(ticker)
    return (
        F.when(t.endswith(".HK"), local_micros(ts, HONG_KONG_ZONE))
        .when(t.endswith(".L"), local_micros(ts, LONDON_ZONE))
        .otherwise(local_micros(ts, NEW_YORK_ZONE))
    )


def trade_date(ts: Column | str, ticker: Column | str) -> Column:
    """Trading day of a bar: its local date in the symbol's exchange zone."""
    return _date_of_micros(exchange_local_micros(ts, ticker))


def micros_of_day(ts: Column | str, zone: Column | str | None) -> Column:
    return F.pmod(local_micros(ts, zone), F.lit(MICROS_PER_DAY))


def _of_day(micros: Column) -> Column:
    return F.pmod(micros, F.lit(MICROS_PER_DAY))


def is_exchange_midnight(ts: Column | str, ticker: Column | str) -> Column:
    """True when the instant is exactly midnight in the symbol's exchange zone."""
    return _of_day(exchange_local_micros(ts, ticker)) == 0


def exchange_clock_time(ts: Column | str, ticker: Column | str) -> Column:
    """Clock time in the symbol's exchange zone as HH:MM:SS.SSS."""
    return _clock_text(_of_day(exchange_local_micros(ts, ticker)))


def clock_time_millis(ts: Column | str, zone: Column | str) -> Column:
    """Local clock time as HH:MM:SS.SSS."""
    return _clock_text(micros_of_day(ts, zone))


def _clock_text(m: Column) -> Column:
    return F.format_string(
        "%02d:%02d:%02d.%03d",
        F.floor(m / MICROS_PER_HOUR).cast("int"),
        F.floor(F.pmod(m, F.lit(MICROS_PER_HOUR)) / MICROS_PER_MINUTE).cast("int"),
        F.floor(F.pmod(m, F.lit(MICROS_PER_MINUTE)) / MICROS_PER_SECOND).cast("int"),
        F.floor(F.pmod(m, F.lit(MICROS_PER_SECOND)) / 1000).cast("int"),
    )


def iso_utc(ts: Column | str) -> Column:
    """ISO-8601 text of an instant in UTC with a ``+00:00`` offset.

    Six fraction digits are written when the microseconds are not zero and the
    fraction is left out otherwise, as Python's ``datetime.isoformat`` does.
    """
    m = micros_of_day(ts, None)
    frac = F.pmod(m, F.lit(MICROS_PER_SECOND))
    return F.concat(
        utc_date(ts).cast("string"),
        F.lit("T"),
        F.format_string(
            "%02d:%02d:%02d",
            F.floor(m / MICROS_PER_HOUR).cast("int"),
            F.floor(F.pmod(m, F.lit(MICROS_PER_HOUR)) / MICROS_PER_MINUTE).cast("int"),
            F.floor(F.pmod(m, F.lit(MICROS_PER_MINUTE)) / MICROS_PER_SECOND).cast("int"),
        ),
        F.when(frac != 0, F.format_string(".%06d", frac.cast("int"))).otherwise(F.lit("")),
        F.lit("+00:00"),
    )


def truncate_to_millis(ts: Column | str) -> Column:
    """Drop sub-millisecond precision, as the bronze files store timestamps."""
    return F.date_trunc("millisecond", _col(ts))


def parse_iso_instant(text: Column | str) -> Column:
    """Instant of an ISO-8601 string with an offset; null when unparseable."""
    return F.try_to_timestamp(_col(text))


def is_iso_day(text: Column | str) -> Column:
    """Shape check for ``YYYY-MM-DD``: four, two and two digits, not a calendar check."""
    return F.coalesce(_col(text).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.lit(False))


# A snapshot folder name: the path ends in load_date=YYYY-MM-DD, with an optional slash.
_SNAPSHOT_PATH = r"load_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/?\z"


def partition_date_from_path(path: Column | str) -> Column:
    """The ``YYYY-MM-DD`` of a path ending in ``load_date=YYYY-MM-DD`` (shape only), else null."""
    return F.nullif(F.regexp_extract(_col(path), _SNAPSHOT_PATH, 1), F.lit(""))
