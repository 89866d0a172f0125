"""Column contracts and declared schemas for each layer."""

from __future__ import annotations

from pyspark.sql import types as T

# Silver contract: the eight columns every curated snapshot must carry, in this order.
CONTRACT_COLUMNS = ["date", "ticker", "open", "high", "low", "close", "volume", "load_ts"]

# Gold column order: the contract names upper-cased, with TICKER moved before DATE.
GOLD_COLUMNS = ["TICKER", "DATE", "OPEN", "HIGH", "LOW", "CLOSE", "VOLUME", "LOAD_TS"]

# Provider columns renamed to the bronze naming; other provider columns pass through.
PROVIDER_RENAMES = {
    "Date": "date",
    "Open": "open",
    "High": "high",
    "Low": "low",
    "Close": "close",
    "Volume": "volume",
}

# Provider extras that the table-backed provider declares.
PROVIDER_EXTRAS = ["Dividends", "Stock_Splits"]

# Bronze keeps all other provider columns together in this VARIANT column.
OTHER_EXTRAS = "provider_extras"

# Run defaults used when a request leaves its window open.
DEFAULT_START_DATE = "2024-01-01"
DEFAULT_END_DATE = "2025-01-01"

# The only interval the table-backed provider serves.
DAILY_INTERVAL = "1d"
# Intervals an ingest request may name.
SUPPORTED_INTERVALS = ["1d", "1wk", "1mo"]

# Checked columns for nulls, in the order the gate reports them.
NOT_NULL_COLUMNS = ["ticker", "date", "close"]
UNIQUE_KEY = ["ticker", "date"]

PROVIDER = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("Date", T.TimestampType()),
        T.StructField("Open", T.DoubleType()),
        T.StructField("High", T.DoubleType()),
        T.StructField("Low", T.DoubleType()),
        T.StructField("Close", T.DoubleType()),
        T.StructField("Volume", T.LongType()),
        T.StructField("Dividends", T.DoubleType()),
        T.StructField("Stock_Splits", T.DoubleType()),
    ]
)

# Bronze as stored: data columns in the files, ticker and load_date in the folder names.
BRONZE_DATA = T.StructType(
    [
        T.StructField("date", T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("Dividends", T.DoubleType()),
        T.StructField("Stock_Splits", T.DoubleType()),
        T.StructField("load_ts", T.StringType()),
    ]
)
BRONZE_PARTITIONS = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("load_date", T.DateType()),
    ]
)
BRONZE_COLUMNS = [
    "date", "open", "high", "low", "close", "volume",
    "Dividends", "Stock_Splits", "ticker", "load_ts", "load_date",
]
BRONZE = T.StructType(
    [f for f in BRONZE_DATA.fields if f.name != "load_ts"]
    + [BRONZE_PARTITIONS["ticker"], T.StructField("load_ts", T.StringType()),
       BRONZE_PARTITIONS["load_date"]]
)

SILVER = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("load_ts", T.StringType()),
    ]
)

GOLD = T.StructType(
    [
        T.StructField("TICKER", T.StringType()),
        T.StructField("DATE", T.DateType()),
        T.StructField("OPEN", T.DoubleType()),
        T.StructField("HIGH", T.DoubleType()),
        T.StructField("LOW", T.DoubleType()),
        T.StructField("CLOSE", T.DoubleType()),
        T.StructField("VOLUME", T.LongType()),
        T.StructField("LOAD_TS", T.StringType()),
    ]
)

MANIFEST = T.StructType(
    [
        T.StructField("load_date", T.DateType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("tickers", T.ArrayType(T.StringType())),
        T.StructField("uploaded", T.ArrayType(T.StringType())),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("interval", T.StringType()),
        T.StructField("load_ts", T.StringType()),
    ]
)
