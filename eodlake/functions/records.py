"""JSON records for handing silver rows to systems outside the cluster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eodlake.functions.numeric import finite_or_null
from eodlake.schemas import CONTRACT_COLUMNS

# Record layout: the contract columns in their order, date as 'YYYY-MM-DD' text, numbers as JSON numbers.
_NUMBERS = ["open", "high", "low", "close", "volume"]

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("load_ts", T.StringType()),
    ]
)


def record_json(frame: DataFrame) -> Column:
    """One JSON object per row with every record key present; null, NaN and infinite
    numbers are written as null."""
    parts = []
    for name in CONTRACT_COLUMNS:
        c = F.col(name)
        if name == "date":
            c = c.cast("date").cast("string")
        elif name in _NUMBERS:
            c = finite_or_null(c.cast("double"))
        parts.append(c.alias(name))
    return F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})


def records_to_json(silver: DataFrame) -> DataFrame:
    """(load_date, record) for every silver row, repeats kept."""
    return silver.select("load_date", record_json(silver).alias("record"))


def records_from_json(records: DataFrame) -> DataFrame:
    """Decode records into typed silver columns beside their load_date."""
    parsed = F.from_json(F.col("record"), RECORD_SCHEMA)
    return records.select("load_date", parsed.alias("r")).select("load_date", "r.*")
