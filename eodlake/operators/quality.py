"""Data-quality checks for silver snapshots and the gate that applies them.

Checks run in the order the gate reports them: required columns, nulls in ticker,
date and close (NaN counts as null), then surplus rows on the (ticker, date) key.
The null and duplicate checks share one aggregate grouped by (snapshot, ticker, date),
so one pass over the data answers all of them; only counts reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eodlake import schemas
from eodlake.functions.numeric import coerce_volume, is_missing
from eodlake.functions.timefmt import is_iso_day


class ValidationError(RuntimeError):
    """A snapshot failed a check; the message is the gate's message."""


class EmptyInputError(RuntimeError):
    """A layer or snapshot that a job needs has no rows."""


def missing_contract_columns(frame: DataFrame) -> list[tuple[int, str]]:
    """Contract columns absent from the frame, with their 1-based contract positions.

    Names compare case-sensitively; extra columns pass and types are not checked.
    """
    present = set(frame.columns)
    return [(i + 1, c) for i, c in enumerate(schemas.CONTRACT_COLUMNS) if c not in present]


def check_required_columns(spark: SparkSession, frame: DataFrame) -> DataFrame:
    """Report of missing contract columns, one row each; no rows means the check passes."""
    schema = T.StructType(
        [T.StructField("pos", T.IntegerType(), False), T.StructField("column_name", T.StringType(), False)]
    )
    return spark.createDataFrame(missing_contract_columns(frame), schema)


def key_profile(silver: DataFrame, by: list[str]) -> DataFrame:
    """Counts per (by..., ticker, date): rows and rows with a missing close.

    Rows with a null ticker or date land in their own key groups, so per-snapshot null
    counts and surplus rows both follow from this one grouped aggregate.
    """
    return silver.groupBy(*by, "ticker", "date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_missing(F.col("close"))).alias("n_close"),
    )


def snapshot_profile(silver: DataFrame, by: list[str]) -> DataFrame:
    """Per snapshot: rows, null ticker/date/close counts and surplus key rows."""
    return key_profile(silver, by).groupBy(*by).agg(
        F.sum("n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("ticker").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_ticker"),
        F.coalesce(F.sum(F.when(F.col("date").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_date"),
        F.sum("n_close").cast("long").alias("null_close"),
        F.sum(F.col("n") - 1).cast("long").alias("surplus"),
    )


def check_not_null(silver: DataFrame) -> DataFrame:
    """Per snapshot and checked column: missing values, and which column fails first."""
    profile = snapshot_profile(silver, ["load_date"])
    counts = F.array(
        *[
            F.struct(F.lit(i).alias("ord"), F.lit(c).alias("column_name"), F.col(f"null_{c}").alias("nulls"))
            for i, c in enumerate(schemas.NOT_NULL_COLUMNS)
        ]
    )
    first = F.array_position(
        F.transform(F.array(*[F.col(f"null_{c}") > 0 for c in schemas.NOT_NULL_COLUMNS]), lambda x: x), True
    )
    return profile.select("load_date", F.inline(counts), first.alias("_first")).select(
        "load_date",
        "column_name",
        "nulls",
        ((F.col("ord") + 1) == F.col("_first")).alias("first_failing"),
    )


CHECK_NOT_NULL_SQL = """
WITH s AS (
  SELECT load_date, count(*) - count(ticker) AS t, count(*) - count(date) AS d,
         count(*) FILTER (WHERE close IS NULL OR (CAST(close AS VARCHAR) LIKE '%nan')) AS c
  FROM silver_bars GROUP BY load_date
)
SELECT load_date, 'ticker' AS column_name, t AS nulls, t > 0 AS first_failing FROM s
UNION ALL
SELECT load_date, 'date', d, t = 0 AND d > 0 FROM s
UNION ALL
SELECT load_date, 'close', c, t = 0 AND d = 0 AND c > 0 FROM s
"""


def check_unique_key(silver: DataFrame) -> DataFrame:
    """Per snapshot: rows beyond the first on each (ticker, date), null keys equal."""
    return snapshot_profile(silver, ["load_date"]).select("load_date", "surplus")


CHECK_UNIQUE_KEY_SQL = """
SELECT load_date, CAST(sum(n - 1) AS BIGINT) AS surplus FROM (
  SELECT load_date, ticker, date, count(*) AS n FROM silver_bars GROUP BY ALL)
GROUP BY load_date
"""


def gate_message(null_counts: dict[str, int], surplus: int) -> tuple[str | None, str | None]:
    for c in schemas.NOT_NULL_COLUMNS:
        if null_counts[c] > 0:
            return "nulls", f"Nulls in {c}: {null_counts[c]}"
    if surplus > 0:
        return "duplicates", f"Duplicate rows on (ticker,date): {surplus}"
    return None, None


def quality_report_all_snapshots(silver: DataFrame) -> DataFrame:
    """The gate over every snapshot at once: rows, first failing check and its message."""
    missing = [c for _, c in missing_contract_columns(silver)]
    if missing:
        return silver.groupBy("load_date").agg(F.count(F.lit(1)).alias("rows")).select(
            "load_date", "rows", F.lit("columns").alias("failed_check"),
            F.lit(f"Missing columns: {missing}").alias("message"),
        )
    p = snapshot_profile(silver, ["load_date"])
    failed = (
        F.when(F.col("null_ticker") > 0, F.lit("nulls"))
        .when(F.col("null_date") > 0, F.lit("nulls"))
        .when(F.col("null_close") > 0, F.lit("nulls"))
        .when(F.col("surplus") > 0, F.lit("duplicates"))
    )
    message = (
        F.when(F.col("null_ticker") > 0, F.format_string("Nulls in ticker: %d", F.col("null_ticker")))
        .when(F.col("null_date") > 0, F.format_string("Nulls in date: %d", F.col("null_date")))
        .when(F.col("null_close") > 0, F.format_string("Nulls in close: %d", F.col("null_close")))
        .when(F.col("surplus") > 0, F.format_string("Duplicate rows on (ticker,date): %d", F.col("surplus")))
    )
    return p.select("load_date", "rows", failed.alias("failed_check"), message.alias("message"))


QUALITY_REPORT_ALL_SNAPSHOTS_SQL = """
WITH k AS (
  SELECT load_date, ticker, date, count(*) AS n,
         count(*) FILTER (WHERE close IS NULL OR (CAST(close AS VARCHAR) LIKE '%nan')) AS nc
  FROM silver_bars GROUP BY ALL
), s AS (
  SELECT load_date, CAST(sum(n) AS BIGINT) AS rows,
         coalesce(sum(n) FILTER (WHERE ticker IS NULL), 0) AS t,
         coalesce(sum(n) FILTER (WHERE date IS NULL), 0) AS d,
         sum(nc) AS c, sum(n - 1) AS dup
  FROM k GROUP BY load_date
)
SELECT load_date, rows,
  CASE WHEN t > 0 OR d > 0 OR c > 0 THEN 'nulls' WHEN dup > 0 THEN 'duplicates' END AS failed_check,
  CASE WHEN t > 0 THEN 'Nulls in ticker: ' || CAST(t AS BIGINT)
       WHEN d > 0 THEN 'Nulls in date: ' || CAST(d AS BIGINT)
       WHEN c > 0 THEN 'Nulls in close: ' || CAST(c AS BIGINT)
       WHEN dup > 0 THEN 'Duplicate rows on (ticker,date): ' || CAST(dup AS BIGINT) END AS message
FROM s
"""

# Price and volume rules of the range report, as (name, violation condition builder).
_RANGE_RULES = [
    ("low_le_open", lambda o, h, l, c, v: l > o, ["low", "open"]),
    ("open_le_high", lambda o, h, l, c, v: o > h, ["open", "high"]),
    ("low_le_close", lambda o, h, l, c, v: l > c, ["low", "close"]),
    ("close_le_high", lambda o, h, l, c, v: c > h, ["close", "high"]),
    ("positive_prices", None, ["open", "high", "low", "close"]),
    ("volume_non_negative", lambda o, h, l, c, v: v < 0, ["volume"]),
]


def _present(c: str) -> F.Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def range_checks(silver: DataFrame) -> DataFrame:
    """Per snapshot and rule, rows breaking basic price and volume ranges; blocks nothing.

    A comparison with a null or NaN operand is skipped rather than counted.
    """
    o, h, l, c, v = (F.col(x) for x in ["open", "high", "low", "close", "volume"])
    aggs = []
    for name, rule, operands in _RANGE_RULES:
        if rule is None:
            broken = F.lit(False)
            for x in operands:
                broken = broken | (_present(x) & (F.col(x) <= 0))
        else:
            ok = F.lit(True)
            for x in operands:
                ok = ok & _present(x)
            broken = ok & rule(o, h, l, c, v)
        aggs.append(F.count_if(broken).alias(name))
    per = silver.groupBy("load_date").agg(*aggs)
    stacked = F.array(
        *[F.struct(F.lit(name).alias("rule"), F.col(name).alias("violations")) for name, _, _ in _RANGE_RULES]
    )
    return per.select("load_date", F.inline(stacked))


RANGE_CHECKS_SQL = """
WITH s AS (
  SELECT load_date,
    count(*) FILTER (WHERE low > open AND NOT (CAST(low AS VARCHAR) LIKE '%nan') AND NOT (CAST(open AS VARCHAR) LIKE '%nan')) AS low_le_open,
    count(*) FILTER (WHERE open > high AND NOT (CAST(open AS VARCHAR) LIKE '%nan') AND NOT (CAST(high AS VARCHAR) LIKE '%nan')) AS open_le_high,
    count(*) FILTER (WHERE low > close AND NOT (CAST(low AS VARCHAR) LIKE '%nan') AND NOT (CAST(close AS VARCHAR) LIKE '%nan')) AS low_le_close,
    count(*) FILTER (WHERE close > high AND NOT (CAST(close AS VARCHAR) LIKE '%nan') AND NOT (CAST(high AS VARCHAR) LIKE '%nan')) AS close_le_high,
    count(*) FILTER (WHERE (open <= 0 AND NOT (CAST(open AS VARCHAR) LIKE '%nan')) OR (high <= 0 AND NOT (CAST(high AS VARCHAR) LIKE '%nan'))
                        OR (low <= 0 AND NOT (CAST(low AS VARCHAR) LIKE '%nan')) OR (close <= 0 AND NOT (CAST(close AS VARCHAR) LIKE '%nan'))) AS positive_prices,
    count(*) FILTER (WHERE volume < 0 AND NOT (CAST(volume AS VARCHAR) LIKE '%nan')) AS volume_non_negative
  FROM silver_bars GROUP BY load_date
)
SELECT load_date, rule, violations FROM s
UNPIVOT (violations FOR rule IN (low_le_open, open_le_high, low_le_close, close_le_high,
                                  positive_prices, volume_non_negative))
"""


def coerce_volume_report(silver: DataFrame) -> DataFrame:
    """Every row's stored volume beside its coerced whole bigint."""
    dtype = silver.schema["volume"].dataType
    return silver.select(
        "load_date",
        "ticker",
        "date",
        F.col("volume").alias("volume_in"),
        coerce_volume(F.col("volume"), dtype).alias("volume"),
    )


COERCE_VOLUME_SQL = """
SELECT load_date, ticker, date, volume AS volume_in,
  CASE WHEN volume IS NULL OR (CAST(volume AS VARCHAR) LIKE '%nan') OR isinf(volume)
            OR volume >= 9223372036854775808.0 OR volume < -9223372036854775808.0 THEN 0
       ELSE CAST(trunc(volume) AS BIGINT) END AS volume
FROM silver_bars
"""


def validate_snapshot(snapshot: DataFrame) -> DataFrame:
    """Run the gate on one snapshot and return it with coerced types, or raise.

    The report is collected (a handful of counts) and checked before any caller can
    write, because a check folded into an unused column would be pruned by Catalyst.
    """
    missing = [c for _, c in missing_contract_columns(snapshot)]
    if missing:
        raise ValidationError(f"Missing columns: {missing}")
    report = snapshot_profile(snapshot.withColumn("_snapshot", F.lit(0)), ["_snapshot"]).collect()
    if not report or report[0]["rows"] == 0:
        raise EmptyInputError("The snapshot has no rows")
    row = report[0]
    _, message = gate_message(
        {"ticker": row["null_ticker"], "date": row["null_date"], "close": row["null_close"]},
        row["surplus"],
    )
    if message:
        raise ValidationError(message)
    return coerce_snapshot(snapshot)


def coerce_snapshot(snapshot: DataFrame) -> DataFrame:
    """The eight contract columns, date as a date and volume as a whole bigint."""
    date_type = snapshot.schema["date"].dataType
    date = F.col("date") if isinstance(date_type, T.DateType) else F.to_date(F.col("date"))
    return snapshot.select(
        date.alias("date"),
        F.col("ticker").cast("string"),
        F.col("open").cast("double"),
        F.col("high").cast("double"),
        F.col("low").cast("double"),
        F.col("close").cast("double"),
        coerce_volume(F.col("volume"), snapshot.schema["volume"].dataType).alias("volume"),
        F.col("load_ts").cast("string"),
    )


def latest_well_formed(silver: DataFrame) -> DataFrame:
    """One row: the greatest load_date matching YYYY-MM-DD exactly, by string order."""
    return silver.where(is_iso_day(F.col("load_date"))).agg(
        F.max(F.col("load_date").cast("string")).alias("latest_load_date")
    )


LATEST_SILVER_LOAD_SQL = """
SELECT max(load_date) AS latest_load_date FROM silver_bars
WHERE regexp_full_match(load_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
"""


def layer_row_counts(bronze: DataFrame, silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Rows per layer and whether it is empty: bronze, the newest well-formed silver
    snapshot (0 when there is none) and gold."""
    b = bronze.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("bronze").alias("layer"), "rows")
    s = (
        silver.where(is_iso_day(F.col("load_date")))
        .groupBy("load_date")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.max_by("n", "load_date"), F.lit(0)).cast("long").alias("rows"))
        .select(F.lit("silver").alias("layer"), "rows")
    )
    g = gold.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("gold").alias("layer"), "rows")
    return b.unionByName(s).unionByName(g).withColumn("empty", F.col("rows") == 0)


CHECK_NOT_EMPTY_SQL = """
SELECT 'bronze' AS layer, count(*) AS rows, count(*) = 0 AS empty FROM bronze_bars
UNION ALL
SELECT 'silver', count(*), count(*) = 0 FROM silver_bars
WHERE load_date = (SELECT max(load_date) FROM silver_bars
                   WHERE regexp_full_match(load_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
UNION ALL
SELECT 'gold', count(*), count(*) = 0 FROM gold_prices
"""
