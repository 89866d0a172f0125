"""Mend snapshots that the validation gate rejects: one good row per ticker and date, the rest set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodlake.functions.timefmt import parse_iso_instant

KEY = ["load_date", "ticker", "date"]


def repair_status(silver: DataFrame) -> DataFrame:
    """Every row with its ``status``, the first of these that applies within its snapshot.

    - ``missing``: no ticker, date or close (NaN counts as none), or no snapshot that it belongs to;
    - ``superseded``: the ticker and date have a usable row of a later run;
    - ``conflict``: the same run has another usable row for them that differs in any column;
    - ``repeated``: a further exact copy of a row;
    - ``kept``: the one row left for its ticker and date.

    Exact copies are counted, not compared, and runs and versions of a bar are counted before any
    exchange of whole rows, so neither a row copied very often nor a restated bar is gathered in a task.
    """
    columns = silver.columns
    copies = silver.groupBy(*columns).agg(F.count("*").alias("_copies"))
    usable = F.col("load_date").isNotNull() & F.col("ticker").isNotNull() & F.col("date").isNotNull() & F.col("close").isNotNull() & ~F.isnan("close")
    # A run without a readable time is older than all others.
    run = F.coalesce(F.unix_micros(parse_iso_instant("load_ts")), F.lit(-(2**63)))
    copies = copies.withColumns({"_usable": usable, "_run": run})
    last = (
        copies.where("_usable").groupBy(*KEY, "_run").agg(F.count("*").alias("_versions"))
        .groupBy(*KEY).agg(F.max(F.struct("_run", "_versions")).alias("_last"))
    )
    # Unusable rows have no key to look up and stay out of the join.
    judged = copies.where("_usable").join(last, KEY).withColumn(
        "status",
        F.when(F.col("_run") < F.col("_last._run"), F.lit("superseded")).when(F.col("_last._versions") > 1, F.lit("conflict")).otherwise(F.lit("kept")),
    )
    judged = judged.select(*columns, "_copies", "status").unionByName(copies.where("NOT _usable").select(*columns, "_copies", F.lit("missing").alias("status")))
    further = F.when(F.col("status") == "kept", F.lit("repeated")).otherwise(F.col("status"))
    statuses = F.concat(F.array("status"), F.array_repeat(further, (F.col("_copies") - 1).cast("int")))
    return judged.select(*columns, F.explode(statuses).alias("status"))


REPAIR_STATUS_SQL = """
WITH s AS (
  SELECT *, CAST(load_ts AS TIMESTAMPTZ) AS run,
         ticker IS NOT NULL AND date IS NOT NULL AND close IS NOT NULL AND CAST(close AS VARCHAR) NOT LIKE '%nan' AS usable,
         row_number() OVER (PARTITION BY load_date, date, ticker, open, high, low, close, volume, load_ts) AS copy
  FROM silver_bars
),
last AS (SELECT load_date, ticker, date, max(run) AS run FROM s WHERE usable GROUP BY ALL),
versions AS (SELECT load_date, ticker, date, run, count(*) AS n FROM s WHERE usable AND copy = 1 GROUP BY ALL)
SELECT s.load_date, s.date, s.ticker, s.open, s.high, s.low, s.close, s.volume, s.load_ts,
       CASE WHEN NOT s.usable THEN 'missing' WHEN s.run < l.run THEN 'superseded' WHEN v.n > 1 THEN 'conflict'
            WHEN s.copy > 1 THEN 'repeated' ELSE 'kept' END AS status
FROM s LEFT JOIN last l USING (load_date, ticker, date)
LEFT JOIN versions v ON v.load_date = s.load_date AND v.ticker = s.ticker AND v.date = s.date AND v.run = s.run
"""
