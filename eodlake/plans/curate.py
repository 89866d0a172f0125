"""Curation pipelines: bronze loads to silver snapshots, written and read back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.operators.silver_ops import curate, curate_all, resolve_bronze_load
from eodlake.sources import silver as silver_store


def curate_silver(
    spark: SparkSession,
    bronze: DataFrame,
    silver_root: str,
    load_date: str | dt.date | None = None,
    by_exchange_day: bool = False,
) -> tuple[str, DataFrame]:
    """Curate one load into ``{silver_root}/load_date=D/`` and return (D, the snapshot).

    With no ``load_date`` the newest load over all tickers is taken, so a ticker absent
    from that load is absent from the snapshot. Fails before writing when bronze or
    the named load is empty. The snapshot is written sorted by ticker then date,
    replacing only that snapshot, and returned as read back from storage.
    """
    chosen = resolve_bronze_load(bronze, load_date)
    rows = bronze.where(F.col("load_date") == F.lit(dt.date.fromisoformat(chosen)))
    silver_store.write_snapshot(curate(rows, by_exchange_day), silver_root, chosen)
    written = silver_store.read_snapshot(spark, silver_root, chosen)
    return chosen, written.orderBy("ticker", "date")


def curate_all_loads(spark: SparkSession, bronze: DataFrame, silver_root: str) -> DataFrame:
    """Rebuild every load's snapshot in one job, replacing only the snapshots written.

    The load_date partition column stays a date: reading it back uses the folder values.
    """
    silver_store.write_snapshots(curate_all(bronze), silver_root)
    frame = spark.read.option("basePath", silver_root).parquet(silver_root)
    return frame.withColumn("load_date", F.col("load_date").cast("date"))
