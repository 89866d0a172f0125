"""Readers for the tables a deployment hands to the jobs, one Parquet dataset per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Names of the input tables the jobs read.
PROVIDER_BARS = "provider_bars"
BRONZE_BARS = "bronze_bars"
SILVER_BARS = "silver_bars"
GOLD_PRICES = "gold_prices"
SYMBOL_REQUESTS = "symbol_requests"
DEFAULT_UNIVERSE = "default_universe"
LISTING_PAGES = "listing_pages"
RUN_MANIFESTS = "run_manifests"
PROVIDER_RESPONSES = "provider_responses"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is a folder of part files rather than a single file."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hadoop_path).isDirectory()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))
