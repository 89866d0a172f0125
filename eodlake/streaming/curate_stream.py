"""Incremental curation: bronze files as a stream, silver written per load date.

The stream reads landed bronze files under a declared schema and writes curated rows
to a Parquet sink partitioned by load_date. The sink's commit log and the query
checkpoint make the output exactly-once: a stop followed by a restart from the
checkpoint neither loses nor repeats rows. ``availableNow`` processes whatever has
landed, in bounded micro-batches, and then stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eodlake import schemas
from eodlake.operators.silver_ops import curate

# Files per micro-batch, so a large backlog is processed in bounded batches.
MAX_FILES_PER_TRIGGER = 1000


def bronze_stream(spark: SparkSession, source: str, file_glob: str | None = None) -> DataFrame:
    """Landed bronze rows as a stream under the declared bronze schema."""
    reader = spark.readStream.schema(schemas.BRONZE).option("maxFilesPerTrigger", MAX_FILES_PER_TRIGGER)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source).select(*schemas.BRONZE_COLUMNS)


def curate_available_now(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    file_glob: str | None = None,
) -> DataFrame:
    """Curate every bronze file that has landed since the checkpoint, then stop.

    Returns the sink's contents as read back through its commit log.
    """
    curated = curate(bronze_stream(spark, source, file_glob), keep=["load_date"])
    # Else every task would write a file for each load date in its batch.
    curated = curated.repartition("load_date", F.pmod(F.xxhash64("ticker"), F.lit(4)))
    query = (
        curated.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("load_date")
        .trigger(availableNow=True)
        .start(output)
    )
    query.awaitTermination()
    stored = T.StructType(schemas.SILVER.fields + [T.StructField("load_date", T.DateType())])
    return spark.read.schema(stored).parquet(output).select(
        "date", "ticker", "open", "high", "low", "close", "volume", "load_ts", "load_date"
    )
