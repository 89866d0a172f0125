"""Joins of many rows to one row per key, where some keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys dealt out over several tasks, at most; only they are broadcast.
HOT_KEYS = 10_000

# Rows of one key that always stay together.
TOGETHER = 1_000


def join_counted(rows: DataFrame, keys: DataFrame, on: list[str], deal: str) -> DataFrame:
    """Each row with the columns that ``keys`` has for its key, one row per match; rows without such a key are left out.

    ``keys`` mostly holds one row per key, and its column ``n`` counts the rows with that key. A key
    with more than one ``HOT_KEYS``-th of all counted rows is dealt out by the hash of the
    column ``deal``, so that no task gets more of it than that share. There are fewer than
    ``HOT_KEYS`` such keys, however large the input is. ``keys`` is read three times and should be
    checkpointed.
    """
    share = max(TOGETHER, (keys.select(*on, "n").distinct().agg(F.sum("n")).first()[0] or 0) // HOT_KEYS)
    parts = F.ceil(F.col("n") / F.lit(share)).cast("int")
    hot = F.broadcast(keys.where(F.col("n") > share).select(*on, parts.alias("parts")).distinct())
    part = F.coalesce(F.pmod(F.xxhash64(deal), F.col("parts")), F.lit(0)).cast("int")
    dealt = rows.join(hot, on, "left").withColumn("part", part).drop("parts")
    copied = keys.withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("n")
    return dealt.join(copied, [*on, "part"]).drop("part")
