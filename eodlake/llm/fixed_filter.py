"""A membership filter of fixed size, filled by Spark and broadcast to its workers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 26


def key_filter(keys: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """``2 ** bits`` bits, those of the 64-bit keys in the only column of ``keys`` set.

    The driver gets 2 ** bits / 64 rows at most (8 MB of filter by default), however many
    keys there are. More keys than bits only make more foreign keys pass.
    """
    slot = F.col(keys.columns[0]).bitwiseAND((1 << bits) - 1)
    words = keys.groupBy(F.shiftright(slot, 6).cast("int").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast({keys.columns[0]} & 63 AS int))")).alias("bits")
    ).toArrow()
    table = np.zeros(1 << (bits - 6), np.uint64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return table


def passes(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter: always for its own keys, rarely for others."""
    slot = keys & np.uint64(len(table) * 64 - 1)
    return (table[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
