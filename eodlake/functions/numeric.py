"""Numeric expressions: missing values, tolerant comparison and volume coercion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bounds of a signed 64-bit integer as doubles: [-2^63, 2^63).
_LONG_MIN_AS_DOUBLE = -9.223372036854775808e18
_LONG_LIMIT_AS_DOUBLE = 9.223372036854775808e18

RELATIVE_TOLERANCE = 1e-9


def is_missing(c: Column) -> Column:
    """Null or NaN, which pandas both treat as missing."""
    return c.isNull() | F.isnan(c)


def valid_or_null(c: Column) -> Column:
    """The value, or null when it is NaN."""
    return F.when(~F.isnan(c), c)


def finite_or_null(c: Column) -> Column:
    """The value, or null when it is NaN or infinite."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def differs_relative(a: Column, b: Column, tol: float = RELATIVE_TOLERANCE) -> Column:
    """True when two numbers differ by more than ``tol`` relative to the larger magnitude.

    An infinity differs from everything but itself.
    """
    larger = F.greatest(F.abs(a), F.abs(b))
    return F.when(larger == float("inf"), a != b).otherwise(F.abs(a - b) > F.lit(tol) * larger)


def missing_changed(a: Column, b: Column, tol: float = RELATIVE_TOLERANCE) -> Column:
    """Changed when exactly one side is missing, or both are present and differ."""
    ma, mb = is_missing(a), is_missing(b)
    return F.when(ma & mb, F.lit(False)).when(ma | mb, F.lit(True)).otherwise(differs_relative(a, b, tol))


def _double_to_volume(d: Column) -> Column:
    usable = d.isNotNull() & ~F.isnan(d) & (d >= F.lit(_LONG_MIN_AS_DOUBLE)) & (d < F.lit(_LONG_LIMIT_AS_DOUBLE))
    return F.when(usable, d.cast("long")).otherwise(F.lit(0).cast("long"))


def coerce_volume(c: Column, dtype: T.DataType) -> Column:
    """Whole bigint volume: unusable values become 0, fractions truncate toward zero.

    Text is read as an integer when it is one, otherwise as a number; null, NaN,
    infinite, out-of-range and unparseable values all give 0. Negatives stay.
    """
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return F.coalesce(c.cast("long"), F.lit(0).cast("long"))
    if isinstance(dtype, T.StringType):
        return F.coalesce(c.try_cast("long"), _double_to_volume(c.try_cast("double")))
    return _double_to_volume(c.cast("double"))
