"""Scalar column expressions.

All are native Spark expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# Placeholder the source systems write for "no date" in day-offset columns.
NO_DATE = 365243

INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """IEEE division: ``x/0`` is +inf or -inf by the sign of ``x``.

    ``0/0`` and a null operand give null. Spark's ANSI ``/`` would throw on a
    zero divisor and ``try_divide`` would give null, which changes every
    statistic the ratio feeds.
    """
    a = _col(numerator).cast("double")
    b = _col(denominator).cast("double")
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when(b != 0, a / b)
        .when(a > 0, F.lit(INF))
        .when(a < 0, F.lit(-INF))
        .otherwise(F.lit(None).cast("double"))
    )


def positive_part(x: Column | str) -> Column:
    """``x`` where positive, else 0; a null also becomes 0."""
    c = _col(x)
    return F.when(c > 0, c).otherwise(F.lit(0))


def sentinel_to_null(x: Column | str, sentinel: int = NO_DATE) -> Column:
    """Turn a placeholder value into a missing value."""
    c = _col(x)
    return F.when(c == F.lit(sentinel), F.lit(None)).otherwise(c)


def nan_to_null(x: Column | str) -> Column:
    """NaN (for example the mean of +inf and -inf) becomes null."""
    c = _col(x)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def is_infinite(x: Column | str) -> Column:
    c = _col(x)
    return (c == F.lit(INF)) | (c == F.lit(-INF))


def finite_or_null(x: Column | str) -> Column:
    """Infinities and NaN become null."""
    c = _col(x).cast("double")
    return F.when(is_infinite(c) | F.isnan(c), F.lit(None).cast("double")).otherwise(c)


NAN_LEVEL = "nan"


def indicator(x: Column | str, level: str | None) -> Column:
    """1 when ``x`` equals ``level`` exactly, else 0; ``level=None`` tests null."""
    c = _col(x)
    if level is None:
        return c.isNull().cast("int")
    return c.eqNullSafe(F.lit(level)).cast("int")


def not_equal_keep_null(x: Column | str, value: str) -> Column:
    """Rows whose value is not ``value``; missing values are kept."""
    return ~_col(x).eqNullSafe(F.lit(value))
