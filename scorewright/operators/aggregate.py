"""Per-key statistics compiled from plain specifications.

A spec maps a column to statistic names. Every statistic of a child table,
including the per-segment repeats and the category shares, is compiled into a
single ``groupBy(key).agg``: one scan and one shuffle per table, with
map-side partial aggregation, so a key holding a large share of the rows
costs one partial row per map task rather than a hot reducer.

Semantics:

* statistics use the group's non-null values; a NaN result becomes null;
* ``sum`` of an all-null group is 0, while ``min``, ``max`` and ``mean`` are
  null; within a segment with no rows every statistic is null, sums included;
* ``var`` is the sample variance, null for fewer than two values;
* ``size`` counts rows, nulls included; ``nunique`` counts distinct non-null
  values;
* rows with a null key are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from scorewright.functions.scalar import NAN_LEVEL, indicator, nan_to_null

Spec = Mapping[str, Sequence[str]]

STATISTICS = ("min", "max", "mean", "sum", "var", "size", "nunique")


def _is_floating(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (DoubleType, FloatType))


def statistic(df: DataFrame, column: str, stat: str, where: Column | None = None) -> Column:
    """One aggregate expression; ``where`` restricts it to a segment."""
    x = F.col(column)
    v = F.when(where, x) if where is not None else x
    floating = _is_floating(df, column)

    def clean(c: Column) -> Column:
        return nan_to_null(c) if floating else c

    if stat == "min":
        return F.min(v)
    if stat == "max":
        return F.max(v)
    if stat == "mean":
        return nan_to_null(F.avg(v))
    if stat == "sum":
        total = clean(F.coalesce(F.sum(v), F.lit(0).cast(df.schema[column].dataType)))
        if where is None:
            return total
        return F.when(F.count_if(where) > 0, total)
    if stat == "var":
        return nan_to_null(F.var_samp(v))
    if stat == "size":
        return F.count(F.lit(1)) if where is None else F.count_if(where)
    if stat == "nunique":
        return F.count_distinct(v)
    raise ValueError(f"unknown statistic {stat!r}")


def spec_statistics(df: DataFrame, spec: Spec, prefix: str, where: Column | None = None) -> list[tuple[str, Column]]:
    """``(name, expression)`` pairs named ``{prefix}{column}_{STAT}``."""
    return [
        (f"{prefix}{column}_{stat.upper()}", statistic(df, column, stat, where))
        for column, stats in spec.items()
        for stat in stats
    ]


def category_shares(
    columns_levels: Mapping[str, Sequence[str]],
    prefix: str,
    suffix: str = "_MEAN",
    with_nan: bool = True,
) -> list[tuple[str, Column]]:
    """Share of a key's rows in each level, nulls counted as level ``nan``.

    Null-safe indicators divide by all of the key's rows, so the shares of
    one column sum to 1.
    """
    out = []
    for column, levels in columns_levels.items():
        for level in levels:
            out.append((f"{prefix}{column}_{level}{suffix}", F.avg(indicator(column, level)).cast("double")))
        if with_nan:
            out.append((f"{prefix}{column}_{NAN_LEVEL}{suffix}", F.avg(indicator(column, None)).cast("double")))
    return out


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    return df.where(F.col(key).isNotNull())
