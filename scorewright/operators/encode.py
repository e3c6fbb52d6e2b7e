"""Category encoders with a fit step and an apply step.

Fitting collects only vocabularies (distinct levels) to the driver, bounded
by ``max_levels``; applying is a single ``select`` of native expressions.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from scorewright.functions.scalar import NAN_LEVEL, indicator

MAX_LEVELS = 20_000


def string_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in skip]


def _pairs(df: DataFrame, columns: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """Unpivot string columns into (column, level) rows."""
    items = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("level")) for c in columns])
    ).alias("_p")
    return df.select(*extra, items).select(*extra, "_p.column", "_p.level")


def fit_levels(df: DataFrame, columns: Sequence[str], max_levels: int = MAX_LEVELS) -> dict[str, list[str]]:
    """Distinct non-null levels of each column, sorted by code point.

    One distinct aggregation over all columns at once. More than
    ``max_levels`` levels in total is an error: every level becomes an output
    column, so an unbounded vocabulary would mean an unbounded schema.
    """
    levels: dict[str, list[str]] = {c: [] for c in columns}
    if not columns:
        return levels
    rows = (
        _pairs(df, columns).where(F.col("level").isNotNull()).distinct().limit(max_levels + 1).collect()
    )
    if len(rows) > max_levels:
        raise ValueError(f"more than {max_levels} category levels in {list(columns)}")
    for r in rows:
        levels[r["column"]].append(r["level"])
    return {c: sorted(v) for c, v in levels.items()}


def level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per (column, non-null level)."""
    return (
        _pairs(df, columns)
        .where(F.col("level").isNotNull())
        .groupBy("column", "level")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def one_hot(levels: Mapping[str, Sequence[str]], with_nan: bool, separator: str = "_") -> list[tuple[str, Column]]:
    """``(name, 0/1 expression)`` per level, named ``{column}_{level}``.

    With ``with_nan`` each column also gets ``{column}_nan``; without it a
    null gives 0 in every indicator of its column.
    """
    out = []
    for column, values in levels.items():
        for v in values:
            out.append((f"{column}{separator}{v}", indicator(column, v)))
        if with_nan:
            out.append((f"{column}{separator}{NAN_LEVEL}", indicator(column, None)))
    return out


def fit_first_appearance(df: DataFrame, columns: Sequence[str], order: str, max_levels: int = MAX_LEVELS) -> dict[str, dict[str, int]]:
    """Codes 0, 1, ... per column by first appearance in ``order``."""
    rows = (
        _pairs(df, columns, [F.col(order)])
        .where(F.col("level").isNotNull())
        .groupBy("column", "level")
        .agg(F.min(order).alias("first"))
        .limit(max_levels + 1)
        .collect()
    )
    if len(rows) > max_levels:
        raise ValueError(f"more than {max_levels} levels in {list(columns)}")
    codes: dict[str, dict[str, int]] = {c: {} for c in columns}
    for column in columns:
        mine = sorted((r["first"], r["level"]) for r in rows if r["column"] == column)
        codes[column] = {level: i for i, (_, level) in enumerate(mine)}
    return codes


def factorize(column: str, codes: Mapping[str, int]) -> Column:
    """Apply fitted codes; null and unseen values become -1."""
    expr = F.lit(-1).cast("long")
    if codes:
        mapping = F.create_map(*[x for level, code in codes.items() for x in (F.lit(level), F.lit(code).cast("long"))])
        expr = F.coalesce(mapping[F.col(column)], F.lit(-1).cast("long"))
    return F.when(F.col(column).isNull(), F.lit(-1).cast("long")).otherwise(expr)


def fit_many(
    items: Sequence[tuple[str, DataFrame, Sequence[str], str | None]],
    max_levels: int = MAX_LEVELS,
) -> dict[str, dict[str, list[tuple[str, int | None]]]]:
    """Vocabularies of several tables in one distributed job.

    ``items`` holds (tag, table, string columns, order column or None). The
    result maps tag -> column -> [(level, first position)] sorted by level;
    the first position is the smallest value of the order column holding the
    level (for first-appearance codes), or None without an order column.
    """
    parts = []
    for tag, df, columns, order in items:
        if not columns:
            continue
        extra = [F.col(order).alias("_o")] if order else [F.lit(None).cast("long").alias("_o")]
        p = _pairs(df.select(*[F.col(c) for c in columns], *extra), list(columns), [F.col("_o")])
        parts.append(p.select(F.lit(tag).alias("_tag"), "column", "level", "_o"))
    out: dict[str, dict[str, list]] = {tag: {c: [] for c in cols} for tag, _, cols, _ in items}
    if not parts:
        return out
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    rows = (
        union.where(F.col("level").isNotNull())
        .groupBy("_tag", "column", "level")
        .agg(F.min("_o").alias("first"))
        .limit(max_levels + 1)
        .collect()
    )
    if len(rows) > max_levels:
        raise ValueError(f"more than {max_levels} category levels")
    for r in rows:
        out[r["_tag"]][r["column"]].append((r["level"], r["first"]))
    for tag in out:
        for c in out[tag]:
            out[tag][c].sort()
    return out


def levels_of(fitted: dict[str, list[tuple[str, int | None]]]) -> dict[str, list[str]]:
    return {c: [lv for lv, _ in v] for c, v in fitted.items()}


def codes_of(fitted: dict[str, list[tuple[str, int | None]]]) -> dict[str, dict[str, int]]:
    return {c: {lv: i for i, (_, lv) in enumerate(sorted((f, lv) for lv, f in v))} for c, v in fitted.items()}
